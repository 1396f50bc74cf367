"""Grouping spelling variants: words of a corpus that one edit turns into each other.

Two words are near if they differ by exactly one inserted, deleted or replaced code point.
A word's form is its near word with the most occurrences, if it has at least twice the
word's own; its root is found by going from form to form up to the last.

Near words agree before and after the edited place.  So the longer word's length is cut
into SEGMENTS parts, and a word is dealt once per part into the group of all words that
agree with it outside that part.  Within a group, words stand as padded matrices of code
points, once flush left and once flush right, and blocks of rows are compared with each
other: if common prefix and common suffix together reach the longer length less one, the
words are one edit apart.  Groups above BLOCK words are split, and every pair of their
blocks becomes a task row group of its own.  Tasks return one row for each word with
near ones, not the pairs.

Words are runs of Latin letters, lower-cased in A-Z alone.  Null and empty texts have none,
and very long texts and words are taken whole.  Rows are counted by their text, so repeated
rows count each time and ids don't matter.  An empty table gives an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipyard.llm.columns import written

RUN = r"[A-Za-zÀ-ÿ]+"
SEGMENTS = 3
BLOCK = 2048
CELLS = 1 << 22


def count_words(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """(word, n): the words of at least ``shortest`` letters that occur ``least`` times or more."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run"))
    spelled = runs.where(F.length("run") >= shortest).groupBy("run").agg(F.count("*").alias("n"))
    word = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return spelled.groupBy(word.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def one_edit_apart(words: list[str], low: np.ndarray, high: np.ndarray, first: np.ndarray, end: np.ndarray,
                   longer: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j), low[i] <= j < high[i], of words one edit apart whose edit lies in [first[i], end[i]).

    All words have ``longer`` letters or one less; pairs of two shorter ones don't count.
    """
    size = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    place = np.arange(longer)
    left, right = np.zeros((2, len(words), longer), np.uint32)
    left[place < size[:, None]] = codes
    right[place >= longer - size[:, None]] = codes
    right = right[:, ::-1]
    count = high - low
    done, found = np.concatenate(([0], np.cumsum(count))), []
    at, step = 0, max(1, CELLS // longer)
    while at < done[-1]:
        pair = np.arange(at, min(at + step, done[-1]))
        i = np.searchsorted(done, pair, side="right") - 1
        j = pair - done[i] + low[i]
        prefix = np.argmin(left[i] == left[j], axis=1)
        near = np.flatnonzero((prefix >= first[i]) & (prefix < end[i]) & (np.maximum(size[i], size[j]) == longer))
        i, j = i[near], j[near]
        suffix = np.argmin(right[i] == right[j], axis=1)
        good = prefix[near] + suffix >= longer - 1
        found.append((i[good], j[good]))
        at += step
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 2


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, near, form, form_n) from words that stand group by group, the commonest first."""
    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        longer, tile, side, part = (rows.column(c).to_numpy() for c in ("longer", "tile", "side", "part"))
        edges = np.flatnonzero(np.diff(longer)) + 1
        for a, b in zip([0, *edges], [*edges, len(longer)]):
            m, own = int(longer[a]), rows.slice(a, b - a)
            head = np.flatnonzero(np.diff(tile[a:b], prepend=tile[a] ^ 1))
            size = np.diff(head, append=b - a)
            end = np.repeat(head + size, size)
            # Rows of a whole group (side 0) meet those after them; of two blocks (sides 1 and 2),
            # the rows of the first meet those of the second, if it has any.
            second = np.repeat(np.add.reduceat((side[a:b] == 2).astype(np.int64), head), size)
            low = np.choose(side[a:b], [np.arange(b - a) + 1, end - second, end])
            words = own.column("word").to_pylist()
            i, j = one_edit_apart(words, low, end, part[a:b] * m // SEGMENTS, (part[a:b] + 1) * m // SEGMENTS, m)
            one, other = np.concatenate([i, j]), np.concatenate([j, i])
            near, best = np.bincount(one, minlength=b - a), np.full(b - a, b - a)
            np.minimum.at(best, one, other)
            has = np.flatnonzero(near)
            form = own.take(pa.array(best[has]))
            yield pa.RecordBatch.from_arrays(
                [own.column("word").take(pa.array(has)).combine_chunks(), pa.array(near[has]),
                 form.column("word").combine_chunks(), form.column("n").combine_chunks()],
                ["word", "near", "form", "form_n"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        tile = batch.column("tile").to_numpy()
        # The last group may go on in the next batch.
        cut = int(np.max(np.flatnonzero(np.diff(tile)) + 1, initial=0))
        if held and (cut or held[0].column("tile")[0].as_py() != tile[0]):
            yield from compare(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        elif cut:
            yield from compare(pa.Table.from_batches([batch.slice(0, cut)]))
        held.append(batch.slice(cut))
    if held:
        yield from compare(pa.Table.from_batches(held))


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """(word, near, form, form_n) of words (word, n) with near ones: their number and the commonest.

    Ties go to the smaller word in code-point order.
    """
    part = F.explode(F.array(*map(F.lit, range(SEGMENTS)))).alias("part")
    longer = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer")
    first, end = (F.floor((F.col("part") + k) * F.col("longer") / SEGMENTS).cast("int") for k in (0, 1))
    after = F.col("longer") - end
    outside = F.concat(F.substring("word", F.lit(1), first), F.substring("word", F.length("word") - after + 1, after))
    dealt = (words.select("word", "n", longer).select("*", part).where(first < end)
             .withColumn("key", F.xxhash64("longer", "part", outside)))
    large = (dealt.groupBy("key").agg(F.count("*").alias("size")).where(F.col("size") > block)
             .select("key", F.ceil(F.col("size") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("word"), F.coalesce("blocks", F.lit(1))).cast("int")
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    rows = (dealt.join(large, "key", "left").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
            .select("longer", "part", "word", "n", side.alias("side"),
                    F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("tile")))
    found = (rows.repartition("longer", "tile")
             .sortWithinPartitions("longer", "tile", "part", "side", F.desc("n"), "word")
             .mapInArrow(_compared, "word string, near long, form string, form_n long"))
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("near").alias("near"), best).select(
        "word", "near", "best.form", (-F.col("best.less")).alias("form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where each word's chain of forms ends."""
    links = written(forms.select("word", F.col("form").alias("root")))
    while True:
        # Every pass doubles the length of chain that a row has followed.
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = written(links.join(onward, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = step.select("word", "root")
        if step.where("moved").isEmpty():
            return links


def variants(words: DataFrame) -> DataFrame:
    """The words (word, n) with ``form``, ``root``, ``n_near`` and ``form_n``, the form's own count."""
    words = written(words)
    near = words.join(near_words(words), "word", "left")
    usual = F.col("form_n") >= 2 * F.col("n")
    near = written(near.select("word", "n", F.coalesce("near", F.lit(0)).cast("long").alias("n_near"),
                               F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")))
    return (near.join(roots(near.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
