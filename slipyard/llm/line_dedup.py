"""Line deduplication across documents by the number of words in which lines differ.

Two lines are the same if one turns into the other by changing, adding or leaving out
at most a fifth of the shorter line's words, rounded down.  So lines of fewer than five
words, and texts without white space, are the same only if they are equal.  Case of A-Z
and the white space between words don't count.

Equal lines are found by a hash and go on as one.  For the others, a line's pairs of
neighbouring words are put into one order for all lines, those with a long second word first,
as they are rare.  The line is indexed by the first pairs of that order, up to where they
hold one more pair without common words than words may differ, or by all of them.  An
edit touches only one of such pairs, so one at least survives in both lines; the first of
all that survive is then among the indexed pairs of both.  Most lines that share an indexed
pair have little else in common.  So word counts are compared first, packed into a few bytes
a line, and only lines whose counts come close to another line's of that pair go on.  These
are compared word by word, each with the earlier ones until one is the same.

The line of the earliest document, and there the earliest line, stays.  A line is
dropped if any earlier line is the same in this sense, even one that is dropped itself.
White space and the order of what is left stay.  Null texts and blank lines are never
repeats.  Rows that share a ``doc_id`` keep their lines apart from other documents' but
are cleaned alike; rows without ``doc_id`` come last and stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipyard.llm.columns import written
from slipyard.llm.tokens import BASE, INVERSE, mix, portions, powers, tokenize

SHARE = 5  # one word in so many may differ
CELLS = 1 << 22
MAP_BITS = 1 << 25  # 4 MB


def index_keys(words: np.ndarray, length: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line number and hash of the word pairs that the lines words[start:end] are indexed by."""
    n = end - start - 1
    line = np.repeat(np.arange(len(n)), n)
    first = np.cumsum(n) - n
    at = np.arange(len(line)) - first[line] + start[line]
    pair = mix(mix(words[at]) * BASE + words[at + 1])
    order = np.lexsort((pair, -length[at + 1], line))
    # One free place between lines keeps neighbours apart.
    place, pair = (at - start[line] + first[line] + line + 1)[order], pair[order]
    free = np.ones(len(line) + len(n) + 2, bool)
    missing, used = (end - start) // SHARE + 1, np.zeros(len(n), np.int64)
    active = np.flatnonzero(n > 0)
    while len(active):
        p = place[first[active] + used[active]]
        apart = free[p]
        for near in (-1, 0, 1):
            free[p[apart] + near] = False
        missing[active] -= apart
        used[active] += 1
        active = active[(missing[active] > 0) & (used[active] < n[active])]
    chosen = np.arange(len(line)) - first[line] < used[line]
    return line[chosen], pair[chosen]


def within(words: np.ndarray, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether lines that begin at ``a`` and ``b`` differ in at most a fifth of the shorter one's words."""
    bound = np.minimum(size_a, size_b) // SHARE
    good = np.abs(size_a - size_b) <= bound
    order = np.flatnonzero(good)
    order = order[np.argsort(size_a[order], kind="stable")]
    while len(order):
        # The longest lines left, as many as fit: distances along a band around the diagonal.
        width = 2 * int(bound[order].max()) + 1
        now, order = np.split(order[::-1], [max(1, CELLS // 8 // width)])
        order = order[::-1]
        reach, rows = width // 2, int(size_a[now].max())
        shift = np.arange(width)
        far = np.int32(1 << 20)
        cost = np.where(shift >= reach, shift - reach, far).astype(np.int32) * np.ones((len(now), 1), np.int32)
        last = np.zeros(len(now), np.int32)
        n, m, limit = size_a[now], size_b[now], bound[now]
        alive = np.arange(len(now))
        for i in range(rows + 1):
            ended = n[alive] == i
            if ended.any():
                done = alive[ended]
                last[done] = cost[ended, m[done] - n[done] + reach]
            going = ~ended & (cost.min(axis=1) <= limit[alive])
            last[alive[~ended & ~going]] = far
            if not going.all():
                alive, cost = alive[going], cost[going]
            if not len(alive):
                break
            j = i + shift - reach
            other = words[np.clip(b[now[alive]][:, None] + j, 0, len(words) - 1)]
            step = cost + (other != words[a[now[alive]] + i][:, None])
            step[:, (j < 0)] = far
            step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
            cost = (np.minimum.accumulate(step - shift, axis=1) + shift).astype(np.int32)
        good[now] = last <= limit
    return good


def parities(words: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For each line, whether the counts of 256 classes of words are odd, as four 64-bit numbers.

    ``words`` holds the words of all lines, one line after the other.
    """
    start = np.cumsum(size) - size
    parity = np.zeros((len(size), 32), np.uint8)
    for k in range(0, len(size), 1 << 14):
        part = size[k:k + (1 << 14)]
        own = words[start[k]:start[k] + part.sum()]
        count = np.bincount(np.repeat(np.arange(len(part)), part) * 256 + (own & 255), minlength=256 * len(part))
        parity[k:k + len(part)] = np.packbits((count & 1).astype(np.uint8)).reshape(-1, 32)
    return parity.view(np.uint64)


def alike(parity: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether lines ``a`` and ``b`` may be the same: an edit changes at most two parities."""
    bound = np.minimum(size[a], size[b]) // SHARE
    near = np.abs(size[a] - size[b]) <= bound
    near[near] = np.bitwise_count(parity[a[near]] ^ parity[b[near]]).sum(axis=1) <= 2 * bound[near]
    return near


def _heads(group: np.ndarray) -> np.ndarray:
    """The first row of each row's group; groups stand together."""
    head = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    return np.repeat(head, np.diff(head, append=len(group)))


def with_alike(group: np.ndarray, parity: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether each line has another one in its group that it may be the same as."""
    kept = np.zeros(len(size), bool)
    asking, other = np.arange(len(size)), _heads(group)
    head, met = other.copy(), []
    while len(asking := asking[other[asking] < asking]):
        near = alike(parity, size, asking, other[asking])
        met.append(asking[near])
        kept[asking[near]] = kept[other[asking[near]]] = True
        other[asking] += 1
        asking = asking[~near]
    # Those that stopped early have yet to meet the earlier lines that nobody has chosen.
    asking, rest = np.concatenate([*met, np.zeros(0, int)]), np.flatnonzero(~kept)
    at, stop = np.searchsorted(rest, np.maximum(head[asking], other[asking])), np.searchsorted(rest, asking)
    while (going := at < stop).any():
        asking, at, stop = asking[going], at[going], stop[going]
        kept[rest[at[alike(parity, size, asking, rest[at])]]] = True
        at = at + 1
    return kept


def earliest_same(group: np.ndarray, words: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For each line, the first line before it in its group that is the same, or -1.

    Groups stand together; ``words`` holds the words of all lines, one line after the other.
    """
    start, parity = np.cumsum(size) - size, parities(words, size)
    found = np.full(len(size), -1)
    asking, other = np.arange(len(size)), _heads(group)
    while len(asking := asking[other[asking] < asking]):
        with_ = other[asking]
        close = np.flatnonzero(alike(parity, size, asking, with_))
        x, y = asking[close], with_[close]
        same = close[within(words, start[x], start[y], size[x], size[y])]
        found[asking[same]] = with_[same]
        other[asking] += 1
        asking = np.delete(asking, same)
    return found


def _lines(docs: DataFrame, schema: str, columns: Callable) -> DataFrame:
    """Rows that ``columns`` makes of the lines of each batch of texts.

    It gets the words' hashes and lengths; of each line that isn't blank the first word and the end,
    two hashes, its row and its number in the text; and the batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            split = [(t or "").split("\n") for t in batch.column("text").to_pylist()]
            count = np.array([len(x) for x in split])
            chunks = [(t.hashes(), t.end - t.start, t.owner)
                      for t in tokenize([x for lines in split for x in lines], words=True)]
            words, length, owner = (np.concatenate(c) for c in zip(*chunks))
            start = np.flatnonzero(np.diff(owner, prepend=-1))
            end = np.append(start[1:], len(words))[:len(start)]
            sums = np.zeros((2, len(words) + 1), np.uint64)
            np.cumsum(np.stack([words, mix(words)]) * powers(BASE, len(words)), axis=1, out=sums[:, 1:])
            whole, check = mix((sums[:, end] - sums[:, start]) * powers(INVERSE, len(words) + 1)[start]
                               + (end - start).astype(np.uint64))
            check = (check >> np.uint64(33)).astype(np.int32)
            row = np.repeat(np.arange(len(split)), count)[owner[start]]
            number = owner[start] - (np.cumsum(count) - count)[row]
            made = columns(words, length, start, end, whole, check, row, number, batch)
            yield pa.RecordBatch.from_arrays(list(made.values()), list(made))

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(run, schema)


def _places(words, length, start, end, whole, check, row, number, batch) -> dict[str, pa.Array]:
    return {"doc_id": batch.column("doc_id").take(pa.array(row)), "line": pa.array(number.astype(np.int32)),
            "id": pa.array(whole.view(np.int64)), "check": pa.array(check)}


def _fuzzy(start: np.ndarray, end: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """One of each different line that is long enough to differ in a word."""
    once = np.unique(whole, return_index=True)[1]
    return once[(end - start)[once] >= SHARE]


def _keys(words, length, start, end, whole, check, row, number, batch) -> dict[str, pa.Array]:
    use = _fuzzy(start, end, whole)
    line, key = index_keys(words, length, start[use], end[use])
    # Pairs that share a shorter hash only cost a comparison.
    return {"key": pa.array((key >> np.uint64(24)).view(np.int64)), "id": pa.array(whole[use][line].view(np.int64)),
            "size": pa.array((end - start)[use][line].astype(np.int32))}


def _counts(words, length, start, end, whole, check, row, number, batch) -> dict[str, pa.Array]:
    use, short = _fuzzy(start, end, whole), (words >> np.uint64(32)).astype(np.uint32)
    size = (end - start)[use]
    # The words of the chosen lines, one line after the other.
    at = np.repeat(start[use] - np.cumsum(size) + size, size) + np.arange(size.sum())
    odd = parities(short[at], size).view(np.int64)
    return {"id": pa.array(whole[use].view(np.int64)), "size": pa.array(size.astype(np.int32)),
            **{f"odd{i}": pa.array(odd[:, i]) for i in range(4)}}


def _contents(words, length, start, end, whole, check, row, number, batch) -> dict[str, pa.Array]:
    use, short = _fuzzy(start, end, whole), (words >> np.uint64(32)).astype(np.uint32)
    return {"id": pa.array(whole[use].view(np.int64)),
            "words": pa.array([short[a:b].tobytes() for a, b in zip(start[use], end[use])], pa.binary())}


def _by_key(compare: Callable[[pa.Table], pa.RecordBatch]) -> Callable:
    """Applies ``compare`` to all rows of a key at once; rows come ordered by key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            key = batch.column("key").to_numpy()
            # The last key may go on in the next batch.
            cut = int(np.searchsorted(key, key[-1]))
            if held and held[0].column("key")[-1].as_py() != key[0] or cut:
                yield compare(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield compare(pa.Table.from_batches(held))

    return run


def _of_like_size(rows: pa.Table) -> pa.RecordBatch:
    """(key, id) of different lines with another of their key that is not too long or short; ordered by size and id.

    If any line is near enough in size, so is the next shorter or the next longer one.
    """
    key, ids, size = (rows.column(c).to_numpy() for c in ("key", "id", "size"))
    new = np.concatenate(([True], (key[1:] != key[:-1]) | (ids[1:] != ids[:-1])))
    key, ids, size = key[new], ids[new], size[new]
    near = (key[1:] == key[:-1]) & (size[1:] - size[:-1] <= size[:-1] // SHARE)
    kept = np.append(near, False) | np.append(False, near)
    return pa.RecordBatch.from_arrays([pa.array(key[kept]), pa.array(ids[kept])], ["key", "id"])


def _may_repeat(rows: pa.Table) -> pa.RecordBatch:
    """(key, id) of lines whose word counts come close to another line's of their key."""
    key, ids = rows.column("key").to_numpy(), rows.column("id").to_numpy()
    parity = np.stack([rows.column(f"odd{i}").to_numpy() for i in range(4)], axis=1).view(np.uint64)
    kept = with_alike(key, parity, rows.column("size").to_numpy().astype(np.int64))
    return pa.RecordBatch.from_arrays([pa.array(key[kept]), pa.array(ids[kept])], ["key", "id"])


def _repeats(rows: pa.Table) -> pa.RecordBatch:
    """(id, first) of lines that repeat an earlier one of their key; rows are in order of place."""
    size = pc.binary_length(rows.column("words")).to_numpy().astype(np.int64) // 4
    words = np.frombuffer(b"".join(rows.column("words").to_pylist()), np.uint32)
    found = earliest_same(rows.column("key").to_numpy(), words, size)
    at = np.flatnonzero(found >= 0)
    ids = rows.column("id").to_numpy()
    return pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(ids[found[at]])], ["id", "first"])


def _mostly_in(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``id`` is in ``ids`` and few others, chosen before any shuffle.

    The ids set bits of a map of fixed size, so it can be sent to every task.
    """
    bit = F.pmod("id", F.lit(MAP_BITS)) + 1
    bits = ids.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("map"))
    at = F.bitmap_bit_position(bit).cast("int")
    byte = F.conv(F.hex(F.substring("map", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("part", F.bitmap_bucket_number(bit)).join(F.broadcast(bits), "part")
            .where(F.get(F.array(*[byte.bitwiseAND(1 << i) for i in range(8)]), at.bitwiseAND(7)) > 0)
            .select(*rows.columns))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line, first_doc_id, first_line) of every line that an earlier one repeats.

    Lines are counted from 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    places = written(_lines(docs, f"doc_id {kind}, line int, id long, check int", _places))
    place = F.struct("doc_id", "line", "check")
    own = written(places.groupBy("id").agg(F.min(place).alias("place")))
    odd = [f"odd{i}" for i in range(4)]
    shared = written(_lines(docs, "key long, id long, size int", _keys).repartition("key")
                     .sortWithinPartitions("key", "size", "id").mapInArrow(_by_key(_of_like_size), "key long, id long"))
    counts = _lines(docs, "id long, size int, " + ", ".join(f"{c} long" for c in odd), _counts).dropDuplicates(["id"])
    shared = written(shared.join(counts, "id").repartition("key").sortWithinPartitions("key")
                     .select("key", "id", "size", *odd).mapInArrow(_by_key(_may_repeat), "key long, id long"))
    # Near copies share many keys: of those with the same lines one is enough.
    lines = [F.min("id").alias("lo"), F.max("id").alias("hi"), F.count("*").alias("n"),
             F.bit_xor(F.xxhash64("id")).alias("mark")]
    enough = shared.groupBy("key").agg(*lines).groupBy("lo", "hi", "n", "mark").agg(F.min("key").alias("key"))
    shared = written(shared.join(enough.select("key"), "key"))
    ids = shared.select("id").distinct()
    contents = (_mostly_in(_lines(docs, "id long, words binary", _contents), ids).join(ids, "id", "left_semi")
                .dropDuplicates(["id"]).join(own, "id"))
    # Few bytes, but much to compare: adaptive execution must not merge these partitions.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = written(shared.join(contents, "id").repartition(tasks, "key").sortWithinPartitions("key", "place")
                   .select("key", "id", "words").mapInArrow(_by_key(_repeats), "id long, first long").distinct())
    earlier = (near.join(own.select(F.col("id").alias("first"), F.col("place").alias("near")), "first")
               .groupBy("id").agg(F.min("near").alias("near")))
    first = own.join(earlier, "id", "left").select(
        "id", F.coalesce("near", "place").alias("first"), F.when(F.col("near").isNull(), F.col("place.check")).alias("same"))
    return (places.join(first, "id")
            .where((place > F.col("first")) & F.coalesce(F.col("check") == F.col("same"), F.lit(True)))
            .groupBy("doc_id", "line").agg(F.min("first").alias("first"))
            .select("doc_id", "line", F.col("first.doc_id").alias("first_doc_id"),
                    F.col("first.line").alias("first_line")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without repeated lines, with ``dropped``: the numbers of the lines taken out."""
    dropped = repeated_lines(docs).groupBy(F.col("doc_id").alias("_id")).agg(
        F.sort_array(F.collect_list("line")).alias("dropped"))
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("dropped", i)), "\n")
    return (docs.drop("dropped").join(dropped, F.col("doc_id") == F.col("_id"), "left").drop("_id")
            .withColumn("text", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(rest))
            .withColumn("dropped", F.coalesce("dropped", F.array().cast("array<int>"))))
