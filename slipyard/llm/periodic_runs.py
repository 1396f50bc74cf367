"""Finding stretches of text that repeat themselves, and leaving one turn of each.

A run is a stretch of consecutive words with smallest period q, so words q apart are equal,
that is at least SHORTEST words and two periods long and that no neighbouring word extends.
Leftovers of text generators and scrapers look like this: the same words over and over.

A run of period p holds a place i on a grid of step p at which word i equals word i + p, so
for every period only the places of its grid are tried, n log n in all for n words.  From
there the run is extended both ways.  How far two places agree is found by comparing a few
words, fewer than CYCLE, until both places are sampled ones, and then looking up the rest:
the samples are the places whose number modulo CYCLE is in COVER, only the suffixes that
start there are sorted, and the least common prefix between two of them is a minimum over
neighbours in that order, taken from a table of minima over ranges of sizes 1, 2, 4 and on.

Words are runs of anything but white space (space and tab to carriage return).  Null and
empty texts have no runs and an empty rest.  A text of any length is searched whole, in
memory of its size.  Repeated rows, rows without id and clashing columns do no harm: each
row is judged by its text alone.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slipyard.llm.tokens import portions

SHORTEST = 12
# A perfect difference set: every number modulo CYCLE is the difference of two of its members.
CYCLE = 31
COVER = [1, 5, 11, 24, 25, 27]
RUNS = "array<struct<start: long, length: long, period: long>>"


def _steps_to_samples() -> np.ndarray:
    """For two places modulo CYCLE, how many steps take both to sampled places."""
    sampled = np.isin(np.arange(2 * CYCLE) % CYCLE, COVER)
    ahead = np.stack([sampled[a:a + CYCLE] for a in range(CYCLE)])
    return np.argmax(ahead[:, None] & ahead[None], axis=2)


STEPS = _steps_to_samples()


def agreeing(words: np.ndarray, i: np.ndarray, j: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many words from ``i`` and ``j`` on are equal, up to ``limit``.  The last word equals no other."""
    count, alive, t = np.zeros(len(i), np.int64), np.flatnonzero(limit > 0), 0
    while len(alive):
        alive = alive[words[i[alive] + t] == words[j[alive] + t]]
        t += 1
        count[alive] = t
        alive = alive[limit[alive] > t]
    return count


def _dense(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


class Extensions:
    """How far any two places of a word sequence agree.  The last word equals no other."""

    def __init__(self, words: np.ndarray):
        self.words, n = words, len(words) - 1
        place = np.arange(n)
        sample = place[np.isin(place % CYCLE, COVER)]
        m, kinds = len(sample), int(words.max()) + 2
        # Names put the samples' first CYCLE words into order, later those of 2, 4, ... CYCLE words.
        padded = np.concatenate([words[:n] + 1, np.zeros(CYCLE, np.int64)])
        name, top = padded[sample], kinds
        for t in range(1, CYCLE):
            if top > (1 << 62) // kinds:
                name, top = _dense(name), m
            name, top = name * kinds + padded[sample + t], top * kinds
        names, step = [np.append(_dense(name), -1)], CYCLE
        self.number = np.full(n + 1, m)  # of the sample at a place; place n has an empty suffix
        self.number[sample] = np.arange(m)
        while m and names[-1].max() < m - 1:
            after = names[-1][self.number[np.minimum(sample + step, n)]]
            names.append(np.append(_dense(names[-1][:m] * (m + 1) + after + 1), -1))
            step *= 2
        self.rank = names[-1]
        order = np.argsort(self.rank[:m])
        a, b = sample[order[:-1]], sample[order[1:]]
        for name in names[::-1]:
            same = name[self.number[a]] == name[self.number[b]]
            a, b = a + same * step, b + same * step
            step //= 2
        common = a - sample[order[:-1]] + agreeing(words, a, b, np.full(len(a), CYCLE))
        self.least = [common]
        while len(self.least[-1]) > 1 << (len(self.least) - 1):
            half, last = 1 << (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        steps = STEPS[i % CYCLE, j % CYCLE]
        count = agreeing(self.words, i, j, steps)
        far = np.flatnonzero((count == steps) & (np.maximum(i, j) + steps < len(self.words) - 1))
        ranks = np.stack([self.rank[self.number[x[far] + steps[far]]] for x in (i, j)])
        low, high = ranks.min(axis=0), ranks.max(axis=0)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        for k in np.unique(level):
            here = level == k
            table = self.least[k]
            count[far[here]] += np.minimum(table[low[here]], table[high[here] - (1 << int(k))])
        return count


def _pairs_on_grids(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods where a run may stand: on each period's grid, one word equals that a period on."""
    places, periods = [], []
    for p in range(1, longest // 2 + 1):
        step = max(p, SHORTEST - p)
        at = np.flatnonzero(words[:-p:step] == words[p::step]) * step
        if len(at):
            places.append(at)
            periods.append(np.full(len(at), p))
    return tuple(np.concatenate(x) if x else np.empty(0, np.int64) for x in (places, periods))


def find_runs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period.

    ``words`` holds texts that share no word numbers, the k-th one from ends[k] to ends[k + 1].
    """
    words = np.append(words, -1)
    n = len(words) - 1
    i, p = _pairs_on_grids(words[:n], int(np.diff(ends).max()))
    # Most pairs agree in a word or two only; texts without longer ones need no sorting.
    back = np.append(words[:n][::-1], -1)
    few = np.full(len(i), CYCLE)
    ahead, behind = agreeing(words, i, i + p, few), agreeing(back, n - i - p, n - i, few)
    open_ = (ahead == CYCLE) | (behind == CYCLE)
    good = open_ | (ahead + behind >= np.maximum(p, SHORTEST - p))
    i, p, ahead, behind, open_ = (x[good] for x in (i, p, ahead, behind, open_))
    if open_.any():
        x, q = i[open_], p[open_]
        # Only texts that have such pairs are sorted.
        text = np.zeros(len(ends) - 1, bool)
        text[np.searchsorted(ends, x, side="right") - 1] = True
        sorted_ = np.repeat(text, np.diff(ends))
        x = (np.cumsum(sorted_) - 1)[x]
        own, m = _dense(words[:n][sorted_]), int(sorted_.sum())
        ahead[open_] = Extensions(np.append(own, -1))(x, x + q)
        behind[open_] = Extensions(np.append(own[::-1], -1))(m - x - q, m - x)
    start, length = i - behind, ahead + behind + p
    good = length >= np.maximum(SHORTEST, 2 * p)
    found = np.unique(np.stack([start, length, p], axis=1)[good], axis=0)
    # A run is found again with multiples of its period; the smallest comes first.
    again = np.zeros(len(found), bool)
    again[1:] = (found[1:, :2] == found[:-1, :2]).all(axis=1)
    found = found[~again]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        texts = [(t or "").encode("utf-8", "surrogatepass").split() for t in batch.column("text").to_pylist()]
        numbers, ends, used = [], np.cumsum([0, *map(len, texts)]), 0
        for words in texts:
            own: dict[bytes, int] = {}
            numbers.append(np.fromiter((own.setdefault(w, len(own)) for w in words), np.int64, len(words)) + used)
            used += len(own)
        runs = find_runs(np.concatenate(numbers), ends)
        start, length, period = runs.T
        fill = np.zeros(ends[-1] + 1, np.int64)
        np.add.at(fill, start + period, 1)
        np.add.at(fill, start + length, -1)
        repeated = np.cumsum(fill) > 0
        cut = np.searchsorted(start, ends)
        rest = []
        for words, a, b, has in zip(texts, ends, ends[1:], np.diff(cut)):
            kept = [w for w, gone in zip(words, repeated[a:b].tolist()) if not gone] if has else words
            rest.append(b" ".join(kept).decode("utf-8", "surrogatepass"))
        own_start = start - np.repeat(ends[:-1], np.diff(cut))
        rows = pa.StructArray.from_arrays([pa.array(x) for x in (own_start, length, period)], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(cut.astype(np.int32)), rows)
        kept_columns = [c for c in batch.schema.names if c not in ("runs", "rest")]
        yield pa.RecordBatch.from_arrays([*map(batch.column, kept_columns), lists, pa.array(rest, pa.string())],
                                         [*kept_columns, "runs", "rest"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The documents with ``runs``, words counted from 0, and ``rest``: the text, words joined by one
    space, without the words that only repeat the first period of a run."""
    docs = docs.drop("runs", "rest")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_searched, f"{schema}, runs {RUNS}, rest string")
