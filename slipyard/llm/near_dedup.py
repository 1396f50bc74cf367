"""Near-duplicate documents: MinHash signatures joined through a multi-index, then exact sets.

A document's set holds the hashes of its distinct runs of ``shingle`` words.  Its
signature has SYMBOLS minimum hashes; the first CHUNKS * WIDTH are cut into chunks.
Two signatures that differ there in fewer than 2 * CHUNKS symbols have, by the
pigeonhole principle, a chunk with at most one difference.  So each chunk is indexed
once for every symbol left out, and joining equal keys finds all pairs under that
distance.  One bit per symbol, packed into two integers, rejects hopeless pairs before
their sets are fetched.

Equal sets are one class from the start, so thousands of copies cost one signature.
Within a key every class is first paired with the smallest only.  Links confirmed on
full sets join classes into components, and only keys that still hold several
components need more.  Short keys pair their members across components.  Keys with many
members overlap in the same large group of near copies, so they are merged into such
groups by the components they share; there every member outside the group's largest
component is compared with all others, in blocks of bounded size that return links only.
No link is lost, and a large group never emits its pairs.

Null and empty texts have empty sets and are linked with nothing.  Texts with fewer
words than a shingle have their whole sequence as the one member.  Rows that share a
``doc_id`` count as one document; rows without one stay apart, with a null component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipyard.llm.columns import written
from slipyard.llm.tokens import mix, tokenize
from slipyard.operators.graph import connected_components

SYMBOLS = 128
CHUNKS, WIDTH = 12, 7
# At a similarity of 0.8 a tenth of the bits differ, 12.8 of 128; this is six standard deviations more.
MAX_BITS = 34
SLOTS = 1 << 20
# Keys with more members than this are compared in blocks, which hold about BLOCK shingles a side.
LONG_KEY = 32
BLOCK = 1 << 20

_rng = np.random.default_rng(5)
FLIPS = _rng.integers(0, 1 << 32, SYMBOLS, dtype=np.uint32)
FACTORS = _rng.integers(0, 1 << 31, SYMBOLS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
PLACES = _rng.integers(0, 1 << 63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[str | None], shingle: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``shingle`` words, A-Z lower-cased."""
    words: list[list[np.ndarray]] = [[] for _ in texts]
    for t in tokenize(texts, words=True):
        h = t.hashes()
        cuts = np.flatnonzero(np.diff(t.owner, prepend=-1))
        for part, who in zip(np.split(h, cuts[1:]) if len(h) else [], t.owner[cuts]):
            words[who].append(part)
    out = []
    for parts in words:
        w = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        size = min(shingle, len(w))
        runs = np.full(len(w) - size + 1 if len(w) else 0, size, np.uint64)
        for k in range(size):
            runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + w[k:k + len(runs)])
        out.append(np.unique(runs))
    return out


def signature(members: np.ndarray) -> np.ndarray:
    """The minimum hashes of a non-empty set."""
    low = np.full(SYMBOLS, 0xFFFFFFFF, np.uint32)
    small = (members >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(small), 4096):
        part = small[at:at + 4096]
        np.minimum(low, ((part ^ FLIPS[:, None]) * FACTORS[:, None]).min(axis=1), out=low)
    return low


def _index_keys(low: np.ndarray) -> np.ndarray:
    """One key per chunk and symbol left out: the hash of the chunk's other symbols."""
    used = CHUNKS * WIDTH
    terms = mix(low[:used].astype(np.uint64) + PLACES[:used]).reshape(CHUNKS, WIDTH)
    keys = terms.sum(axis=1, keepdims=True) - terms
    return mix(keys + PLACES[:used].reshape(CHUNKS, WIDTH)).ravel()


def _signed(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, bits_a, bits_b, keys) of every document."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for s in shingle_sets(batch.column("text").to_pylist(), shingle):
                if not len(s):
                    rows.append((0, 0, 0, 0, 0, []))
                    continue
                low = signature(s)
                bits = np.packbits((mix(low.astype(np.uint64)) & np.uint64(1)).astype(np.uint8)).view(np.int64)
                rows.append((len(s), *np.array([s.sum(), mix(s).sum()]).view(np.int64).tolist(), *bits.tolist(),
                             _index_keys(low).view(np.int64)))
            types = [pa.int64()] * 5 + [pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(list(c), t) for c, t in zip(zip(*rows), types))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bits_a", "bits_b", "keys"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles long, set_a long, set_b long, bits_a long, bits_b long, keys array<long>")


def _slot(doc_id: str) -> Column:
    return F.pmod(F.hash(doc_id), F.lit(SLOTS))


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    return len(np.intersect1d(a, b, assume_unique=True))


def _sets(ids: DataFrame, docs: DataFrame, shingle: int) -> DataFrame:
    """(id, members): the full sets of at least the documents ``ids``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    # A bitmap of fixed size tells which texts are worth turning into sets again; a
    # document that passes by chance is left out by later joins.
    wanted = np.zeros(SLOTS, bool)
    wanted[[r[0] for r in ids.select(_slot("id")).distinct().collect()]] = True
    packed = np.packbits(wanted)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        useful = np.unpackbits(packed).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(useful[batch.column("slot").to_numpy()]))
            found = shingle_sets(batch.column("text").to_pylist(), shingle)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([s.tobytes() for s in found], pa.binary())], ["id", "members"])

    return written(docs.where("doc_id is not null").select("doc_id", "text", _slot("doc_id").alias("slot"))
                   .mapInArrow(sets, f"id {kind}, members binary"))


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("id")).union(pairs.select("b"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    kind = sets.schema["id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = _shared(x, y)
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(
                pa.array(good, pa.bool_()))

    left = sets.select(F.col("id").alias("a"), F.col("members").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("members").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(
        compare, f"a {kind}, b {kind}")


def links_between(asking: pa.Table, others: pa.Table, percent: int) -> pa.Table:
    """For each asking set, one similar enough set of every other component among ``others``.

    Both tables have id, component (a number) and members.
    """
    sets = [np.frombuffer(m, np.uint64) for m in others.column("members").to_pylist()]
    size = np.array([len(s) for s in sets], np.int64)
    values = np.concatenate([*sets, np.zeros(0, np.uint64)])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], np.repeat(np.arange(len(sets)), size)[order]
    theirs = others.column("component").to_numpy()
    at, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, (own, raw) in enumerate(zip(asking.column("component").to_pylist(), asking.column("members").to_pylist())):
        members = np.frombuffer(raw, np.uint64)
        both = np.zeros(len(sets), np.int64)
        # A slice at a time, as every member may occur in every other set.
        for part in np.array_split(members, len(members) // 1024 + 1):
            first, last = np.searchsorted(values, part), np.searchsorted(values, part, side="right")
            n = last - first
            place = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
            both += np.bincount(owner[place], minlength=len(sets))
        good = np.flatnonzero((100 * both >= percent * (len(members) + size - both)) & (theirs != own))
        good = good[np.unique(theirs[good], return_index=True)[1]]
        at.append(np.full(len(good), i))
        found.append(good)
    return pa.table([asking.column("id").take(pa.array(np.concatenate(at))),
                     others.column("id").take(pa.array(np.concatenate(found)))], ["a", "b"])


def _linked_in_blocks(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join different components of a group.

    ``placed`` has id, group, component and n_shingles.  A link between components has an
    end outside the largest one, so only those members ask.
    """
    kind = sets.schema["id"].dataType.simpleString()
    parts = placed.groupBy("group", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    rest = F.col("total") - F.col("main.size")
    groups = (parts.groupBy("group").agg(F.max(F.struct("n", "component", "size")).alias("main"),
                                         F.sum("size").alias("total")).where(rest > 0)
              .select("group", F.col("main.component").alias("main"), F.ceil(rest / BLOCK).alias("asking"),
                      F.ceil(F.col("total") / BLOCK).alias("asked")))
    rows = placed.join(groups, "group").join(sets, "id")

    def side(rows: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        # New names for all columns keep the two sides apart.
        return rows.select(F.col("group").alias("group"), F.col("id").alias("id"),
                           F.xxhash64("component").alias("component"), F.col("members").alias("members"),
                           F.pmod(F.xxhash64("id"), F.col(own_count)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_count) - 1)).alias(other))

    asking = side(rows.where(F.col("component") != F.col("main")), "q", "asking", "t", "asked")
    asked = side(rows, "t", "asked", "q", "asking")
    block = ["group", "q", "t"]
    return asking.groupBy(*block).cogroup(asked.groupBy(*block)).applyInArrow(
        lambda x, y: links_between(x, y, percent), f"a {kind}, b {kind}")


def _close(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose signature bits differ in few places."""
    bits = classes.select("id", "bits_a", "bits_b")
    apart = sum(F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in ("bits_a", "bits_b"))
    return (pairs.join(bits.alias("x"), F.col("a") == F.col("x.id")).join(bits.alias("y"), F.col("b") == F.col("y.id"))
            .where(apart <= MAX_BITS).select("a", "b"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row.

    Documents are linked if their sets' intersection is at least ``percent`` of their
    union; ``component_id`` is the smallest ``doc_id`` reachable over links.
    """
    signed = written(_signed(docs, shingle))
    full = signed.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "set_a", "set_b"]
    classes = written(full.groupBy(*same).agg(F.min("doc_id").alias("id"), F.first("bits_a").alias("bits_a"),
                                              F.first("bits_b").alias("bits_b"), F.first("keys").alias("keys")))
    entry = classes.select("id", F.explode("keys").alias("key"))
    heads = (entry.groupBy("key").agg(F.min("id").alias("head"), F.max("id").alias("last"))
             .where("head < last").select("key", "head"))
    shared = written(entry.join(heads, "key"))
    first = written(_close(shared.where("id > head").select(F.col("id").alias("a"), F.col("head").alias("b"))
                           .distinct(), classes))
    links = written(_confirmed(first, _sets(_ends(first), docs, shingle), percent))

    parts = written(connected_components(links))
    placed = written(shared.join(parts, F.col("id") == F.col("node"), "left")
                     .select("key", "id", F.coalesce("component", "id").alias("component")))
    mixed = (placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                                       (F.count("*") > LONG_KEY).alias("long"))
             .where("lo < hi").select("key", "lo", "long"))
    rest = written(placed.join(mixed, "key"))

    short = rest.where("not long").select("key", "id", "component")
    partner = short.select("key", F.col("id").alias("other"), F.col("component").alias("apart"))
    across = (short.join(partner, "key").where((F.col("component") != F.col("apart")) & (F.col("id") > F.col("other")))
              .select(F.col("id").alias("a"), F.col("other").alias("b")).distinct().join(first, ["a", "b"], "left_anti"))
    close = written(_close(across, classes))

    long = rest.where("long")
    groups = connected_components(long.select("component", "lo"), "component", "lo").select(
        F.col("component").alias("group"), F.col("node").alias("component"))
    grouped = written(long.select("id", "component").distinct().join(groups, "component")
                      .join(classes.select("id", "n_shingles"), "id"))

    sets = _sets(_ends(close).union(grouped.select("id")), docs, shingle)
    more = written(_confirmed(close, sets, percent).union(_linked_in_blocks(grouped, sets, percent)))

    # Texts that share a doc_id are linked too.
    rows = written(signed.join(classes.select(*same, "id"), same, "left")
                   .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("id")).alias("id")))
    several = rows.groupBy("doc_id").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b")
    more = more.union(rows.join(several.select("doc_id", "a"), "doc_id").where("id > a").select("a", "id"))

    # The new links join whole components, so only those take part in the second search.
    part = parts.select(F.col("node").alias("id"), F.col("component").alias("part"))
    ends = (more.join(part.withColumnsRenamed({"id": "a", "part": "part_a"}), "a", "left")
            .join(part.withColumnsRenamed({"id": "b", "part": "part_b"}), "b", "left")
            .select(F.coalesce("part_a", "a").alias("a"), F.coalesce("part_b", "b").alias("b")))
    whole = connected_components(ends).select(F.col("node").alias("part"), F.col("component").alias("whole"))
    component = (classes.select("id").distinct().join(part, "id", "left")
                 .withColumn("part", F.coalesce("part", "id")).join(whole, "part", "left")
                 .select("id", F.coalesce("whole", "part").alias("component")))
    return rows.join(component, "id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
