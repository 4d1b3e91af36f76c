"""Exact similarity join of documents on the Jaccard similarity of their word shingles.

Two documents link when their sets of distinct shingles overlap by at least ``percent`` of
their union. The join is size-aware. A light (small) set enumerates fixed-size subsets of its
first shingles in hash order; two linked light sets share at least one of them. A heavy
(large) set is entered in inverted lists. Their keys are segments of the set: the shingles
that fall in one range of hash values. Linked sets differ in fewer shingles than there are
segments, so they agree on a whole segment and meet in its list. The size at which sets
become heavy is the one that writes the fewest keys, by the sizes found in the documents.

What meets under a key is only a candidate. Candidates are gathered in groups, and inside
each group real overlaps are counted on the whole sets, so the links are exact: no partner or
list is capped. Copies are represented by one document, and a key held by many documents is
reduced to one of them before the shuffle, so neither needs all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations
from math import ceil, comb, exp, factorial, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowrank.llm.components import connected_components
from flowrank.llm.mixing import word_count
from flowrank.llm.storage import ROW_KEY, stored, to_all, with_row_keys, without_rows
from flowrank.llm.tokens import find_words, mix, run_hashes, slices
from flowrank.sources.tables import read_table

SUBSET = 3            # shingles in an enumerated subset
LARGEST_LIGHT = 128   # light sets are looked for up to this size; subsets only get dearer
CHUNK_KEYS = 1 << 20  # keys held at once while keys of one partition are pre-aggregated
STRETCH = 1 << 19     # shingles, about, that are looked through at once for those of several sets
LEADERS = 8           # documents per block that first tie the blocks of a huge group together


@dataclass(frozen=True)
class Similarity:
    """Words per shingle, and the least overlap in percent of the union (75 to 100)."""

    shingle: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if not 75 <= self.percent <= 100 or self.shingle < 1:
            raise ValueError("percent must lie between 75 and 100, and shingle be positive")

    def least_overlap(self, n: int) -> int:
        return -(-self.percent * n // 100)

    def largest_partner(self, n: int) -> int:
        return 100 * n // self.percent


@lru_cache(maxsize=None)
def _families(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Size classes and the segments that sets of class f and f + 1 are cut into.

    Linked sets lie in the same or in neighbouring classes. Two sets of classes f and f + 1
    differ in at most ``differ`` shingles. Segments with fewer than ``least`` shingles say
    little, so ``spare`` more segments are cut and such weak ones are left out; a set with
    more weak segments than that enters them too, and so still meets every other such set.
    Returns the classes' lower bounds, and segments, spare and least per family.
    """
    low = [1]
    while low[-1] < 1 << 40:
        low.append(max(low[-1] + 1, 100 * (low[-1] - 1) // percent + 1))
    rows = []
    for f in range(len(low) - 2):
        differ = (low[f + 1] + low[f + 2] - 2) * (100 - percent) // (100 + percent)
        for least in (3, 2, 1):
            segments, spare = differ + 1, 0
            for _ in range(20):
                mean = low[f] / segments
                weak = segments * exp(-mean) * sum(mean ** i / factorial(i) for i in range(least))
                spare = ceil(weak + 3 * sqrt(weak))
                segments = differ + 1 + spare
            if least == 1 or segments <= 1.25 * (differ + 1) + 4:
                break
        rows.append((segments, spare, least))
    return (np.array(low), *np.array(rows).T)


def _segment_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Inverted-list keys of a heavy set: its segments, in the two families it belongs to."""
    low, segments, spare, least = _families(percent)
    own = int(np.searchsorted(low, len(shingles), side="right")) - 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0x5bd1e995)))))
    keys = []
    for family in range(max(0, own - 1), own + 1):
        k = int(segments[family])
        edges = np.searchsorted(shingles >> np.uint64(1), (np.arange(k + 1) * ((1 << 63) / k)).astype(np.uint64))
        edges[-1] = len(shingles)
        strong = np.diff(edges) >= least[family]
        if k - strong.sum() > spare[family]:
            strong[:] = True
        name = mix(np.arange(k, dtype=np.uint64) + np.uint64((family + 1) << 40))
        keys.append(mix((sums[edges[1:]] - sums[edges[:-1]]) ^ name)[strong])
    return np.concatenate(keys)


def _subset_keys(shingles: np.ndarray, sim: Similarity) -> np.ndarray:
    """Subset keys of a light set: all fixed-size subsets of its first shingles."""
    n = len(shingles)
    first = shingles[:n - sim.least_overlap(n) + SUBSET]
    picks = np.array(list(combinations(range(len(first)), SUBSET)), dtype=np.int64).reshape(-1, SUBSET)
    return mix(mix(first)[picks].sum(axis=1, dtype=np.uint64) + np.uint64(SUBSET))


def _join_keys(shingles: np.ndarray, sim: Similarity, heavy: int) -> np.ndarray:
    n = len(shingles)
    if sim.largest_partner(n) == n == sim.least_overlap(n):
        return np.zeros(0, np.uint64)  # only an equal set can link, and copies are one already
    keys = []
    if n < heavy:
        keys.append(_subset_keys(shingles, sim))
    if sim.largest_partner(n) >= heavy:
        keys.append(_segment_keys(shingles, sim.percent))
    return np.concatenate(keys)


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """The sorted hashes of the distinct word shingles of each text, ASCII case ignored.

    A text of fewer words than a shingle has its whole word sequence as only shingle; a text
    without words has none.
    """
    words = find_words(texts, lower=True)
    hashes = words.hashes()
    at, runs = run_hashes(words, hashes, length)
    edge = np.searchsorted(at, words.first)
    out = []
    for i, n in enumerate(words.counts().tolist()):
        if n >= length:
            out.append(np.unique(runs[edge[i]:edge[i + 1]]))
        elif n:
            whole = np.uint64(n)
            for h in hashes[words.first[i]:words.first[i + 1]]:
                whole = mix(np.array([whole ^ h]))[0]
            out.append(np.array([whole], dtype=np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _set_name(shingles: np.ndarray) -> bytes:
    """128 bits that only equal sets share."""
    return b"".join(int(mix(shingles ^ np.uint64(s)).sum(dtype=np.uint64)).to_bytes(8, "big") for s in (1, 2))


def _short_name(shingles: np.ndarray) -> int:
    """The first 64 bits of a set's name, as a signed number."""
    return int(mix(shingles ^ np.uint64(1)).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else 0


def _some(shingles: np.ndarray, sim: Similarity) -> int:
    """How many shingles of a set lie in the range that tells texts that stand alone.

    The range holds about twice the part of a set in which it may differ from a linked one.
    """
    return int(np.searchsorted(shingles, np.uint64(min((1 << 64) - 1, (1 << 64) * 2 * (100 - sim.percent) // 100))))


def _batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    for batch in slices(batches):
        yield batch.column("doc_id"), shingle_sets(batch.column("text"), length)


def _sized(docs: DataFrame, sim: Similarity) -> DataFrame:
    def run(batches):
        for ids, sets in _batches(batches, sim.shingle):
            yield pa.RecordBatch.from_pydict({
                "doc_id": ids, "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "n_some": pa.array([_some(s, sim) for s in sets], pa.int64()),
                "set_name": pa.array([_set_name(s) if len(s) else None for s in sets], pa.binary()),
                "holder": pa.array([_short_name(s) for s in sets], pa.int64())})
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, n_some long, set_name binary, holder long")


def _heavy_size(docs: DataFrame, sim: Similarity) -> int:
    """The set size from which inverted lists are cheaper than subsets, by the keys written."""
    size = F.least(word_count() - sim.shingle + 1, F.lit(2 * LARGEST_LIGHT))
    counts = {r[0]: r[1] for r in docs.select(size.alias("n")).where("n > 1").groupBy("n").count().collect()}
    low, segments, _, _ = _families(sim.percent)

    def keys(n: int, heavy: int) -> int:
        own = int(np.searchsorted(low, n, side="right")) - 1
        return ((comb(n - sim.least_overlap(n) + SUBSET, SUBSET) if n < heavy else 0)
                + (int(segments[max(0, own - 1):own + 1].sum()) if sim.largest_partner(n) >= heavy else 0))

    return min(range(2, LARGEST_LIGHT + 1), key=lambda heavy: sum(c * keys(n, heavy) for n, c in counts.items()))


def _candidates(docs: DataFrame, sim: Similarity, heavy: int) -> DataFrame:
    """Candidate edges that connect all documents which share a join key.

    Keys are pre-aggregated before the shuffle: within a chunk of a partition, documents that
    share a key are tied to the smallest of them, and only that one is sent on under the key.
    """
    def flush(ids: list, keys: list) -> Iterator[pa.RecordBatch]:
        doc = np.repeat(np.array(ids, dtype=np.int64), [len(k) for k in keys])
        key = np.concatenate(keys).view(np.int64)
        order = np.lexsort((doc, key))
        doc, key = doc[order], key[order]
        first = np.concatenate(([True], key[1:] != key[:-1]))
        head = doc[np.flatnonzero(first)][np.cumsum(first) - 1]
        yield pa.RecordBatch.from_pydict({"key": key[first], "doc": doc[first],
                                          "head": pa.nulls(int(first.sum()), pa.int64())})
        ties = np.unique(np.stack((doc[~first], head[~first])), axis=1)
        ties = ties[:, ties[0] != ties[1]]
        # Ties are finished edges; their key only spreads them over the shuffle.
        yield pa.RecordBatch.from_pydict({"key": mix(ties[0].view(np.uint64)).view(np.int64),
                                          "doc": ties[0], "head": ties[1]})

    def run(batches):
        ids, keys, held = [], [], 0
        for docs_, sets in _batches(batches, sim.shingle):
            for i, s in zip(docs_.to_pylist(), sets):
                if i is not None and len(s):
                    ids.append(i)
                    keys.append(_join_keys(s, sim, heavy))
                    held += len(keys[-1])
            if held >= CHUNK_KEYS:
                yield from flush(ids, keys)
                ids, keys, held = [], [], 0
        if held:
            yield from flush(ids, keys)

    lists = docs.select("doc_id", "text").mapInArrow(run, "key long, doc long, head long")
    smallest = F.min(F.when(F.col("head").isNull(), F.col("doc"))).over(Window.partitionBy("key"))
    return (lists.select(F.col("doc").alias("a"), F.coalesce("head", smallest).alias("b"))
            .where("a <> b").distinct())


class _Overlaps:
    """Inverted lists of some sets, to count the overlap of one set with all of them."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray) -> None:
        sizes = np.array([len(sets[i]) for i in members], dtype=np.int64)
        tokens = np.concatenate([sets[i] for i in members]) if len(members) else np.zeros(0, np.uint64)
        order = np.argsort(tokens, kind="stable")
        self.tokens, self.owner = tokens[order], np.repeat(np.arange(len(members)), sizes)[order]
        self.members, self.sizes = members, sizes

    def linked(self, s: np.ndarray, percent: int) -> np.ndarray:
        a = np.searchsorted(self.tokens, s, side="left")
        n = np.searchsorted(self.tokens, s, side="right") - a
        a, n = a[n > 0], n[n > 0]
        at = np.repeat(a - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
        common = np.bincount(self.owner[at], minlength=len(self.members))
        hit = (common > 0) & (100 * common >= percent * (len(s) + self.sizes - common))
        return self.members[hit]


def link_group(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each document of one group, the smallest id it reaches by links within the group.

    Documents already reached need not be compared again, so they leave the inverted lists.
    """
    order = np.argsort(ids, kind="stable")
    root = np.full(len(ids), -1, dtype=np.int64)
    lists, left = _Overlaps(sets, order), len(ids)
    for start in order:
        if root[start] >= 0:
            continue
        root[start] = start
        todo = [start]
        left -= 1
        while todo:
            i = todo.pop()
            if left < len(lists.members) // 2:
                lists = _Overlaps(sets, order[root[order] < 0])
            new = lists.linked(sets[i], percent)
            new = new[root[new] < 0]
            root[new] = start
            left -= len(new)
            todo.extend(new.tolist())
    return ids[root]


def _edges_within(members: DataFrame, sim: Similarity) -> DataFrame:
    """Link the documents of every ``part``; returns one edge (a, b) per document to its root."""
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        roots = link_group(ids, shingle_sets(table.column("text"), sim.shingle), sim.percent)
        return pa.table({"a": ids, "b": roots})
    return members.select("part", "doc_id", "text").groupBy("part").applyInArrow(run, "a long, b long")


def _edges_across(members: DataFrame, sim: Similarity) -> DataFrame:
    """Link the documents marked ``probe`` of every part with all others of other components."""
    def run(table: pa.Table) -> pa.Table:
        ids, label = table.column("doc_id").to_numpy(), table.column("component").to_numpy()
        sets = shingle_sets(table.column("text"), sim.shingle)
        lists = _Overlaps(sets, np.flatnonzero(~table.column("probe").to_numpy()))
        a, b = [], []
        for i in np.flatnonzero(table.column("probe").to_numpy()):
            found = lists.linked(sets[i], sim.percent)
            found = found[label[found] != label[i]]
            found = found[np.unique(label[found], return_index=True)[1]]
            a.extend([label[i]] * len(found))
            b.extend(label[found].tolist())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return (members.select("part", "doc_id", "text", "component", "probe")
            .groupBy("part").applyInArrow(run, "a long, b long"))


def _join_huge(texts: DataFrame, roots: DataFrame, huge: DataFrame, sim: Similarity) -> DataFrame:
    """Complete the links of candidate groups that were linked block by block.

    A few documents of every block's largest component tie the blocks together first. All that
    then lies outside a group's largest component is compared with every block of the group.
    """
    def text_of(rows: DataFrame) -> DataFrame:
        return rows.join(texts, "doc_id")

    placed = stored(huge.join(roots.select(F.col("a").alias("doc_id"), F.col("b").alias("component")), "doc_id"),
                    "jaccard-placed")
    sizes = placed.groupBy("cluster", "block", "component").count()
    top = sizes.groupBy("cluster", "block").agg(F.max_by("component", F.struct("count", "component")).alias("component"))
    w = Window.partitionBy("cluster", "block").orderBy(F.xxhash64("doc_id"))
    leaders = (placed.join(top, ["cluster", "block", "component"]).withColumn("turn", F.row_number().over(w))
               .where(F.col("turn") <= LEADERS).select("doc_id", F.xxhash64("cluster").alias("part")))
    ties = stored(roots.union(_edges_within(text_of(leaders), sim)), "jaccard-ties")
    labels = connected_components(ties).withColumnRenamed("node", "doc_id")
    placed = stored(placed.drop("component").join(labels, "doc_id"), "jaccard-placed")
    main = (placed.groupBy("cluster", "component").agg(F.count("*").alias("n"))
            .groupBy("cluster").agg(F.max_by("component", F.struct("n", "component")).alias("main")))
    apart = (placed.join(main, "cluster").where("component <> main")
             .select("cluster", "blocks", F.col("block").alias("from_block"), "doc_id", "component"))
    probes = apart.select("doc_id", "component", F.lit(True).alias("probe"), "from_block", "cluster",
                          F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    from_blocks = apart.select("cluster", "from_block").distinct()
    others = placed.join(from_blocks, "cluster").select(
        "doc_id", "component", F.lit(False).alias("probe"), "from_block", "cluster", F.col("block").cast("int"))
    pairs = probes.unionByName(others).withColumn("part", F.xxhash64("cluster", "from_block", "block"))
    return ties.union(_edges_across(text_of(pairs), sim))


def _clusters(docs: DataFrame, heads: DataFrame, sim: Similarity, heavy: int) -> DataFrame:
    """The candidate group (``cluster``) of every document that shares a join key with another text."""
    edges = stored(_candidates(docs, sim, heavy), "jaccard-candidates")
    edges = (edges.join(heads.select(F.col("doc_id").alias("a"), F.col("head").alias("ha")), "a")
             .join(heads.select(F.col("doc_id").alias("b"), F.col("head").alias("hb")), "b")
             .where("ha <> hb").select(F.col("ha").alias("a"), F.col("hb").alias("b")).distinct())
    return connected_components(stored(edges, "jaccard-edges")).select(
        F.col("node").alias("doc_id"), F.col("component").alias("cluster"))


def _several(shingles: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs in order, and which of them have a shingle that other sets have too."""
    order = np.lexsort((names, shingles))
    shingles, names = shingles[order], names[order]
    other = shingles[1:] != shingles[:-1]
    new = np.concatenate(([True], other | (names[1:] != names[:-1])))[:len(names)]
    shingles, names = shingles[new], names[new]
    edge = np.concatenate(([True], shingles[1:] != shingles[:-1], [True]))
    return shingles, names, ~(edge[:-1] & edge[1:])[:len(names)]


def _added_up(holders: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct holders in order, each with the sum of its counts."""
    names, at = np.unique(holders, return_inverse=True)
    return names, np.bincount(at, counts, len(names)).astype(np.int64)


def _packed_counts(holders: np.ndarray, counts: np.ndarray, bits: int) -> pa.Table:
    """One row per range of holders (their first ``bits``), with the counts of all holders in it."""
    names, sums = _added_up(holders.view(np.uint64), counts)
    part = (names >> np.uint64(64 - bits)).astype(np.int64)
    edges = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), len(part)]
    sums = sums.astype(np.uint32)
    return pa.table({"part": pa.array(part[edges[:-1]], pa.int64()),
                     "holders": pa.array([names[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
                     "counts": pa.array([sums[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())})


def _unpacked(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def _linkable(docs: DataFrame, sized: DataFrame, sim: Similarity) -> DataFrame:
    """The names of the sets that may be linked with another, by how much of them occurs elsewhere.

    Linked sets share at least ``percent`` of either, so a set with more shingles of its own than the
    rest has no link. Counting them among the shingles of one range of hash values is enough to tell
    most texts that stand alone. These shingles are nearly as many as the words of all texts, so they
    are sent packed, by stretches of the range, and only those found in several sets are reported.
    A set meets others in more stretches the more texts there are, so the reports are packed as well,
    by ranges of sets, and only their sum makes a row for each set.
    """
    total = sized.agg(F.sum("n_shingles")).first()[0] or 0
    bits = min(32, max(1, (total // STRETCH).bit_length()))
    range_bits = max(6, bits - 5)

    def packed(sets: list[np.ndarray], names: list[int]) -> Iterator[pa.RecordBatch]:
        shingles, holders, shared = _several(np.concatenate(sets), np.repeat(np.array(names), [len(s) for s in sets]))
        # What several sets of this chunk hold is counted here, and sent on once, under no name.
        met, n = np.unique(holders[shared], return_counts=True)
        holders[shared] = 0
        first = np.concatenate(([True], shingles[1:] != shingles[:-1]))
        shingles, holders = shingles[first], holders[first]
        stretch = (shingles >> np.uint64(64 - bits)).astype(np.int64)
        edges = [*np.flatnonzero(np.diff(stretch, prepend=-1)).tolist(), len(stretch)]
        rest = (shingles >> np.uint64(32 - bits)).astype(np.uint32)
        found = -1 - int(shingles[0] & np.uint64((1 << bits) - 1))
        yield pa.RecordBatch.from_pydict({
            "stretch": [*stretch[edges[:-1]].tolist(), found],
            "numbers": [*(rest[a:b].tobytes() for a, b in zip(edges, edges[1:])), n.astype(np.uint32).tobytes()],
            "holders": [*(holders[a:b].tobytes() for a, b in zip(edges, edges[1:])), met.tobytes()]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, names, held = [], [], 0
        for _, found in _batches(batches, sim.shingle):
            for s in found:
                some = s[:_some(s, sim)]
                if len(some):
                    sets.append(some.copy())
                    names.append(_short_name(s))
                    held += len(some)
            if held >= CHUNK_KEYS:
                yield from packed(sets, names)
                sets, names, held = [], [], 0
        if held:
            yield from packed(sets, names)

    def shared(table: pa.Table) -> pa.Table:
        numbers, holders = _unpacked(table, "numbers", np.uint32), _unpacked(table, "holders", np.int64)
        if table.column("stretch")[0].as_py() >= 0:
            _, holders, several = _several(numbers, holders)
            holders = holders[several & (holders != 0)]
            numbers = np.ones(len(holders), np.uint32)
        return _packed_counts(holders, numbers, range_bits)

    def summed(table: pa.Table) -> pa.Table:
        holders, counts = _added_up(_unpacked(table, "holders", np.int64), _unpacked(table, "counts", np.uint32))
        return pa.table({"holder": holders, "shared": counts})
    met = (docs.select("doc_id", "text").mapInArrow(run, "stretch long, numbers binary, holders binary")
           .groupBy("stretch").applyInArrow(shared, "part long, holders binary, counts binary")
           .groupBy("part").applyInArrow(summed, "holder long, shared long"))
    room = F.col("n_shingles") - F.ceil(F.col("n_shingles") * sim.percent / 100)
    sets = (sized.where("set_name is not null").groupBy("set_name", "holder")
            .agg(F.first("n_shingles").alias("n_shingles"), F.first("n_some").alias("n_some")))
    return (sets.join(met, "holder", "left").where(F.col("n_some") - F.coalesce("shared", F.lit(0)) <= room)
            .select("set_name"))


def similar_documents(docs: DataFrame, sim: Similarity = Similarity(),
                      part_shingles: int = 2_000_000) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest doc_id that the document reaches by links, itself
    included. ``part_shingles`` bounds the shingles that one task compares at once. ``doc_id``
    is the documents' integer key; rows repeated under one id count as one document. A text
    without words, or null, has no shingles and links with nothing. A row without an id takes
    part through its equal texts only.
    """
    docs = docs.select("doc_id", "text")
    sized = stored(_sized(docs, sim), "jaccard-sizes")
    heads = (sized.where("set_name is not null").groupBy("set_name")
             .agg(F.min("doc_id").alias("head"), F.first("n_shingles").alias("n")))
    copies = stored(sized.join(heads, "set_name", "left")
                    .select("doc_id", "n_shingles", F.coalesce("head", "doc_id").alias("head")), "jaccard-copies")
    of = copies.select("doc_id", "head").where("doc_id is not null").groupBy("doc_id").agg(F.min("head").alias("head"))
    # Of each set that may have links, one text takes part in the search.
    alive = heads.join(stored(_linkable(docs, sized, sim), "jaccard-linkable"), "set_name", "left_semi")
    texts = stored(docs.join(to_all(alive.select(F.col("head").alias("doc_id"))), "doc_id", "left_semi"), "jaccard-alive")
    sizes = copies.where("doc_id = head").groupBy("doc_id").agg(F.max("n_shingles").alias("n"))
    nodes = stored(_clusters(texts, of, sim, _heavy_size(texts, sim)).join(sizes, "doc_id"), "jaccard-clusters")
    blocks = stored(nodes.groupBy("cluster").agg(
        F.ceil(F.sum("n") / part_shingles).cast("int").alias("blocks"), F.sum("n").alias("weight")), "jaccard-blocks")
    total, most = blocks.agg(F.sum("weight"), F.max("blocks")).first()
    bundles = int((total or 0) // (part_shingles // 4)) + 1
    nodes = (nodes.join(blocks, "cluster")
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
             .withColumn("part", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(bundles)))
                         .otherwise(F.xxhash64("cluster", "block"))))
    nodes = to_all(nodes.select("doc_id", "cluster", "blocks", "block", "part"))
    texts = stored(texts.join(nodes, "doc_id").select("doc_id", "text", "part"), "jaccard-texts")
    roots = stored(_edges_within(texts, sim), "jaccard-roots")
    if (most or 0) > 1:
        roots = stored(_join_huge(texts.select("doc_id", "text"), roots,
                                  nodes.where("blocks > 1").drop("part"), sim), "jaccard-links")
        roots = connected_components(roots).select(F.col("node").alias("a"), F.col("component").alias("b"))
    labels = roots.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "head")
    return copies.join(labels, "head", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "head").alias("component_id"))


def one_per_group(docs: DataFrame, sim: Similarity = Similarity()) -> DataFrame:
    """The documents without near-copies: of every component, the row with the smallest id stays.

    All columns stay as they are. Documents without words are no copies of each other. If some rows
    have no id or share one, each row counts as a document, and the first one read stays.
    """
    keyed = with_row_keys(docs)
    found = similar_documents(keyed.select(F.col(ROW_KEY).alias("doc_id"), "text"), sim)
    return without_rows(keyed, found.where("component_id < doc_id").select("doc_id"))


def shingle_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group all documents whose sets of four-word shingles overlap by at least 85 percent."""
    return similar_documents(read_table(spark, tables, "documents", ["doc_id", "text"]), Similarity(4, 85))
