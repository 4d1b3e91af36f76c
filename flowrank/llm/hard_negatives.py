"""Hard negatives: for an anchor and each row most like it, similar rows of other labels.

Similarity is the inner product of vectors whose components are rounded down to a grid of
1 / 256, so that scores are whole numbers and don't depend on the order of additions.

All rows are searched, block by block, where Spark reads them; nothing is shuffled but the best
finds. A block's rows are cut into buckets of similar length. In a bucket, each coordinate of the
directions is a sorted list. A wanted score bounds the angle to the anchor, and with it the range
that each coordinate can lie in. The ranges of the anchor's largest coordinates are looked up in
the lists, rows outside any of them are dropped, and what is left is scored exactly.

Anchors are searched in rounds of bounded size, which alone are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowrank.llm.storage import stored
from flowrank.session import work_dir

GRID = 256
#: Anchor components that one round broadcasts, and rows whose scores give the first thresholds.
ROUND_CELLS, SAMPLE_ROWS = 1 << 19, 2048
#: Rows of a bucket, coordinates whose ranges are looked up, and searches that run together.
BUCKET, FOCUS, TOGETHER = 1024, 4, 4096
#: A bucket is scored as a whole for anchors whose shortest range keeps more than this share of it.
WHOLE = 0.2

_TOP, _NONE = np.iinfo(np.int64).max, np.iinfo(np.int64).min
_HITS = "search int, found_id long, score long"


def on_grid(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, cut or filled with zeros to ``width`` components.

    Values whose products could leave the range of exact whole numbers are drawn back to it.
    """
    size = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    flat = np.floor(GRID * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    bound = isqrt((1 << 55) // max(width, 1))
    out = np.zeros((len(size), width))
    row, at = np.repeat(np.arange(len(size)), size), np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)
    inside = at < width
    out[row[inside], at[inside]] = np.clip(flat[inside], -bound, bound)
    return out


@dataclass(frozen=True)
class Searches:
    """For each search the anchor it starts from, and the scores that count."""

    ids: np.ndarray      # of the anchors, as are the next two
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray   # each search's place among the anchors, as for the next two
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    k: int

    def raised(self, search: np.ndarray, score: np.ndarray) -> Searches:
        """Take the k-th best score found so far as the lowest that counts."""
        full = np.flatnonzero(np.bincount(search, minlength=len(self.low)) >= self.k)
        worst = np.full(len(self.low), _TOP)
        np.minimum.at(worst, search, score)
        low = self.low.copy()
        low[full] = np.maximum(low[full], worst[full])
        return replace(self, low=low)


def best(search: np.ndarray, found: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best finds of each search; an id counts once, with its best score."""
    order = np.lexsort((-score, found, search))
    search, found, score = search[order], found[order], score[order]
    first = np.append(True, (search[1:] != search[:-1]) | (found[1:] != found[:-1]))[:len(search)]
    search, found, score = search[first], found[first], score[first]
    order = np.lexsort((found, -score, search))
    search, found, score = search[order], found[order], score[order]
    rank = np.arange(len(search)) - np.searchsorted(search, search)
    return search[rank < k], found[rank < k], score[rank < k]


def _bucket_hits(x: np.ndarray, length: np.ndarray, s: Searches, some: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows of one bucket and searches among ``some`` whose scores are at least ``s.low``."""
    anchor, low = s.anchor[some], s.low[some].astype(float)
    q = s.vectors[anchor]
    q_length = np.linalg.norm(q, axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        unit, q_unit = np.nan_to_num(x / length[:, None]), np.nan_to_num(q / q_length[:, None])
        # The least cosine that reaches the score, even with the bucket's longest row.
        cosine = np.where(low > 0, low / (q_length * length.max()), -1.0) - 1e-9
    cosine = np.nan_to_num(cosine, nan=np.inf, posinf=np.inf)
    focus = np.argsort(-np.abs(q_unit), axis=1)[:, :FOCUS]
    middle = np.arccos(np.clip(np.take_along_axis(q_unit, focus, axis=1), -1, 1))
    reach = np.arccos(np.clip(cosine, -1, 1))[:, None]
    start = np.cos(np.minimum(middle + reach, np.pi)) - 1e-9
    end = np.cos(np.maximum(middle - reach, 0)) + 1e-9
    # All sorted coordinate lists in one: list f holds values from 4 f - 1 to 4 f + 1.
    order = np.argsort(unit, axis=0)
    lists = (np.take_along_axis(unit, order, axis=0) + 4 * np.arange(x.shape[1])).T.ravel()
    a, b = np.searchsorted(lists, start + 4 * focus), np.searchsorted(lists, end + 4 * focus, side="right")
    shortest = np.argmin(b - a, axis=1)[:, None]
    a, b = np.take_along_axis(a, shortest, 1)[:, 0], np.take_along_axis(b, shortest, 1)[:, 0]
    count = np.where(cosine > 1, 0, b - a)
    exact = np.float64 if np.abs(x).max(initial=0) * np.abs(q).max(initial=0) * x.shape[1] < 1 << 53 else np.int64

    whole = np.flatnonzero(count > WHOLE * len(x))
    if len(whole):
        which, back = np.unique(anchor[whole], return_inverse=True)
        score = (x.astype(exact) @ s.vectors[which].T.astype(exact))[:, back]
        row, at = np.nonzero(score >= s.low[some[whole]])
        yield row, some[whole[at]], score[row, at].astype(np.int64)

    part = np.flatnonzero((count > 0) & (count <= WHOLE * len(x)))
    step = max(1, 4_000_000 // (len(x) * x.shape[1]))
    for i in range(0, len(part), step):
        p = part[i:i + step]
        at = np.repeat(p, count[p])
        row = order.T.ravel()[np.arange(len(at)) - np.repeat(np.cumsum(count[p]) - count[p], count[p]) + a[at]]
        for f in range(focus.shape[1]):
            value = unit[row, focus[at, f]]
            inside = (value >= start[at, f]) & (value <= end[at, f])
            row, at = row[inside], at[inside]
        score = np.einsum("ij,ij->i", x[row].astype(exact), q[at].astype(exact)).astype(np.int64)
        keep = score >= s.low[some[at]]
        yield row[keep], some[at[keep]], score[keep]


def find(ids: np.ndarray, labels: np.ndarray, x: np.ndarray, s: Searches, found: tuple[np.ndarray, ...] | None = None):
    """Search a block of rows: the best finds so far, and ``s`` with its thresholds raised by them."""
    found = found or (np.zeros(0, np.int64),) * 3
    length = np.linalg.norm(x, axis=1)
    by_length = np.argsort(-length, kind="stable")
    for i in range(0, len(x), BUCKET):
        bucket = by_length[i:i + BUCKET]
        hits = [found]
        for j in range(0, len(s.low), TOGETHER):
            some = np.arange(j, min(j + TOGETHER, len(s.low)))
            for row, search, score in _bucket_hits(x[bucket], length[bucket], s, some):
                row, anchor = bucket[row], s.anchor[search]
                keep = ((score <= s.high[search]) & (ids[row] != s.ids[anchor])
                        & ((labels[row] == s.labels[anchor]) == s.same_label))
                hits.append((search[keep], ids[row[keep]], score[keep]))
        found = best(*(np.concatenate(h) for h in zip(*hits)), s.k)
        s = s.raised(found[0], found[2])
    return found, s


def _block(batch: pa.RecordBatch | pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = batch["embedding"]
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return batch["vec_id"].to_numpy(), batch["label"].to_numpy(), on_grid(vectors, width)


def best_matches(rows: DataFrame, sample: pa.Table, s: Searches) -> DataFrame:
    """The k best rows of every search: search, found_id, score and rank."""
    width = s.vectors.shape[1]
    shared = rows.sparkSession.sparkContext.broadcast(find(*_block(sample, width), s)[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches, found = shared.value, None
        for batch in batches:
            step = max(BUCKET, 4_000_000 // width)
            for i in range(0, batch.num_rows, step):
                found, searches = find(*_block(batch.slice(i, step), width), searches, found)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(found[0].astype(np.int32)), *map(pa.array, found[1:])],
                                             ["search", "found_id", "score"])
    hits = rows.mapInArrow(run, _HITS).groupBy("search", "found_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "found_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= s.k)


def usable(rows: DataFrame) -> DataFrame:
    """Rows with an id, a label and a vector of finite numbers, and no other columns."""
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").where(
        "vec_id is not null and label is not null and embedding is not null").where(~bad)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """Mine hard negatives among ``rows`` (vec_id, embedding, label) for each of ``anchors``.

    An anchor's positives are its best other rows of the same label. For each of them come the best
    rows of other labels that score between ``least_percent`` and ``most_percent`` of its score:
    anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score. Equal scores
    are ranked by id. Where there are fewer rows, all are returned, and none for an anchor without
    positives or without rows in that range.

    Rows without an id, a label or finite components take no part. Rows that repeat an id count once,
    with their best score; of anchors that do, the first by label and vector counts. Shorter vectors
    are filled with zeros.
    """
    spark, rows = rows.sparkSession, usable(rows)
    first = F.min(F.struct("label", "embedding")).alias("row")
    chosen = stored(usable(anchors).groupBy("vec_id").agg(first).select("vec_id", "row.*"), "anchors")
    n, width = chosen.agg(F.count("*"), F.max(F.size("embedding"))).first()
    out = work_dir(spark, "hard-negatives")
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
              "negative_score long")
    if not n:
        return spark.createDataFrame([], schema)
    width = max(width, 1)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    rounds = -(-n * width // ROUND_CELLS)
    for turn in range(rounds):
        block = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == turn).orderBy("vec_id").toArrow()
        ids, labels, vectors = _block(block, width)
        each = np.arange(len(ids))
        alike = Searches(ids, labels, vectors, each, np.full(len(ids), _NONE), np.full(len(ids), _TOP), True, positives)
        pairs = best_matches(rows, sample, alike).orderBy("search", "rank").toArrow()
        anchor, positive, score = (pairs[c].to_numpy() for c in ("search", "found_id", "score"))
        apart = Searches(ids, labels, vectors, anchor.astype(np.int64), -(-least_percent * score // 100),
                         most_percent * score // 100, False, negatives)
        known = spark.createDataFrame(pa.table({
            "search": pa.array(np.arange(len(anchor), dtype=np.int32)), "anchor_id": ids[anchor],
            "positive_id": positive, "positive_score": score}))
        best_matches(rows, sample, apart).join(F.broadcast(known), "search").select(
            "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.parquet(f"{out}/round={turn}")
    return spark.read.schema(schema).parquet(*(f"{out}/round={turn}" for turn in range(rounds)))
