"""Exact ranks, cumulative counts and quantiles without a single-task window.

A naive exact rank uses ``Window.orderBy(v)`` with no partition, which moves every row
into one task.  Here the work is split the way a range partitioner would split it, but
the results are exact and independent of partitioning:

1. ``hist``: one row per (keys, distinct value) with additive counts — combined
   map-side, so a value shared by a third of all rows is still one row.
2. Each value gets a bucket from ascending bounds: fixed bounds for values of known
   range (probabilities, 64-bit hashes), otherwise per-key ``percentile_approx``
   bounds collected once to the driver (keys x buckets numbers) so that a recomputed
   stage sees the same buckets.
3. Per (key, bucket) totals form a small table; a window over it gives each
   bucket's offset.  It is joined back (AQE broadcasts it at runtime when small).
4. A window ``partitionBy(keys, bucket).orderBy(value)`` adds the running sum inside
   the bucket to the bucket's offset.

Samples and splits in the order of a hash need none of this; see ``smallest_hashes``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowrank.session import work_dir

DEFAULT_BUCKETS = 64
#: Rows of one hash prefix that are few enough to be ordered on the driver.
FEW_ROWS = 20_000
_KEY = "_rk"


def unit_bounds(buckets: int = 256) -> list[float]:
    """Fixed bucket bounds for values in [0, 1] (probabilities, shares)."""
    return [i / buckets for i in range(1, buckets)]


def volume_bounds(buckets: int = 256, top: float = 64.0) -> list[float]:
    """Fixed bucket bounds for log-scale volumes ln(1 + bytes) ≥ 0."""
    return [top * i / buckets for i in range(1, buckets)]


def _with_key(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    if keys:
        return df, list(keys)
    return df.withColumn(_KEY, F.lit(0)), [_KEY]


def _count_le(arr: Column, v: Column) -> Column:
    return F.size(F.filter(arr, lambda b: b <= v))


def _data_bounds(hist: DataFrame, kcols: list[str], value: str, buckets: int) -> DataFrame:
    """Bucket bounds per key, written once: a recomputed stage must see the same buckets."""
    probs = [i / buckets for i in range(1, buckets)]
    path = work_dir(hist.sparkSession, "rank-bounds")
    found = F.percentile_approx(F.col(value).cast("double"), probs, 10000)
    (hist.groupBy(*kcols).agg(found.alias("_b"))
     .select(*kcols, F.array_sort(F.array_distinct(F.coalesce("_b", F.array().cast("array<double>")))).alias("_bounds"))
     .write.parquet(path))
    return hist.sparkSession.read.parquet(path)


def cumulative(hist: DataFrame, keys: list[str], value: str, sums: list[str],
               bounds: list[float] | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact running sums over ascending ``value`` within each key.

    ``hist`` holds at most one row per (keys, value) and no NaN value.  Adds, for each
    column ``s`` in ``sums``: ``s_lt`` (sum over smaller values of the key) and
    ``s_total``.
    """
    hist, kcols = _with_key(hist, keys)
    v = F.col(value).cast("double")
    if bounds is None:
        bdf = _data_bounds(hist, kcols, value, buckets)
        bucketed = (hist.join(bdf, on=kcols, how="inner")
                    .withColumn("_bucket", _count_le(F.col("_bounds"), v)).drop("_bounds"))
    else:
        arr = F.array(*[F.lit(float(b)) for b in sorted(bounds)])
        bucketed = hist.withColumn("_bucket", _count_le(arr, v))
    per_bucket = bucketed.groupBy(*kcols, "_bucket").agg(*[F.sum(F.col(s)).alias(s) for s in sums])
    before = Window.partitionBy(*kcols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*kcols)
    per_bucket = per_bucket.select(
        *kcols, "_bucket",
        *[F.coalesce(F.sum(F.col(s)).over(before), F.lit(0)).alias(f"_off_{s}") for s in sums],
        *[F.sum(F.col(s)).over(whole).alias(f"{s}_total") for s in sums])
    within = (Window.partitionBy(*kcols, "_bucket").orderBy(F.col(value))
              .rowsBetween(Window.unboundedPreceding, -1))
    out = bucketed.join(per_bucket, on=kcols + ["_bucket"], how="inner")
    out = out.select(
        *hist.columns, "_bucket",
        *[(F.col(f"_off_{s}") + F.coalesce(F.sum(F.col(s)).over(within), F.lit(0))).alias(f"{s}_lt")
          for s in sums],
        *[F.col(f"{s}_total") for s in sums])
    out = out.drop("_bucket")
    return out.drop(_KEY) if not keys else out


def value_histogram(df: DataFrame, keys: list[str], value: str,
                    positives: str | None = None) -> DataFrame:
    """One row per (keys, value): ``n`` rows and, optionally, ``pos`` = sum of a 0/1 column."""
    aggs = [F.count(F.lit(1)).alias("n")]
    if positives is not None:
        aggs.append(F.sum(F.col(positives).cast("long")).alias("pos"))
    return df.groupBy(*keys, value).agg(*aggs)


def _lerp(a: Column, b: Column, t: Column) -> Column:
    """numpy's linear blend: exact at both ends, switching form at t = 0.5."""
    d = b - a
    return F.when(t >= 0.5, b - d * (F.lit(1.0) - t)).otherwise(a + d * t)


def quantile_frame(df: DataFrame, keys: list[str], value: str, probs: list[float],
                   bounds: list[float] | None = None) -> DataFrame:
    """Exact linear-interpolation quantiles (position q·(n−1)) of ``value`` per key.

    Lazy: returns (keys..., qi, q, quantile), one row per key and probability.  Null
    values are ignored; NaN must be filtered out by the caller.
    """
    base = df.filter(F.col(value).isNotNull())
    cum = cumulative(value_histogram(base, keys, value), keys, value, ["n"], bounds)
    qs = F.array(*[F.struct(F.lit(i).alias("qi"), F.lit(float(q)).alias("q")) for i, q in enumerate(probs)])

    def pos(x):
        return x["q"] * (F.col("n_total") - 1).cast("double")

    def lo_rank(x):
        return F.floor(pos(x)) + 1

    def hi_rank(x):
        return F.ceil(pos(x)) + 1

    def inside(r):
        return (F.col("n_lt") < r) & (r <= F.col("n_lt") + F.col("n"))

    hits = cum.select(
        *keys, F.col(value).cast("double").alias("_v"),
        F.explode(F.transform(
            F.filter(qs, lambda x: inside(lo_rank(x)) | inside(hi_rank(x))),
            lambda x: F.struct(x["qi"].alias("qi"), x["q"].alias("q"),
                               inside(lo_rank(x)).alias("is_lo"), inside(hi_rank(x)).alias("is_hi"),
                               (pos(x) - F.floor(pos(x))).alias("w")))).alias("_h"))
    g = hits.groupBy(*keys, F.col("_h.qi").alias("qi")).agg(
        F.first("_h.q").alias("q"),
        F.max(F.when(F.col("_h.is_lo"), F.col("_v"))).alias("_a"),
        F.max(F.when(F.col("_h.is_hi"), F.col("_v"))).alias("_b"),
        F.max("_h.w").alias("_w"))
    return g.select(*keys, "qi", "q", _lerp(F.col("_a"), F.col("_b"), F.col("_w")).alias("quantile"))


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                    bounds: list[float] | None = None) -> dict:
    """Collected form of :func:`quantile_frame`: {key tuple: [quantile per prob]}."""
    rows = quantile_frame(df, keys, value, probs, bounds).collect()
    out: dict = {}
    for r in rows:
        kt = tuple(r[k] for k in keys)
        out.setdefault(kt, [None] * len(probs))[r["qi"]] = r["quantile"]
    return out


def rank_lookup(df: DataFrame, keys: list[str], value: str, ranks: DataFrame,
                bounds: list[float] | None = None) -> DataFrame:
    """Value at given 1-based ascending ranks per key.

    ``ranks`` has the key columns plus ``_ranks`` (array of longs); it is small (one row
    per key) and is broadcast.  Returns (keys..., _rank, _v, n_lt, n): the distinct value
    holding each rank, with the count of smaller values.
    """
    base = df.filter(F.col(value).isNotNull())
    cum = cumulative(value_histogram(base, keys, value), keys, value, ["n"], bounds)
    cum, kcols = _with_key(cum, keys)
    ranks, _ = _with_key(ranks, keys)
    joined = cum.join(F.broadcast(ranks), on=kcols, how="inner")
    hit = joined.select(
        *kcols, F.col(value).alias("_v"), "n_lt", "n",
        F.explode(F.filter("_ranks", lambda r: (F.col("n_lt") < r) & (r <= F.col("n_lt") + F.col("n"))))
        .alias("_rank"))
    return hit.drop(_KEY) if not keys else hit


def order_points(df: DataFrame, keys: list[str], value: str, tiebreak: str,
                 ranks: dict, bounds: list[float] | None = None) -> dict:
    """Exact order statistics on (value, tiebreak) ascending within each key.

    ``ranks`` maps key tuple (``()`` without keys) -> list of 1-based ranks.  Returns
    {(key tuple, rank): (value, tiebreak or None)}; the tiebreak is None when the value
    holds a single row, so "up to this point" means "value ≤ v".  A value shared by
    many rows is resolved by a second order statistic on the tiebreak inside it, so even
    a value holding a third of all rows is split over tasks.  The tiebreak must be
    unique within a key.  Only the cut points reach the driver.
    """
    spark = df.sparkSession
    key_fields = [df.schema[k] for k in keys]
    wanted = {kt: sorted({int(r) for r in rs if r and r > 0}) for kt, rs in ranks.items()}
    wanted = {kt: rs for kt, rs in wanted.items() if rs}
    if not wanted:
        return {}
    rschema = T.StructType([T.StructField(f.name, f.dataType, True) for f in key_fields]
                           + [T.StructField("_ranks", T.ArrayType(T.LongType()), True)])
    rdf = spark.createDataFrame([kt + (rs,) for kt, rs in wanted.items()], rschema)
    located = {}
    for r in rank_lookup(df, keys, value, rdf, bounds).collect():
        kt = tuple(r[k] for k in keys)
        located[(kt, int(r["_rank"]))] = (r["_v"], int(r["_rank"]) - int(r["n_lt"]), int(r["n"]))
    shared: dict = {}
    for (kt, _), (v, inner_rank, n) in located.items():
        if n > 1:
            shared.setdefault((kt, v), set()).add(inner_rank)
    tie = {}
    if shared:
        inner = df.filter(_match_any(keys, value, list(shared))).withColumn("_tv", F.col(value))
        ischema = T.StructType([T.StructField(f.name, f.dataType, True) for f in key_fields]
                               + [T.StructField("_tv", df.schema[value].dataType, True),
                                  T.StructField("_ranks", T.ArrayType(T.LongType()), True)])
        idf = spark.createDataFrame([kt + (v, sorted(rs)) for (kt, v), rs in shared.items()], ischema)
        for r in rank_lookup(inner, keys + ["_tv"], tiebreak, idf).collect():
            tie[(tuple(r[k] for k in keys), r["_tv"], int(r["_rank"]))] = r["_v"]
    out = {}
    for (kt, rank), (v, inner_rank, n) in located.items():
        out[(kt, rank)] = (v, tie[(kt, v, inner_rank)] if n > 1 else None)
    return out


def _match_any(keys: list[str], value: str, pairs: list) -> Column:
    cond = None
    for kt, v in pairs:
        c = F.col(value) == F.lit(v)
        for k, kv in zip(keys, kt):
            c = c & F.col(k).eqNullSafe(F.lit(kv))
        cond = c if cond is None else (cond | c)
    return cond


def smallest_hashes(df: DataFrame, key: str | None, value: str, tiebreak: str, counts: dict) -> Column:
    """Whether a row is among the ``counts[key]`` smallest of its key by (``value``, ``tiebreak``).

    ``value`` is an evenly spread 64-bit hash. Rows are counted by its first bits; only inside the one
    prefix that holds a key's cut are they counted by the next bits, until a few rows are left, of
    which the last one to take is picked. So no row moves, and what the driver sees stays small.
    """
    same = {k: F.lit(True) if key is None else F.col(key).eqNullSafe(F.lit(k)) for k in counts}
    group = F.lit(None).cast("int").alias("_k") if key is None else F.col(key).alias("_k")
    taken = {k: F.lit(False) for k, n in counts.items() if not n}
    inside, left, kept = {k: same[k] for k, n in counts.items() if n}, dict(counts), 0
    while inside:
        kept += 12
        prefix = F.shiftright(value, 64 - kept)
        rows = df.filter(reduce(Column.__or__, inside.values())).groupBy(group, prefix.alias("_p")).count().collect()
        small = {}
        for k in list(inside):
            for r in sorted((r for r in rows if r["_k"] == k or key is None), key=lambda r: r["_p"]):
                if left[k] <= r["count"]:
                    break
                left[k] -= r["count"]
            else:  # fewer rows than asked for
                taken[k] = F.lit(True)
                del inside[k]
                continue
            inside[k] = same[k] & (prefix == r["_p"])
            if r["count"] <= FEW_ROWS or kept == 60:
                small[k] = inside.pop(k)
        if small:
            points = df.filter(reduce(Column.__or__, small.values())).select(group, value, tiebreak).collect()
            for k in small:
                h, t = sorted((r[1], r[2]) for r in points if r["_k"] == k or key is None)[left[k] - 1]
                taken[k] = (F.col(value) < F.lit(h)) | ((F.col(value) == F.lit(h)) & (F.col(tiebreak) <= F.lit(t)))
    return reduce(Column.__or__, [same[k] & taken[k] for k in counts], F.lit(False))
