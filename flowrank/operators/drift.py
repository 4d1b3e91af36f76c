"""Drift baselines and population stability (PSI) of features, scores and volumes.

Baselines use exact decile edges of each feature's finite values.  Daily PSI bins the
day's values against stored edges (values outside the range fall in the end bins) and
compares bin shares with the baseline shares:

    PSI = Σ_bins (a − e) · ln(a / e),  a and e each floored at 1e-6.

Empty bins are accounted for without materialising a (day × bin) grid: every bin's
"empty" term is summed once per feature from the baseline, and each observed bin
replaces its empty term by its real one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowrank.functions.expr import bin_index, is_finite
from flowrank.operators.rankhist import exact_quantiles

PSI_FLOOR = 1e-6
DECILES = [i / 10 for i in range(11)]
FEATURE_WARN, FEATURE_ALERT = 0.10, 0.25
SCORE_ALERT = 0.20


def _floor(x: float) -> float:
    return max(x, PSI_FLOOR)


def empty_term(e: float) -> float:
    """PSI term of a bin with no observed value: (1e-6 − e)·ln(1e-6 / e)."""
    ef = _floor(e)
    return (PSI_FLOOR - ef) * math.log(PSI_FLOOR / ef)


def baseline_rows(flows: DataFrame, features: list[str]) -> list[dict]:
    """Training-time distribution per feature: status, decile edges, bin shares, null rate."""
    spark = flows.sparkSession
    present = [f for f in features if f in flows.columns]
    nulls = flows.agg(F.count(F.lit(1)).alias("_n"),
                      *[F.count_if(F.col(f).isNull() | F.isnan(F.col(f).cast("double"))).alias(f)
                        for f in present]).collect()[0]
    n = nulls["_n"]
    long = (flows.select(*[F.col(f).cast("double").alias(f) for f in present])
            .unpivot([], present, "feature", "value").filter(is_finite("value")))
    q = exact_quantiles(long, ["feature"], "value", DECILES) if present else {}
    edges = {f: sorted(set(v for v in q[(f,)])) for f in present if (f,) in q}
    measured = {f: e for f, e in edges.items() if len(e) >= 2}
    props: dict = {}
    if measured:
        edf = spark.createDataFrame([(f, e) for f, e in measured.items()], "feature string, edges array<double>")
        counts = (long.join(F.broadcast(edf), on="feature", how="inner")
                  .withColumn("bin", bin_index("value", "edges"))
                  .groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("c")).collect())
        per: dict = {}
        for r in counts:
            per.setdefault(r["feature"], {})[r["bin"]] = r["c"]
        for f, e in measured.items():
            k = len(e) - 1
            tot = sum(per.get(f, {}).values())
            props[f] = [per.get(f, {}).get(b, 0) / tot for b in range(1, k + 1)]
    out = []
    for f in features:
        null_rate = (nulls[f] / n) if (f in present and n) else (1.0 if n else None)
        if f not in edges:
            out.append({"feature": f, "status": "unmeasured", "edges": None, "proportions": None,
                        "null_rate": None, "value": None})
        elif f not in measured:
            out.append({"feature": f, "status": "constant", "edges": edges[f], "proportions": None,
                        "null_rate": null_rate, "value": edges[f][0]})
        else:
            out.append({"feature": f, "status": "measured", "edges": edges[f], "proportions": props[f],
                        "null_rate": null_rate, "value": None})
    return out


BASELINE_SCHEMA = ("feature string, status string, edges array<double>, proportions array<double>, "
                   "null_rate double, value double")


def drift_baseline(flows: DataFrame, features: list[str]) -> DataFrame:
    rows = baseline_rows(flows, features)
    return flows.sparkSession.createDataFrame(
        [(r["feature"], r["status"], r["edges"], r["proportions"], r["null_rate"], r["value"]) for r in rows],
        BASELINE_SCHEMA)


def baseline_median(edges: list[float] | None, proportions: list[float] | None) -> float | None:
    """The median that a stored distribution implies, by linear interpolation inside its bin."""
    if not edges:
        return None
    below = 0.0
    for low, high, share in zip(edges, edges[1:], proportions or []):
        if below + share >= 0.5:
            return low + (high - low) * (0.5 - below) / share
        below += share
    return edges[-1]


def psi_by_day(values: DataFrame, spec: list[tuple]) -> DataFrame:
    """Daily PSI per key.

    ``values``: (day, key, value) rows, value already the monitored number (non-finite
    values are ignored but their (day, key) still yields a row).  ``spec``: list of
    (key, edges, expected shares) for keys that can be scored; other keys give null.
    Returns (day, key, n, psi) — n = finite values of that day and key.
    """
    spark = values.sparkSession
    good = [(k, list(e), list(p), sum(empty_term(x) for x in p)) for k, e, p in spec
            if e is not None and p is not None and len(e) >= 2]
    sdf = spark.createDataFrame(good, "key string, edges array<double>, props array<double>, t0 double")
    v = values.withColumn("_fin", is_finite("value"))
    j = v.join(F.broadcast(sdf.select("key", "edges")), on="key", how="left")
    binned = j.withColumn("bin", F.when(F.col("_fin") & F.col("edges").isNotNull(),
                                        bin_index("value", "edges")))
    # The expected shares are arrays, which would have Spark sort all values; they join the few counts instead.
    per_bin = (binned.groupBy("day", "key", "bin").agg(F.count_if(F.col("_fin")).alias("c"))
               .join(F.broadcast(sdf.drop("edges")), on="key", how="left"))
    w = Window.partitionBy("day", "key")
    per_bin = per_bin.withColumn("n", F.sum("c").over(w))
    a = F.greatest(F.col("c") / F.col("n"), F.lit(PSI_FLOOR))
    e = F.greatest(F.element_at("props", F.col("bin")), F.lit(PSI_FLOOR))
    e0 = (F.lit(PSI_FLOOR) - e) * F.log(F.lit(PSI_FLOOR) / e)
    term = F.when(F.col("bin").isNotNull(), (a - e) * F.log(a / e) - e0)
    return per_bin.groupBy("day", "key").agg(
        F.max("n").alias("n"),
        F.sum(term).alias("_s"), F.max("t0").alias("t0"), F.max(F.col("bin").isNotNull()).alias("_has")
    ).select("day", "key", F.col("n").cast("long").alias("n"),
             F.when(F.col("_has") & (F.col("n") > 0), F.col("_s") + F.col("t0")).alias("psi"))


def grid_spec(grid) -> tuple[list[float] | None, list[float] | None]:
    """Edges and expected shares from a 101-point grid's decile points.

    Edges are grid values at positions 0, 10, ..., 100 with duplicates removed; each of
    the ten decile intervals counts toward the bin its left end falls in.
    """
    if not grid or len(grid) < 101:
        return None, None
    pts = [float(grid[i]) for i in range(0, 101, 10)]
    edges = sorted(set(pts))
    k = len(edges) - 1
    if k < 1:
        return edges, None
    shares = [0.0] * k
    for j in range(10):
        b = sum(1 for x in edges if x <= pts[j])
        b = min(max(b, 1), k)
        shares[b - 1] += 0.1
    return edges, shares


def feature_psi(flows: DataFrame, baselines: list[dict], day_col: str = "first_seen") -> DataFrame:
    """Daily PSI per baseline feature with ok / warn / alert / skipped status."""
    feats = [b["feature"] for b in baselines]
    cols = [(F.col(f).cast("double") if f in flows.columns else F.lit(None).cast("double")).alias(f)
            for f in feats]
    long = (flows.select(F.to_date(F.col(day_col)).alias("day"), *cols)
            .unpivot(["day"], feats, "key", "value"))
    spec = [(b["feature"], b["edges"], b["proportions"]) for b in baselines if b["status"] == "measured"]
    psi = psi_by_day(long, spec)
    status = (F.when(F.col("psi").isNull(), "skipped").when(F.col("psi") >= FEATURE_ALERT, "alert")
              .when(F.col("psi") >= FEATURE_WARN, "warn").otherwise("ok"))
    return psi.select("day", F.col("key").alias("feature"), "n", "psi", status.alias("status")) \
        .orderBy("day", "feature")


def grid_psi(values: DataFrame, grid, alert_at: float = SCORE_ALERT) -> DataFrame:
    """Daily PSI of (day, value) rows against a stored 101-point grid."""
    edges, shares = grid_spec(grid)
    spec = [("v", edges, shares)] if shares is not None else []
    psi = psi_by_day(values.select("day", F.lit("v").alias("key"), F.col("value").cast("double").alias("value")),
                     spec)
    return psi.select("day", "n", "psi", F.coalesce(F.col("psi") >= F.lit(alert_at), F.lit(False)).alias("alert")) \
        .orderBy("day")
