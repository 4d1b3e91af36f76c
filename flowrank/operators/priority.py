"""Alert priority: in-sample percentile ranks, serving grids, served priority and deciles.

In-sample priority ranks each alert's probability and traffic volume among all alerts
(average rank for ties).  The serving side replaces the ranks by positions on stored
101-point grids, so scoring a flow is a map-only expression with the grids inlined as
array literals — no join, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowrank.functions.expr import decile_from_edges, double_array, grid_position
from flowrank.operators.rankhist import (cumulative, order_points, quantile_frame, unit_bounds,
                                         value_histogram, volume_bounds)

DEFAULT_WEIGHTS = (0.7, 0.3)
GRID_PROBS = [i / 100 for i in range(101)]
DECILE_PROBS = [i / 10 for i in range(11)]


def percent_rank(rows: DataFrame, value: str, out: str, bounds: list[float] | None = None) -> DataFrame:
    """Add ``out`` = average rank of ``value`` among all rows, divided by the row count.

    Ties share the mean of their ranks, so the result lies in (0, 1].  The rank table
    has one row per distinct value; it is joined back on the value.  A value shared by
    a large share of rows is one row of that table, and AQE's skew handling splits the
    hot side of the join.
    """
    hist = value_histogram(rows.select(F.col(value).alias("_x")), [], "_x")
    cum = cumulative(hist, [], "_x", ["n"], bounds)
    table = cum.select(F.col("_x"),
                       ((F.col("n_lt") + (F.col("n") + 1) / 2.0) / F.col("n_total")).alias(out))
    return rows.join(table.withColumnRenamed("_x", value), on=value, how="inner")


def priority_rank(alerts: DataFrame, weights=DEFAULT_WEIGHTS) -> DataFrame:
    """In-sample priority of alerts: 100·(w_p·pct(p) + w_v·pct(vol)).

    ``alerts`` has flow_id, p, vol (and anything else, kept).
    """
    wp, wv = (float(w) for w in weights)
    r = percent_rank(alerts, "p", "_pct_p", unit_bounds())
    r = percent_rank(r, "vol", "_pct_v", volume_bounds())
    return (r.withColumn("priority", F.lit(100.0) * (F.lit(wp) * F.col("_pct_p") + F.lit(wv) * F.col("_pct_v")))
            .drop("_pct_p", "_pct_v"))


def first_rank_deciles(ranked: DataFrame, value: str = "priority", tiebreak: str = "flow_id",
                       deciles: int = 10) -> DataFrame:
    """Equal-count deciles of ``value`` by first rank (ties broken by ``tiebreak``).

    With ranks r = 1..n, decile = max(1, ceil(10·(r−1)/(n−1))).  Instead of numbering
    every row, the 9 rank boundaries are located as exact order statistics and each row
    is compared with them, so the work stays distributed even when one value repeats.
    """
    n = ranked.count()
    if n == 0:
        return ranked.withColumn("decile", F.lit(None).cast("int"))
    if n == 1:
        return ranked.withColumn("decile", F.lit(1))
    # smallest rank r with ceil(10(r-1)/(n-1)) >= d  <=>  r = floor((d-1)(n-1)/10) + 2
    starts = {d: ((d - 1) * (n - 1)) // deciles + 2 for d in range(2, deciles + 1)}
    starts = {d: r for d, r in starts.items() if r <= n}
    pts = order_points(ranked, [], value, tiebreak, {(): sorted(set(starts.values()))})
    dec: Column = F.lit(1)
    for d, r in starts.items():
        v, tb = pts[((), r)]
        if tb is None:
            reached = F.col(value) >= F.lit(v)
        else:
            reached = (F.col(value) > F.lit(v)) | ((F.col(value) == F.lit(v)) & (F.col(tiebreak) >= F.lit(tb)))
        dec = dec + F.when(reached, 1).otherwise(0)
    return ranked.withColumn("decile", dec.cast("int"))


def decile_report(ranked: DataFrame) -> DataFrame:
    """Per first-rank decile: mean priority, alerts, hits and hit rate (%)."""
    d = first_rank_deciles(ranked)
    return (d.groupBy("decile").agg(
        F.avg("priority").alias("mean_priority"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("y").cast("long")).alias("hits"))
        .withColumn("hit_pct", F.lit(100.0) * F.col("hits") / F.col("n"))
        .orderBy("decile"))


def fit_grids(ranked: DataFrame) -> dict:
    """Serving grids from ranked alerts: 101 quantiles of p and vol, 11 of priority."""
    stacked = ranked.select(F.inline(F.array(
        F.struct(F.lit("p").alias("which"), F.col("p").cast("double").alias("x")),
        F.struct(F.lit("vol").alias("which"), F.col("vol").cast("double").alias("x")),
        F.struct(F.lit("priority").alias("which"), F.col("priority").cast("double").alias("x")))))
    q = quantile_frame(stacked, ["which"], "x", GRID_PROBS).collect()
    grids = {"p": [None] * 101, "vol": [None] * 101, "priority": [None] * 101}
    for r in q:
        grids[r["which"]][r["qi"]] = r["quantile"]
    n = 0 if grids["p"][0] is None else None
    return {
        "p_grid": [] if n == 0 else grids["p"],
        "vol_grid": [] if n == 0 else grids["vol"],
        "decile_edges": [] if n == 0 else [grids["priority"][i * 10] for i in range(11)],
    }


def priority_grids(ranked: DataFrame) -> DataFrame:
    """One row: p_grid, vol_grid, decile_edges and the alert count."""
    g = fit_grids(ranked)
    n = ranked.count()
    return ranked.sparkSession.createDataFrame(
        [(g["p_grid"], g["vol_grid"], g["decile_edges"], n)],
        "p_grid array<double>, vol_grid array<double>, decile_edges array<double>, n_alerts bigint")


def served_priority(scored: DataFrame, threshold: float | None, p_grid, vol_grid, decile_edges,
                    weights=DEFAULT_WEIGHTS) -> DataFrame:
    """Verdict, grid priority and stored-edge decile for every scored flow (map-only).

    ``scored`` has p and vol.  Alerts get priority = 100·(w_p·g(p) + w_v·g(vol)) where g is
    the position on the stored grid; NORMAL rows get null priority and decile.
    """
    wp, wv = (float(w) for w in (weights or DEFAULT_WEIGHTS))
    pg = double_array(p_grid or [])
    vg = double_array(vol_grid or [])
    edges = double_array(decile_edges or [])
    alert = (F.col("p") >= F.lit(threshold)) if threshold is not None else F.lit(False)
    pri = F.lit(100.0) * (F.lit(wp) * grid_position(F.col("p"), pg) + F.lit(wv) * grid_position(F.col("vol"), vg))
    dec = decile_from_edges(pri, edges) if decile_edges else F.lit(None).cast("int")
    return (scored
            .withColumn("verdict", F.when(alert, "ALERT").otherwise("NORMAL"))
            .withColumn("priority", F.when(alert, pri))
            .withColumn("decile", F.when(alert, dec).cast("int")))
