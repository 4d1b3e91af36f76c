"""Detection and ranking metrics over a scored set with columns ``p`` (score) and ``y`` (0/1).

Everything that depends on score order (threshold fit, ROC-AUC, average precision,
curves) is answered from one exact score histogram with running counts
(:func:`score_curve`), so no step sorts all rows in one task and ties are handled
exactly.  Point metrics are single-pass aggregates with map-side partial aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowrank.functions.expr import LOG_EPS, is_benign
from flowrank.operators.rankhist import cumulative, exact_quantiles, unit_bounds, value_histogram

FALLBACK_THRESHOLD = 0.50
DEFAULT_FLOORS = (0.70, 0.95, 0.99)
ANALYST_MINUTES_PER_ALERT = 5.0


def score_curve(scored: DataFrame, score: str = "p", label: str = "y",
                bounds: list[float] | None = None) -> DataFrame:
    """One row per distinct score with exact counts at and above it.

    Columns: v (score), n, pos, neg, n_ge, pos_ge, neg_ge, neg_lt, n_total, pos_total,
    neg_total.  Scores are probabilities, so fixed [0, 1] buckets split the work.
    """
    hist = value_histogram(scored.select(F.col(score).alias("v"), F.col(label).alias("y")),
                           [], "v", "y")
    cum = cumulative(hist, [], "v", ["n", "pos"], bounds if bounds is not None else unit_bounds())
    return (cum.select(
        "v", "n", "pos",
        (F.col("n") - F.col("pos")).alias("neg"),
        (F.col("n_total") - F.col("n_lt")).alias("n_ge"),
        (F.col("pos_total") - F.col("pos_lt")).alias("pos_ge"),
        ((F.col("n_total") - F.col("n_lt")) - (F.col("pos_total") - F.col("pos_lt"))).alias("neg_ge"),
        (F.col("n_lt") - F.col("pos_lt")).alias("neg_lt"),
        "n_total", "pos_total",
        (F.col("n_total") - F.col("pos_total")).alias("neg_total")))


def operating_points(scored: DataFrame, floors: list[float],
                     fallback: float = FALLBACK_THRESHOLD) -> DataFrame:
    """Threshold and counts at it for each precision floor, in one pass over the curve.

    The threshold for a floor is the lowest distinct score whose precision at-or-above
    it meets the floor — the highest recall at that floor — even when a larger score
    dips below the floor.  Without a qualifying score the fallback threshold is used.
    One row per floor: floor, threshold, fallback_used, flagged, tp, positives.
    """
    curve = score_curve(scored)
    point = F.struct("v", "n_ge", "pos_ge")
    aggs = [F.min_by(point, F.when(F.col("pos_ge") / F.col("n_ge") >= F.lit(float(f)), F.col("v"))).alias(f"q{i}")
            for i, f in enumerate(floors)]
    aggs += [F.min_by(point, F.when(F.col("v") >= F.lit(float(fallback)), F.col("v"))).alias("fb"),
             F.max("pos_total").alias("P")]
    a = curve.agg(*aggs)
    rows = []
    for i, f in enumerate(floors):
        q = F.col(f"q{i}")
        used = q.isNull()
        rows.append(F.struct(
            F.lit(float(f)).alias("floor"),
            F.when(used, F.lit(float(fallback))).otherwise(q["v"]).cast("double").alias("threshold"),
            used.alias("fallback_used"),
            F.coalesce(F.when(used, F.col("fb.n_ge")).otherwise(q["n_ge"]), F.lit(0)).cast("long").alias("flagged"),
            F.coalesce(F.when(used, F.col("fb.pos_ge")).otherwise(q["pos_ge"]), F.lit(0)).cast("long").alias("tp"),
            F.coalesce(F.col("P"), F.lit(0)).cast("long").alias("positives")))
    return a.select(F.inline(F.array(*rows)))


def fit_threshold(scored: DataFrame, floor: float = 0.70,
                  fallback: float = FALLBACK_THRESHOLD) -> DataFrame:
    """The operating point for one precision floor (see :func:`operating_points`).

    One row: threshold, fallback_used, precision, recall, tp, fp, flagged at p ≥ threshold.
    """
    op = operating_points(scored, [floor], fallback)
    tp, fl, pos = F.col("tp"), F.col("flagged"), F.col("positives")
    return op.select(
        "threshold", "fallback_used",
        F.coalesce(F.try_divide(tp.cast("double"), fl), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(tp.cast("double"), pos), F.lit(0.0)).alias("recall"),
        "tp", (fl - tp).alias("fp"), "flagged")


def floor_tradeoff(scored: DataFrame, floors=DEFAULT_FLOORS,
                   fallback: float = FALLBACK_THRESHOLD) -> DataFrame:
    """Threshold, precision, recall, misses and false alarms at several precision floors."""
    op = operating_points(scored, [float(f) for f in floors], fallback)
    tp, fl, pos = F.col("tp"), F.col("flagged"), F.col("positives")
    return op.select(
        "floor", "threshold",
        F.coalesce(F.try_divide(tp.cast("double"), fl), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(tp.cast("double"), pos), F.lit(0.0)).alias("recall"),
        (pos - tp).alias("fn"), (fl - tp).alias("fp"))


def threshold_value(scored: DataFrame, floor: float = 0.70,
                    fallback: float = FALLBACK_THRESHOLD) -> float:
    return float(operating_points(scored, [floor], fallback).collect()[0]["threshold"])


def flow_metrics(scored: DataFrame, threshold: float,
                 minutes_per_alert: float = ANALYST_MINUTES_PER_ALERT) -> DataFrame:
    """Confusion cells and point metrics at ``threshold`` in one aggregate pass."""
    y = F.col("y")
    pred = F.col("p") >= F.lit(float(threshold))
    pc = F.least(F.greatest(F.col("p"), F.lit(LOG_EPS)), F.lit(1.0 - LOG_EPS))
    ll = -(F.when(y == 1, F.log(pc)).otherwise(F.log(F.lit(1.0) - pc)))
    a = scored.agg(
        F.count_if(~pred & (y == 0)).alias("tn"), F.count_if(pred & (y == 0)).alias("fp"),
        F.count_if(~pred & (y == 1)).alias("fn"), F.count_if(pred & (y == 1)).alias("tp"),
        F.avg((F.col("p") - y) ** 2).alias("brier"), F.avg(ll).alias("_ll"),
        F.avg(y.cast("double")).alias("_base"), F.avg(pred.cast("double")).alias("_pred"),
        F.countDistinct(y).alias("_classes"))
    tp, fp, fn, tn = [F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn")]
    precision = F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0))
    recall = F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))
    root = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    mcc = F.when(root == 0, F.lit(0.0)).otherwise((tp * tn - fp * fn) / root)
    return a.select(
        "tn", "fp", "fn", "tp",
        precision.alias("precision"), recall.alias("recall"), f1.alias("f1"), mcc.alias("mcc"),
        F.col("brier").cast("double").alias("brier"),
        F.when(F.col("_classes") == 2, F.col("_ll")).cast("double").alias("log_loss"),
        (F.col("_base") * 100).alias("base_rate_pct"),
        (100 * fn / F.greatest(fn + tp, F.lit(1.0))).alias("fn_rate_pct"),
        (100 * (F.lit(1.0) - F.col("_pred"))).alias("alert_reduction_pct"),
        F.try_divide(fp, (fp + tp) * F.lit(minutes_per_alert / 60.0)).alias("fp_per_analyst_hour"))


def auc_and_ap(scored: DataFrame) -> DataFrame:
    """Tie-aware ROC-AUC and step-wise average precision, one row: roc_auc, avg_precision."""
    c = score_curve(scored)
    a = c.agg(
        F.sum(F.col("pos").cast("double") * (F.col("neg_lt") + F.col("neg") / 2.0)).alias("_num"),
        F.sum(F.col("pos").cast("double") * (F.col("pos_ge") / F.col("n_ge"))).alias("_ap"),
        F.max("pos_total").alias("P"), F.max("neg_total").alias("N"))
    P, N = F.col("P").cast("double"), F.col("N").cast("double")
    return a.select(
        F.when((P > 0) & (N > 0), F.col("_num") / (P * N)).alias("roc_auc"),
        F.when(P > 0, F.col("_ap") / P).alias("avg_precision"))


def average_precision(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Step-wise average precision per key, from rows of p with counts n and pos.

    One row per key: the keys and avg_precision, null without positives.
    """
    hist = counts.groupBy(*keys, "p").agg(F.sum("n").alias("n"), F.sum("pos").alias("pos"))
    cum = cumulative(hist, keys, "p", ["n", "pos"], unit_bounds())
    at_or_above = (F.col("pos_total") - F.col("pos_lt")) / (F.col("n_total") - F.col("n_lt"))
    return cum.groupBy(*keys).agg(
        (F.sum(F.col("pos") * at_or_above) / F.nullif(F.max("pos_total"), F.lit(0))).alias("avg_precision"))


def ranking_metrics(test: DataFrame, train: DataFrame) -> DataFrame:
    """ROC-AUC and average precision on test, ROC-AUC on train, and the gap."""
    t = auc_and_ap(test).collect()[0]
    tr = auc_and_ap(train).collect()[0]
    gap = None if t["roc_auc"] is None or tr["roc_auc"] is None else tr["roc_auc"] - t["roc_auc"]
    schema = T.StructType([T.StructField(n, T.DoubleType(), True) for n in
                           ("roc_auc_test", "avg_precision_test", "roc_auc_train", "roc_gap")])
    return test.sparkSession.createDataFrame(
        [(t["roc_auc"], t["avg_precision"], tr["roc_auc"], gap)], schema)


def roc_curve(scored: DataFrame) -> DataFrame:
    """(threshold, fpr, tpr) per distinct score plus the (null, 0, 0) start point."""
    c = score_curve(scored)
    pts = c.select(
        F.col("v").alias("threshold"),
        F.try_divide(F.col("neg_ge").cast("double"), F.col("neg_total")).alias("fpr"),
        F.try_divide(F.col("pos_ge").cast("double"), F.col("pos_total")).alias("tpr"))
    start = scored.sparkSession.createDataFrame(
        [(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return start.unionByName(pts)


def pr_curve(scored: DataFrame) -> DataFrame:
    """(threshold, precision, recall, base_rate) per distinct score."""
    c = score_curve(scored)
    return c.select(
        F.col("v").alias("threshold"),
        (F.col("pos_ge") / F.col("n_ge")).cast("double").alias("precision"),
        F.try_divide(F.col("pos_ge").cast("double"), F.col("pos_total")).alias("recall"),
        (F.col("pos_total") / F.col("n_total")).cast("double").alias("base_rate"))


def top_k(scored: DataFrame, k: int) -> DataFrame:
    """The k highest scores, ties by flow_id ascending (a bounded top-k, not a full sort)."""
    return scored.orderBy(F.col("p").desc(), F.col("flow_id").asc()).limit(int(k))


def precision_at_k(scored: DataFrame, k: int = 1000) -> DataFrame:
    """Hit rate among the k best-scored flows and its lift over the base rate."""
    base = scored.agg(F.avg(F.col("y").cast("double")).alias("base"))
    top = top_k(scored.select("flow_id", "p", "y"), k).agg(F.avg(F.col("y").cast("double")).alias("pk"))
    b = base.collect()[0]["base"]
    return top.select(
        F.lit(int(k)).cast("int").alias("k"),
        F.col("pk").alias("precision_at_k"),
        (F.col("pk") / F.lit(max(b if b is not None else 0.0, 1e-9))).alias("lift_at_k"))


def ndcg_at_k(scored: DataFrame, k: int = 100) -> DataFrame:
    """Normalised discounted cumulative gain of the first k queue positions."""
    positives = scored.agg(F.sum(F.col("y").cast("long")).alias("P")).collect()[0]["P"] or 0
    ideal = sum(1.0 / math.log2(i + 1) for i in range(1, min(int(k), int(positives)) + 1))
    top = top_k(scored.select("flow_id", "p", "y"), k)
    pos = F.row_number().over(Window.orderBy(F.col("p").desc(), F.col("flow_id").asc()))
    dcg = top.withColumn("_i", pos).agg(
        F.sum(F.col("y") / F.log2(F.col("_i") + 1)).alias("dcg"))
    return dcg.select(
        F.lit(int(k)).cast("int").alias("k"),
        (F.coalesce(F.col("dcg"), F.lit(0.0)) / F.lit(ideal) if ideal > 0 else F.lit(0.0))
        .cast("double").alias("ndcg"))


def per_class_recall(scored: DataFrame, threshold: float) -> DataFrame:
    """Recall per attack class (benign excluded case-insensitively) and the weakest class."""
    attacks = scored.filter(~F.coalesce(is_benign("attack_class"), F.lit(False)))
    per = attacks.groupBy("attack_class").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("p") >= F.lit(float(threshold))).cast("double")).alias("recall"))
    # The per-class table holds one row per class, so ordering it whole is cheap.
    order = Window.orderBy(F.col("recall").asc(), F.col("n").desc(), F.col("attack_class").asc_nulls_first())
    return (per.withColumn("weakest", F.row_number().over(order) == 1)
            .orderBy(F.col("n").desc(), F.col("attack_class").asc_nulls_first()))


def calibration_bins(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Mean predicted vs observed attack rate in equal-count score bins (exact edges)."""
    probs = [i / bins for i in range(bins + 1)]
    q = exact_quantiles(scored.select("p"), [], "p", probs)
    if not q:
        return scored.sparkSession.createDataFrame(
            [], "bin int, n bigint, mean_predicted double, observed_rate double")
    inner = q[()][1:-1]
    b = F.lit(1)
    for e in inner:
        b = b + F.when(F.col("p") > F.lit(float(e)), 1).otherwise(0)
    return (scored.withColumn("bin", b.cast("int")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("p").alias("mean_predicted"),
        F.avg(F.col("y").cast("double")).alias("observed_rate")).orderBy("bin"))
