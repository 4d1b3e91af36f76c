"""Evaluation and routing jobs of one model run over its scored flows.

Each job takes the folder holding the tables and returns a DataFrame.  The scored set
of a run is the run's flow_scores rows (one per flow, exact repeats collapsed) joined
to the flow table's truth; see :func:`flowrank.operators.scored.scored_set`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.operators import evaluate as ev
from flowrank.operators import gates as gt
from flowrank.operators import priority as pr
from flowrank.operators import routing as rt
from flowrank.operators.scored import scored_set
from flowrank.session import work_dir
from flowrank.sources.outputs import saved_json
from flowrank.sources.tables import DEFAULT_RUN, model_run

log = logging.getLogger(__name__)


def run_threshold(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN) -> float | None:
    t = model_run(spark, base, run_id)["threshold"]
    return None if t is None else float(t)


def fit_threshold(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN,
                  floor: float = 0.70, fallback: float = ev.FALLBACK_THRESHOLD) -> DataFrame:
    """Highest-recall threshold meeting the precision floor on the run's test flows."""
    return ev.fit_threshold(scored_set(spark, base, run_id), floor, fallback)


def floor_tradeoff(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN,
                   floors=ev.DEFAULT_FLOORS) -> DataFrame:
    """Operating points at several precision floors."""
    return ev.floor_tradeoff(scored_set(spark, base, run_id), floors)


def flow_metrics(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN,
                 threshold: float | None = None) -> DataFrame:
    """Confusion cells and point metrics at the run's stored threshold."""
    t = run_threshold(spark, base, run_id) if threshold is None else threshold
    return ev.flow_metrics(scored_set(spark, base, run_id), t)


def ranking_metrics(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """ROC-AUC and average precision on test, ROC-AUC on train and the gap."""
    return ev.ranking_metrics(scored_set(spark, base, run_id, "test"),
                              scored_set(spark, base, run_id, "train"))


def roc_curve(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return ev.roc_curve(scored_set(spark, base, run_id))


def pr_curve(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return ev.pr_curve(scored_set(spark, base, run_id))


def precision_at_k(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN, k: int = 1000) -> DataFrame:
    return ev.precision_at_k(scored_set(spark, base, run_id), k)


def ndcg_at_k(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN, k: int = 100) -> DataFrame:
    return ev.ndcg_at_k(scored_set(spark, base, run_id), k)


def per_class_recall(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN,
                     threshold: float | None = None) -> DataFrame:
    t = run_threshold(spark, base, run_id) if threshold is None else threshold
    return ev.per_class_recall(scored_set(spark, base, run_id), t)


def calibration_bins(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return ev.calibration_bins(scored_set(spark, base, run_id))


def _alerts(spark: SparkSession, base: str, run_id: str) -> DataFrame:
    t = run_threshold(spark, base, run_id)
    e = scored_set(spark, base, run_id)
    return e if t is None else e.filter(F.col("p") >= F.lit(t))


def priority_rank(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """In-sample 0-100 priority of each test alert of the run."""
    return pr.priority_rank(_alerts(spark, base, run_id).select("flow_id", "p", "vol")).select(
        "flow_id", "p", "vol", "priority")


def decile_report(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """First-rank priority deciles of the run's test alerts with hit counts."""
    path = work_dir(spark, "ranked-alerts")
    pr.priority_rank(_alerts(spark, base, run_id).select("flow_id", "p", "vol", "y")).write.parquet(path)
    return pr.decile_report(spark.read.parquet(path))


def priority_grids(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Serving grids fitted on the run's test alerts."""
    ranked = pr.priority_rank(_alerts(spark, base, run_id).select("flow_id", "p", "vol"))
    return pr.priority_grids(ranked)


def served_priority(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Served verdict, grid priority and decile of every test flow from the run's bundle."""
    run = model_run(spark, base, run_id)
    e = scored_set(spark, base, run_id).select("flow_id", "p", "vol")
    s = pr.served_priority(e, run["threshold"], run["p_grid"], run["vol_grid"], run["decile_edges"],
                           run["priority_weights"])
    return s.select("flow_id", F.col("p").alias("probability"), "verdict", "priority", "decile")


def _served(spark: SparkSession, base: str, run_id: str) -> DataFrame:
    return served_priority(spark, base, run_id).withColumnRenamed("probability", "p")


def _routed(spark: SparkSession, base: str, run_id: str, seed: int = 42) -> DataFrame:
    return rt.risk_records(_served(spark, base, run_id), seed)


def risk_records(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN, seed: int = 42) -> DataFrame:
    """Routing record per served test flow, also written as JSON lines."""
    return saved_json(_routed(spark, base, run_id, seed), "risk-records")


def audit_sample(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN, seed: int = 42) -> DataFrame:
    """Seeded exact-size audit sample of NORMAL-routed flows."""
    return rt.audit_sample(_served(spark, base, run_id), seed)


def risk_queue_export(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN,
                      cap: int = rt.QUEUE_CAP) -> DataFrame:
    """The capped analyst queue, written as JSON lines, with alert, export and withheld counts."""
    queue = saved_json(rt.risk_queue(_routed(spark, base, run_id), cap), "risk-queue")
    counts = queue.select("alerts_total", "exported", "withheld").first() or (0, 0, 0)
    log.info("risk queue: %s alerts, %s exported, %s withheld", *counts)
    return queue


def routing_summary(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return rt.routing_summary(_routed(spark, base, run_id))


def soar_queue(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return rt.soar_queue(_routed(spark, base, run_id))


def _first(df: DataFrame) -> dict:
    rows = df.collect()
    return rows[0].asDict() if rows else {}


def _weakest(spark: SparkSession, base: str, run_id: str) -> dict:
    """The weakest attack class row of per_class_recall (empty when no attack class)."""
    return _first(per_class_recall(spark, base, run_id).filter(F.col("weakest")))


def _gate_values(spark: SparkSession, base: str, run_id: str) -> tuple[dict, dict, dict]:
    flow = _first(flow_metrics(spark, base, run_id))
    ranking = _first(ranking_metrics(spark, base, run_id))
    values = gt.gate_vocabulary(flow, ranking)
    values["weakest_recall"] = _weakest(spark, base, run_id).get("recall")
    return flow, ranking, values


def acceptance_gates(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Pass or fail the run against the acceptance floors, one flag per gate."""
    _, _, values = _gate_values(spark, base, run_id)
    return gt.gate_flags_frame(spark, gt.gate_flags(values))


def gate_metrics(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Run metrics as (metric, value) pairs in the gate vocabulary; unmeasured ones absent."""
    flow = _first(flow_metrics(spark, base, run_id))
    ranking = _first(ranking_metrics(spark, base, run_id))
    return gt.gate_metrics_frame(spark, gt.gate_vocabulary(flow, ranking))


RUN_RECORD_COLUMNS = (
    "run_id STRING, n_test BIGINT, attack_rate DOUBLE, threshold DOUBLE, roc_auc_test DOUBLE, "
    "avg_precision_test DOUBLE, roc_gap DOUBLE, precision DOUBLE, recall DOUBLE, f1 DOUBLE, mcc DOUBLE, "
    "brier DOUBLE, fn_rate_pct DOUBLE, alert_reduction_pct DOUBLE, precision_at_1000 DOUBLE, "
    "lift_at_1000 DOUBLE, ndcg_at_100 DOUBLE, weakest_class STRING, weakest_recall DOUBLE, all_pass BOOLEAN")


def run_metrics_record(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """One record of the run's results, also written as JSON.

    It holds sizes, threshold, metrics, the weakest class and the gate outcome.
    """
    flow, ranking, values = _gate_values(spark, base, run_id)
    size = _first(scored_set(spark, base, run_id).agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("rate")))
    at_k = _first(precision_at_k(spark, base, run_id, 1000))
    ndcg = _first(ndcg_at_k(spark, base, run_id, 100))
    weakest = _weakest(spark, base, run_id)
    record = (
        run_id, size.get("n"), size.get("rate"), _first(fit_threshold(spark, base, run_id)).get("threshold"),
        ranking.get("roc_auc_test"), ranking.get("avg_precision_test"), ranking.get("roc_gap"),
        flow.get("precision"), flow.get("recall"), flow.get("f1"), flow.get("mcc"), flow.get("brier"),
        flow.get("fn_rate_pct"), flow.get("alert_reduction_pct"),
        at_k.get("precision_at_k"), at_k.get("lift_at_k"), ndcg.get("ndcg"),
        weakest.get("attack_class"), weakest.get("recall"), gt.gate_flags(values)["all_pass"])
    return saved_json(spark.createDataFrame([record], RUN_RECORD_COLUMNS), "run-metrics")


# Reference SQL (DuckDB dialect) for the default run's test flows at its stored
# threshold; tests compare the jobs above with these statements.
_EVAL_SET_SQL = f"""
scores AS (
  SELECT DISTINCT flow_id, probability AS p FROM flow_scores
  WHERE run_id = '{DEFAULT_RUN}' AND split = 'test'),
truth AS (
  SELECT DISTINCT flow_id,
    CASE WHEN coalesce(TRY_CAST(trim(Label) AS DOUBLE), 0) <> 0 THEN 1 ELSE 0 END AS y,
    regexp_replace(replace(Attack, chr(65533), '-'), '^\\s+|\\s+$', '', 'g') AS attack_class
  FROM netflows),
e AS (
  SELECT s.flow_id, s.p, t.y, t.attack_class,
    CASE WHEN s.p >= (SELECT threshold FROM model_runs WHERE run_id = '{DEFAULT_RUN}')
         THEN 1 ELSE 0 END AS pred
  FROM scores s JOIN truth t USING (flow_id))
"""

FLOW_METRICS_SQL = f"""
WITH {_EVAL_SET_SQL},
c AS (
  SELECT
    count(*) FILTER (WHERE pred = 0 AND y = 0) AS tn,
    count(*) FILTER (WHERE pred = 1 AND y = 0) AS fp,
    count(*) FILTER (WHERE pred = 0 AND y = 1) AS fn,
    count(*) FILTER (WHERE pred = 1 AND y = 1) AS tp,
    avg((p - y) * (p - y)) AS brier,
    avg(-(y * ln(greatest(least(p, 1 - 2.220446049250313e-16), 2.220446049250313e-16))
          + (1 - y) * ln(1 - greatest(least(p, 1 - 2.220446049250313e-16), 2.220446049250313e-16)))) AS ll,
    count(DISTINCT y) AS classes, avg(y) AS base, avg(pred) AS flagged
  FROM e),
r AS (
  SELECT *,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
    sqrt(CAST(tp + fp AS DOUBLE) * (tp + fn) * (tn + fp) * (tn + fn)) AS root
  FROM c)
SELECT tn, fp, fn, tp, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
  CASE WHEN root > 0 THEN (CAST(tp AS DOUBLE) * tn - CAST(fp AS DOUBLE) * fn) / root ELSE 0 END AS mcc,
  brier,
  CASE WHEN classes = 2 THEN ll END AS log_loss,
  100 * base AS base_rate_pct,
  100.0 * fn / greatest(fn + tp, 1) AS fn_rate_pct,
  100 * (1 - flagged) AS alert_reduction_pct,
  CASE WHEN fp + tp > 0 THEN fp / ((fp + tp) * 5.0 / 60) END AS fp_per_analyst_hour
FROM r
"""

PER_CLASS_RECALL_SQL = f"""
WITH {_EVAL_SET_SQL},
k AS (
  SELECT attack_class, count(*) AS n, avg(pred) AS recall FROM e
  WHERE attack_class IS NULL OR upper(attack_class) <> 'BENIGN'
  GROUP BY attack_class)
SELECT attack_class, n, recall,
  row_number() OVER (ORDER BY recall, n DESC, attack_class NULLS FIRST) = 1 AS weakest
FROM k ORDER BY n DESC, attack_class
"""

PRECISION_AT_K_SQL = f"""
WITH {_EVAL_SET_SQL},
top AS (SELECT y FROM e ORDER BY p DESC, flow_id LIMIT 1000)
SELECT 1000 AS k, (SELECT avg(y) FROM top) AS precision_at_k,
  (SELECT avg(y) FROM top) / greatest((SELECT avg(y) FROM e), 1e-9) AS lift_at_k
"""
