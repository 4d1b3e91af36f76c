"""Monitoring jobs: drift baselines and PSI, confirmed labels, served quality, retrain signals."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.functions.expr import label_flag, volume
from flowrank.operators import drift as dr
from flowrank.operators import evaluate as ev
from flowrank.operators import feedback as fb
from flowrank.operators import ingest as ig
from flowrank.operators.scored import run_scores
from flowrank.session import work_dir
from flowrank.sources.outputs import latest_version, replaced, saved_json, versions
from flowrank.sources.tables import (DEFAULT_RUN, NATIVE_COLUMNS, VOLUME_FEATURE, model_run, netflows,
                                     read_table, unique_flows)

log = logging.getLogger(__name__)


def drift_baseline(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN, features=None) -> DataFrame:
    """Training-time distribution of the run's model features over unique, uncleaned flows."""
    feats = list(features or model_run(spark, base, run_id)["features"] or [])
    flows = unique_flows(spark, base, ["flow_id", *[f for f in feats if f in NATIVE_COLUMNS]])
    return dr.drift_baseline(flows, feats)


def eda_baseline_step(spark: SparkSession, base: str, features=NATIVE_COLUMNS) -> DataFrame:
    """Drift baseline of every listed feature plus the label balance row.

    Fails when a required input column is missing.  The baseline is also written as JSON.
    """
    ig.required_columns_check(netflows(spark, base), fail=True)
    feats = list(features)
    flows = unique_flows(spark, base, ["flow_id", *[f for f in feats], "Label"])
    rows = dr.baseline_rows(flows, feats)
    lab = flows.agg(F.count(F.lit(1)).alias("n"), F.sum(label_flag("Label")).alias("pos")).collect()[0]
    n, pos = lab["n"] or 0, lab["pos"] or 0
    out = [(r["feature"], r["status"], r["edges"], r["proportions"], r["null_rate"], None, None, None)
           for r in rows]
    out.append(("__label__", "label", None, None, None, (pos / n) if n else None, pos, n - pos))
    df = spark.createDataFrame(out, "feature string, status string, edges array<double>, "
                                    "proportions array<double>, null_rate double, positive_rate double, "
                                    "positives bigint, negatives bigint")
    return saved_json(df, "drift-baseline")


def run_baselines(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN) -> list[dict]:
    rows = read_table(spark, base, "drift_baselines").filter(F.col("run_id") == run_id).collect()
    return [r.asDict() for r in rows]


def feature_psi(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Daily PSI of each baseline feature of the run (day = date of first_seen)."""
    baselines = run_baselines(spark, base, run_id)
    feats = [b["feature"] for b in baselines]
    cols = ["flow_id", "first_seen", *[f for f in dict.fromkeys(feats) if f in netflows(spark, base).columns]]
    return dr.feature_psi(unique_flows(spark, base, cols), baselines)


def score_psi(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Daily PSI of served alert probabilities against the run's probability grid."""
    run = model_run(spark, base, run_id)
    s = run_scores(spark, base, run_id, split=None)
    thr = run["threshold"]
    alerts = s.filter(F.col("p") >= F.lit(thr)) if thr is not None else s.limit(0)
    return dr.grid_psi(alerts.select(F.to_date("scored_at").alias("day"), F.col("p").alias("value")),
                       run["p_grid"])


def volume_psi(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Daily PSI of alert traffic volume against the run's volume grid."""
    run = model_run(spark, base, run_id)
    vf = run["volume_feature"] or VOLUME_FEATURE
    s = run_scores(spark, base, run_id, split=None)
    thr = run["threshold"]
    alerts = s.filter(F.col("p") >= F.lit(thr)) if thr is not None else s.limit(0)
    flows = unique_flows(spark, base, ["flow_id", vf])
    j = alerts.join(flows, on="flow_id", how="inner")
    return dr.grid_psi(j.select(F.to_date("scored_at").alias("day"), volume(vf).alias("value")),
                       run["vol_grid"])


def _confirmed(spark: SparkSession, base: str) -> DataFrame:
    decisive, _ = fb.decisive_feedback(read_table(spark, base, "label_feedback"), netflows(spark, base, ["flow_id"]))
    return fb.current_labels(decisive)


def feedback_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Current confirmed label per known flow: latest decisive analyst decision wins."""
    table = work_dir(spark, "confirmed-labels")
    merged = upsert_confirmed_labels(spark, read_table(spark, base, "label_feedback"),
                                     netflows(spark, base, ["flow_id"]), table)
    log.info("confirmed labels in %s: %s", table, merged)
    return confirmed_labels(spark, table, merged["version"])


def upsert_confirmed_labels(spark: SparkSession, new_feedback: DataFrame, known_flows: DataFrame,
                            table_dir: str) -> dict:
    """Merge a batch of analyst decisions into the confirmed-label table under ``table_dir``.

    The table keeps all decisive decisions, one row per feedback_id, as versioned Parquet
    snapshots ``v=<n>``. Decisions on unknown flows are kept in quarantine: in the snapshot, but
    not ``known``. Merging a batch twice, or two batches in either order, gives the same table.
    A snapshot whose write was cut short is passed over. Other verdicts are only counted.
    """
    decisive, unknown = fb.decisive_feedback(new_feedback, known_flows)
    columns = ["feedback_id", "flow_id", "analyst", "decided_at", "verdict", "attack_class", "label", "known"]
    merged = (decisive.withColumn("known", F.lit(True)).select(columns)
              .unionByName(unknown.withColumn("known", F.lit(False)).select(columns)))
    before = latest_version(spark, table_dir)
    if before:
        merged = merged.unionByName(spark.read.parquet(before).select(columns))
    # A flow that was unknown may have arrived since; then the known row stays.
    latest = merged.groupBy("feedback_id").agg(F.max_by(F.struct(*columns[1:]), "known").alias("d"))
    quarantined = replaced(latest.select("feedback_id", "d.*"), table_dir).filter(~F.col("known")).count()
    version = max(versions(spark, table_dir))
    ignored = new_feedback.filter(~fb.normalised_verdict().isin(list(fb.DECISIVE))).count()
    return {"version": version, "quarantined": quarantined, "ignored_non_decisive": ignored}


def confirmed_labels(spark: SparkSession, table_dir: str, version: int) -> DataFrame:
    """The current label of every known flow in one snapshot of the table."""
    return fb.current_labels(spark.read.parquet(f"{table_dir}/v={version}").filter("known"))


def served_performance(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Served quality on analyst-confirmed labels against the monitor floors."""
    thr = model_run(spark, base, run_id)["threshold"]
    labels = _confirmed(spark, base)
    s = run_scores(spark, base, run_id, split=None).select("flow_id", "p")
    j = labels.join(s, on="flow_id", how="inner").select(
        "flow_id", "p", F.col("label").alias("y"), "attack_class").persist()
    try:
        pred = (F.col("p") >= F.lit(thr)) if thr is not None else F.lit(False)
        a = j.agg(F.count(F.lit(1)).alias("n"),
                  F.count_if(pred & (F.col("y") == 1)).alias("tp"),
                  F.count_if(pred & (F.col("y") == 0)).alias("fp"),
                  F.count_if(~pred & (F.col("y") == 1)).alias("fn")).collect()[0]
        ap = ev.auc_and_ap(j).collect()[0]["avg_precision"] if a["n"] else None
        rec = (j.filter((F.col("y") == 1) & F.col("attack_class").isNotNull())
               .groupBy("attack_class").agg(F.avg(pred.cast("double")).alias("r"))
               .agg(F.min("r").alias("m")).collect()[0]["m"])
    finally:
        j.unpersist()
    tp, fp, fn = a["tp"], a["fp"], a["fn"]
    fn_rate = fn / max(fn + tp, 1)
    precision = tp / (tp + fp) if (tp + fp) else None
    return spark.createDataFrame(
        [(a["n"], fn_rate, precision, ap, rec,
          fn_rate > fb.FN_RATE_MAX,
          precision is not None and precision < fb.PRECISION_MIN,
          ap is not None and ap < fb.PR_AUC_MIN,
          rec is not None and rec < fb.CLASS_RECALL_MIN)],
        "n bigint, fn_rate double, precision double, pr_auc double, min_class_recall double, "
        "fn_rate_alarm boolean, precision_alarm boolean, pr_auc_alarm boolean, class_alarm boolean")


PSI_BOUNDS = {"feature_psi": 0.25, "score_psi": 0.20, "volume_psi": 0.20}


def monitoring_run(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN, out_dir: str | None = None) -> DataFrame:
    """Run all drift and performance monitors of the served model as one job.

    One row per reading: monitor, day (null for performance, which covers all decisions), subject,
    value, its bound, and status: 'alert', 'warn', 'ok', or 'skipped' for a value that couldn't be
    measured. All readings are written below ``out_dir``, and the alerts to a log of their own.
    """
    def daily(name: str, rows: DataFrame, subject: str | None, status: F.Column) -> DataFrame:
        return rows.select(
            F.lit(name).alias("monitor"), "day", (F.lit(subject) if subject else F.col("feature")).alias("subject"),
            F.col("psi").alias("value"), F.lit(PSI_BOUNDS[name]).alias("bound"), status.alias("status"))

    def flagged(flag: F.Column, value: F.Column) -> F.Column:
        return F.when(F.coalesce(flag, F.lit(False)), "alert").when(value.isNull(), "skipped").otherwise("ok")
    floors = [("fn_rate", "fn_rate_alarm", fb.FN_RATE_MAX), ("precision", "precision_alarm", fb.PRECISION_MIN),
              ("pr_auc", "pr_auc_alarm", fb.PR_AUC_MIN), ("min_class_recall", "class_alarm", fb.CLASS_RECALL_MIN)]
    quality = served_performance(spark, base, run_id).select(F.inline(F.array(*[F.struct(
        F.lit("performance").alias("monitor"), F.lit(None).cast("date").alias("day"), F.lit(metric).alias("subject"),
        F.col(metric).alias("value"), F.lit(bound).alias("bound"),
        flagged(F.col(alarm), F.col(metric)).alias("status")) for metric, alarm, bound in floors])))
    by_flag = flagged(F.col("alert"), F.col("psi"))
    readings = (daily("feature_psi", feature_psi(spark, base, run_id), None, F.col("status"))
                .unionByName(daily("score_psi", score_psi(spark, base, run_id), "probability", by_flag))
                .unionByName(daily("volume_psi", volume_psi(spark, base, run_id), "volume", by_flag))
                .unionByName(quality))
    out_dir = out_dir or work_dir(spark, "monitoring")
    readings.write.parquet(f"{out_dir}/readings")
    written = spark.read.schema(readings.schema).parquet(f"{out_dir}/readings")
    written.filter(F.col("status") == "alert").coalesce(1).write.option("ignoreNullFields", "false").json(f"{out_dir}/alerts")
    return written


def retrain_signals(spark: SparkSession, base: str, now=None) -> DataFrame:
    """New-data, label-volume and model-age triggers checked against the run guards."""
    runs = [r.asDict() for r in read_table(spark, base, "model_runs").collect()]
    ok = [r for r in runs if r["status"] != "failed"]
    last = max(ok, key=lambda r: r["trained_at"]) if ok else None
    latest_any = max((r["trained_at"] for r in runs), default=None)
    flows = unique_flows(spark, base, ["flow_id", "exported_at"])
    wm = last["data_watermark"] if last else None
    a = flows.agg(F.count(F.lit(1)).alias("total"), F.max("exported_at").alias("latest"),
                  F.count_if(F.col("exported_at") > F.lit(wm)).alias("new") if wm is not None
                  else F.count(F.lit(1)).alias("new")).collect()[0]
    n_now = now or a["latest"]
    labels = _confirmed(spark, base)
    new_lab = (labels.filter(F.col("decided_at") > F.lit(wm)).count() if wm is not None else labels.count())
    total, new_rows = a["total"], a["new"]
    rows_trained = (last or {}).get("rows_trained")
    new_data = bool(last and rows_trained is not None and new_rows >= 0.10 * rows_trained) or last is None
    age = ((n_now - last["trained_at"]).total_seconds() / 86400.0) if (last and n_now) else None
    model_age = age is not None and age >= fb.MODEL_AGE_DAYS
    label_volume = new_lab >= fb.LABEL_VOLUME
    first_blocked = last is None and total < fb.FIRST_TRAIN_MIN_ROWS
    shrink = bool(last and rows_trained is not None and total < fb.SHRINK_BLOCK * rows_trained)
    cooldown = bool(latest_any and n_now and (n_now - latest_any).total_seconds() < fb.COOLDOWN_HOURS * 3600)
    retrain = (new_data or label_volume or model_age) and not (first_blocked or shrink or cooldown)
    return spark.createDataFrame(
        [(new_rows, new_data, new_lab, label_volume, age, model_age, first_blocked, shrink, cooldown, retrain)],
        "new_rows bigint, new_data boolean, new_labelled bigint, label_volume boolean, model_age_days double, "
        "model_age boolean, first_train_blocked boolean, shrink_blocked boolean, cooldown_blocked boolean, "
        "retrain boolean")


def rescreen_signal(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Re-screen when a monitored feature drifts to alert level or the input schema changed."""
    psi = feature_psi(spark, base, run_id)
    alert_feats = sorted({r["feature"] for r in psi.filter(F.col("status") == "alert")
                         .select("feature").distinct().collect()})
    req = ig.required_columns_check(netflows(spark, base), fail=False).collect()
    cols = set(netflows(spark, base).columns)
    missing = [b["feature"] for b in run_baselines(spark, base, run_id) if b["feature"] not in cols]
    changed = any(not r["ok"] for r in req) or bool(missing)
    return spark.createDataFrame([(alert_feats, changed, bool(alert_feats) or changed)],
                                 "psi_alert_features array<string>, schema_changed boolean, rescreen boolean")
