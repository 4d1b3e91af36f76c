"""Jobs over the exported flow table: clean build, manifest, profiles and screens."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.operators import ingest as ig
from flowrank.operators import profile as pf
from flowrank.session import work_dir
from flowrank.sources.outputs import saved_json
from flowrank.sources.tables import (DEFAULT_RUN, MODEL_FEATURES, NATIVE_COLUMNS, model_run, netflows,
                                     unique_flows)

log = logging.getLogger(__name__)
REDUNDANCY_EXCLUDED = ["DURATION_IN", "DURATION_OUT"]


def clean_flows(spark: SparkSession, base: str) -> DataFrame:
    """The clean, deduplicated, labelled flow table every training and analysis job reads."""
    raw = netflows(spark, base, ["flow_id", *NATIVE_COLUMNS, "Label", "Attack"])
    return ig.clean_flows(raw)


def netflow_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Write the clean flow table with its manifest, and return it.

    Native columns are finite DOUBLEs, copies are collapsed to the smallest flow_id and labels
    read. The table lies in a folder of its own in the shared work folder.
    """
    folder = work_dir(spark, "clean-flows")
    build_clean_table(spark, base, folder)
    return spark.read.parquet(f"{folder}/flows")


def build_clean_table(spark: SparkSession, base: str, out_dir: str) -> dict:
    """Write the clean table as Parquet with its manifest and cleaning counts beside it.

    Returns the cleaning counts and manifest as a dict (also written as JSON).
    """
    clean = clean_flows(spark, base)
    clean.write.mode("overwrite").parquet(f"{out_dir}/flows")
    written = spark.read.parquet(f"{out_dir}/flows")
    stats = dedupe_stats(spark, base).collect()[0].asDict()
    manifest = ig.dataset_manifest(written).collect()[0].asDict()
    record = {**stats, **{k: manifest[k] for k in ("n_rows", "n_features", "attack_rate_pct", "n_classes")},
              "class_counts": dict(manifest["class_counts"] or {})}
    spark.createDataFrame([(json.dumps(record, sort_keys=True),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{out_dir}/manifest")
    log.info("clean flows: %s rows in, %s before dedupe, %s out, %s duplicates removed",
             stats["input_rows"], stats["rows_before_dedupe"], stats["rows"], stats["duplicate_rows_removed"])
    return record


def dedupe_stats(spark: SparkSession, base: str) -> DataFrame:
    raw = netflows(spark, base, ["flow_id", *NATIVE_COLUMNS, "Label", "Attack"])
    return ig.dedupe_stats(raw)


def dataset_manifest(spark: SparkSession, base: str) -> DataFrame:
    return ig.dataset_manifest(clean_flows(spark, base))


def class_counts(spark: SparkSession, base: str) -> DataFrame:
    return ig.class_counts(clean_flows(spark, base))


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    return ig.class_balance(clean_flows(spark, base))


def top_port_attack_rate(spark: SparkSession, base: str, k: int = 15) -> DataFrame:
    return ig.top_port_attack_rate(clean_flows(spark, base), k)


def class_signature(spark: SparkSession, base: str, features=MODEL_FEATURES) -> DataFrame:
    return ig.class_signature(clean_flows(spark, base), list(features))


def example_flow_per_class(spark: SparkSession, base: str, classes=None) -> DataFrame:
    return ig.example_per_class(clean_flows(spark, base), classes)


def raw_sample_sheet(spark: SparkSession, base: str, n: int = 2000) -> DataFrame:
    """The first n clean flows, also written as one CSV file with a header for people to read."""
    rows = ig.first_rows(clean_flows(spark, base), n)
    rows.coalesce(1).write.option("header", True).csv(work_dir(spark, "sample-sheet"))
    return rows


def coerce_features(spark: SparkSession, base: str, features=MODEL_FEATURES) -> DataFrame:
    return ig.coerce_features(unique_flows(spark, base, ["flow_id", *features]), list(features))


def bernoulli_subsample(spark: SparkSession, base: str, fraction: float = 0.27, seed: int = 42) -> DataFrame:
    return ig.bernoulli_subsample(netflows(spark, base), fraction, seed)


def fixed_size_sample(spark: SparkSession, base: str, n: int = 1_500_000, seed: int = 42) -> DataFrame:
    return ig.fixed_size_sample(clean_flows(spark, base), n, seed)


def stratified_split(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    return ig.stratified_split(clean_flows(spark, base), seed=seed)


def class_weight(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    return ig.class_weight(stratified_split(spark, base, seed))


def required_columns_check(spark: SparkSession, base: str, fail: bool = True) -> DataFrame:
    return ig.required_columns_check(netflows(spark, base), fail=fail)


def flow_column_profile(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Profile of the 39 natives over unique flows, flagging the run's model features."""
    feats = model_run(spark, base, run_id)["features"] or []
    flows = unique_flows(spark, base, ["flow_id", *NATIVE_COLUMNS])
    return pf.flow_column_profile(flows, NATIVE_COLUMNS, feats)


def correlation_pairs(spark: SparkSession, base: str) -> DataFrame:
    return pf.correlation_pairs(clean_flows(spark, base), NATIVE_COLUMNS)


def mean_abs_correlation(spark: SparkSession, base: str) -> DataFrame:
    return pf.mean_abs_correlation(correlation_pairs(spark, base))


def redundant_pairs(spark: SparkSession, base: str) -> DataFrame:
    feats = [c for c in NATIVE_COLUMNS if c not in REDUNDANCY_EXCLUDED]
    return pf.redundant_pairs(pf.correlation_pairs(clean_flows(spark, base), feats))


def solo_auc(spark: SparkSession, base: str) -> DataFrame:
    return pf.solo_auc(clean_flows(spark, base), NATIVE_COLUMNS)


def screen_profile(spark: SparkSession, base: str) -> DataFrame:
    return pf.screen_profile(clean_flows(spark, base), NATIVE_COLUMNS)


def eda_summary(spark: SparkSession, base: str, k: int = 15) -> DataFrame:
    """One-row analysis summary, also written as JSON.

    It holds size, attack rate, class counts, redundancy, solo AUCs and top ports.
    """
    clean = clean_flows(spark, base).persist()
    try:
        man = ig.dataset_manifest(clean).collect()[0]
        mac = pf.mean_abs_correlation(pf.correlation_pairs(clean, NATIVE_COLUMNS)).collect()[0]["mean_abs_corr"]
        aucs = {r["feature"]: r["solo_auc"] for r in pf.solo_auc(clean, NATIVE_COLUMNS).collect()
                if r["solo_auc"] is not None}
        ports = [r["L4_DST_PORT"] for r in ig.top_port_attack_rate(clean, k).collect()]
        n = man["n_rows"] or 0
        rate = None if not n else man["attack_rate_pct"] / 100.0
        return saved_json(spark.createDataFrame(
            [(n, rate, dict(man["class_counts"] or {}), mac, aucs, ports)],
            "n_rows bigint, attack_rate double, class_counts map<string,bigint>, mean_abs_corr double, "
            "solo_auc map<string,double>, top_ports array<double>"), "eda-summary")
    finally:
        clean.unpersist()


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating
# the clean table and the class and port summaries over it; tests compare the jobs
# above with these statements.
_NATIVE_DOUBLES = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NATIVE_COLUMNS)
_ALL_FINITE = " AND ".join(f"isfinite({c})" for c in NATIVE_COLUMNS)
_NATIVE_LIST = ", ".join(NATIVE_COLUMNS)

CLEAN_FLOWS_SQL = f"""
WITH typed AS (
  SELECT flow_id, {_NATIVE_DOUBLES}, Label, Attack FROM netflows),
finite AS (SELECT * FROM typed WHERE {_ALL_FINITE}),
grouped AS (
  SELECT min(flow_id) AS flow_id, {_NATIVE_LIST}, Label, Attack
  FROM finite GROUP BY {_NATIVE_LIST}, Label, Attack)
SELECT flow_id, {_NATIVE_LIST},
  CAST(CASE WHEN coalesce(TRY_CAST(trim(Label) AS DOUBLE), 0) <> 0 THEN 1 ELSE 0 END AS INTEGER) AS y_is_attack,
  regexp_replace(replace(Attack, chr(65533), '-'), '^\\s+|\\s+$', '', 'g') AS attack_class
FROM grouped
"""

CLASS_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_FLOWS_SQL})
SELECT attack_class, count(*) AS n FROM clean
WHERE attack_class IS NULL OR upper(attack_class) <> 'BENIGN'
GROUP BY attack_class ORDER BY n DESC, attack_class
"""

CLASS_BALANCE_SQL = f"""
WITH clean AS ({CLEAN_FLOWS_SQL})
SELECT attack_class, y_is_attack, count(*) AS rows,
  100.0 * count(*) / (SELECT count(*) FROM clean) AS share_pct
FROM clean GROUP BY attack_class, y_is_attack
"""

TOP_PORT_ATTACK_RATE_SQL = f"""
WITH clean AS ({CLEAN_FLOWS_SQL})
SELECT L4_DST_PORT, count(*) AS n, avg(y_is_attack) AS attack_rate
FROM clean GROUP BY L4_DST_PORT ORDER BY n DESC, L4_DST_PORT LIMIT 15
"""
