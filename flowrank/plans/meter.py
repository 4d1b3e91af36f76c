"""Jobs over raw flow-meter captures: raw build, profile, decisions and flattening."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.operators import ingest as ig
from flowrank.operators import meter as mt
from flowrank.session import work_dir
from flowrank.sources import captures as sc
from flowrank.sources.tables import read_table

log = logging.getLogger(__name__)


def captures(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "meter_flows")


def raw_table(spark: SparkSession, base: str) -> DataFrame:
    """Raw meter table: day tag, measurements pinned to DOUBLE, labels untouched."""
    return mt.raw_build(captures(spark, base))


def meter_raw_build(spark: SparkSession, base: str) -> DataFrame:
    """Write the raw meter table by day, with its manifest, and return it: one row per capture row."""
    folder, schema = work_dir(spark, "meter-raw"), raw_table(spark, base).schema
    write_raw_table(spark, base, folder)
    return spark.read.schema(schema).parquet(f"{folder}/raw").select(schema.names)


def write_raw_table(spark: SparkSession, base: str, out_dir: str) -> dict:
    """Write the raw table partitioned by day, with rows per day and raw label counts."""
    raw_table(spark, base).write.mode("overwrite").partitionBy("_day").parquet(f"{out_dir}/raw")
    per_day = mt.rows_per_day(captures(spark, base)).collect()
    manifest = {
        "rows_per_day": {r["_day"]: 0 for r in per_day if r["_day"] is not None},
        "label_counts": {},
    }
    for r in per_day:
        if r["_day"] is None:
            manifest["label_counts"][str(r["label"])] = r["n"]
        else:
            manifest["rows_per_day"][r["_day"]] += r["n"]
    manifest["rows"] = sum(manifest["rows_per_day"].values())
    spark.createDataFrame([(json.dumps(manifest, sort_keys=True),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{out_dir}/manifest")
    return manifest


def write_captures(headers: DataFrame, columns: list[str], raw: DataFrame, out_dir: str) -> DataFrame:
    """Write new captures by day, with the columns that differ per file and a manifest beside them.

    The manifest has one row per day and label, with its rows; a row without a day per label totals
    all days. Returns the table as written.
    """
    spark = raw.sparkSession
    raw.write.partitionBy("_day").parquet(f"{out_dir}/raw")
    sc.reconcile_headers(headers, columns).write.json(f"{out_dir}/columns")
    written = spark.read.schema(raw.schema).parquet(f"{out_dir}/raw").select(raw.columns)
    written.cube("_day", "label").agg(F.count("*").alias("rows"), F.grouping_id().alias("level")).select(
        F.element_at(F.array(*map(F.lit, ["label of day", "day", "label", "all"])), F.col("level").cast("int") + 1)
        .alias("counted"), "_day", "label", "rows").coalesce(1).write.option("ignoreNullFields", "false").json(
        f"{out_dir}/manifest")
    return written


def capture_folder_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Load newly delivered capture files, held line by line in ``capture_lines``, into a raw capture table.

    The first file by path sets the columns, and the others are matched by name. The table is
    written by day, with a report of missing and extra columns per file and a manifest.
    """
    lines = read_table(spark, base, "capture_lines", ["line_id", "file_path", "line_no", "text"])
    headers = sc.capture_headers(lines.where("line_no = 1"))
    columns = sc.reference_columns(headers)
    return write_captures(headers, columns, sc.capture_rows(lines, headers, columns), work_dir(spark, "captures"))


def load_capture_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load a folder of capture CSV files, below which they may lie in further folders, into ``out_dir``."""
    headers = sc.folder_headers(spark, folder)
    columns = sc.reference_columns(headers)
    return write_captures(headers, columns, sc.folder_rows(spark, folder, headers, columns), out_dir)


def meter_schema_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Missing and extra columns of every newly delivered capture file against the first one."""
    lines = read_table(spark, base, "capture_lines", ["file_path", "line_no", "text"])
    headers = sc.capture_headers(lines.where("line_no = 1"))
    return sc.reconcile_headers(headers, sc.reference_columns(headers)).orderBy("file")


def raw_column_profile(spark: SparkSession, base: str) -> DataFrame:
    return mt.raw_column_profile(raw_table(spark, base))


def duplicate_columns(spark: SparkSession, base: str) -> DataFrame:
    return mt.duplicate_columns(raw_table(spark, base))


def column_decisions(spark: SparkSession, base: str) -> DataFrame:
    raw = raw_table(spark, base)
    return mt.column_decisions(mt.raw_column_profile(raw), mt.duplicate_columns(raw))


def decision_summary(spark: SparkSession, base: str) -> DataFrame:
    return mt.decision_summary(column_decisions(spark, base))


def flatten_provenance(spark: SparkSession, base: str) -> DataFrame:
    raw = raw_table(spark, base)
    prof = mt.raw_column_profile(raw)
    return mt.flatten_provenance(prof, mt.column_decisions(prof, mt.duplicate_columns(raw)))


def label_normalise(spark: SparkSession, base: str) -> DataFrame:
    return mt.label_normalise(captures(spark, base))


def rows_per_day(spark: SparkSession, base: str) -> DataFrame:
    return mt.rows_per_day(captures(spark, base))


def attack_rate_by_day(spark: SparkSession, base: str) -> DataFrame:
    return mt.attack_rate_by_day(captures(spark, base))


def meter_flatten(spark: SparkSession, base: str) -> DataFrame:
    """Write the model-ready meter table, planned from the column decisions, and return it.

    Provenance and class balance are written beside it.
    """
    folder = work_dir(spark, "meter-flat")
    build_flattened(spark, base, folder)
    return spark.read.parquet(f"{folder}/flattened")


def build_flattened(spark: SparkSession, base: str, out_dir: str) -> dict:
    """Write the flattened table, provenance and class balance; return the counts."""
    raw = raw_table(spark, base).persist()
    try:
        prof = mt.raw_column_profile(raw).persist()
        decisions = mt.column_decisions(prof, mt.duplicate_columns(raw)).persist()
        rows = [r.asDict() for r in decisions.collect()]
        flat, cells = mt.flatten(raw, rows)
        flat.write.mode("overwrite").parquet(f"{out_dir}/flattened")
        written = spark.read.parquet(f"{out_dir}/flattened")
        mt.flatten_provenance(prof, decisions).coalesce(1).write.mode("overwrite") \
            .option("header", True).csv(f"{out_dir}/provenance")
        balance = ig.class_balance(written)
        balance.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out_dir}/class_balance")
        before = raw.count()
        after = written.count()
        stats = {"rows_before_dedupe": before, "rows": after, "duplicate_rows_removed": before - after,
                 "cells_filled": cells.collect()[0]["cells_filled"]}
        log.info("flattened meter table: %s", stats)
        return stats
    finally:
        raw.unpersist()


# Reference SQL (DuckDB dialect) for the capture-label summaries; tests compare the
# jobs above with these statements.
_DAY_SQL = "CASE WHEN strpos(source_file, '.pcap') > 0 THEN left(source_file, strpos(source_file, '.pcap') - 1) ELSE source_file END"

ROWS_PER_DAY_SQL = f"""
WITH d AS (
  SELECT {_DAY_SQL} AS _day, regexp_replace(label, '^\\s+|\\s+$', '', 'g') AS label FROM meter_flows)
SELECT _day, label, count(*) AS n FROM d GROUP BY _day, label
UNION ALL
SELECT NULL AS _day, label, count(*) AS n FROM d GROUP BY label
"""

LABEL_NORMALISE_SQL = """
WITH c AS (
  SELECT label AS raw_label, count(*) AS n FROM meter_flows GROUP BY label),
k AS (
  SELECT raw_label, n,
    coalesce(regexp_replace(regexp_replace(replace(raw_label, chr(65533), '-'), '\\s+', ' ', 'g'),
                            '^\\s+|\\s+$', '', 'g'), 'None') AS attack_class
  FROM c)
SELECT raw_label, attack_class,
  CAST(CASE WHEN upper(attack_class) = 'BENIGN' THEN 0 ELSE 1 END AS INTEGER) AS y_is_attack, n
FROM k
"""

ATTACK_RATE_BY_DAY_SQL = f"""
WITH k AS (
  SELECT {_DAY_SQL} AS _day,
    coalesce(regexp_replace(regexp_replace(replace(label, chr(65533), '-'), '\\s+', ' ', 'g'),
                            '^\\s+|\\s+$', '', 'g'), 'None') AS attack_class
  FROM meter_flows)
SELECT _day, count(*) AS rows,
  count(*) FILTER (WHERE upper(attack_class) <> 'BENIGN') AS attacks,
  count(*) FILTER (WHERE upper(attack_class) <> 'BENIGN') / count(*) AS attack_rate
FROM k GROUP BY _day
"""

