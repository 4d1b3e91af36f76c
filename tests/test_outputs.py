"""Jobs leave their results in the shared work folder, and stored models score as their rules say."""

from __future__ import annotations

import glob
import math
import os

import numpy as np
import pytest

from flowrank.plans import evaluation, flows, meter, monitoring


def newest(spark, label: str) -> str:
    folders = glob.glob(os.path.join(spark.conf.get("spark.checkpoint.dir"), f"{label}-*"))
    assert folders, label
    return max(folders, key=os.path.getmtime)


def test_tables_are_written_with_their_manifests(spark, tables):
    rows = flows.netflow_ingest(spark, tables).count()
    folder = newest(spark, "clean-flows")
    assert spark.read.parquet(f"{folder}/flows").count() == rows
    assert f'"rows": {rows}' in spark.read.text(f"{folder}/manifest").first()[0]
    raw = meter.meter_raw_build(spark, tables)
    assert raw.columns == meter.raw_table(spark, tables).columns
    assert raw.count() == spark.read.parquet(os.path.join(tables, "meter_flows.parquet")).count()
    assert glob.glob(newest(spark, "meter-raw") + "/raw/_day=*")
    flat = meter.meter_flatten(spark, tables).count()
    assert spark.read.parquet(newest(spark, "meter-flat") + "/flattened").count() == flat
    assert spark.read.option("header", True).csv(newest(spark, "meter-flat") + "/provenance").count() > 0


def test_queue_and_sheet_are_written(spark, tables):
    records = evaluation.risk_records(spark, tables)
    written = spark.read.schema(records.schema).json(newest(spark, "risk-records"))
    assert written.count() == records.count() > 0
    queue = evaluation.risk_queue_export(spark, tables, cap=7).collect()
    assert [r.queue_position for r in queue] == list(range(1, len(queue) + 1))
    assert all(r.exported + r.withheld == r.alerts_total and r.exported == len(queue) for r in queue)
    assert spark.read.json(newest(spark, "risk-queue")).count() == len(queue)
    sheet = flows.raw_sample_sheet(spark, tables, 50).count()
    assert spark.read.option("header", True).csv(newest(spark, "sample-sheet")).count() == sheet


def test_merging_feedback_twice_changes_nothing(spark, tables, tmp_path):
    feedback = spark.read.parquet(os.path.join(tables, "label_feedback.parquet"))
    known = spark.read.parquet(os.path.join(tables, "netflows.parquet")).select("flow_id")
    table = str(tmp_path / "labels")
    first = monitoring.upsert_confirmed_labels(spark, feedback, known, table)
    os.makedirs(f"{table}/v=1")  # a snapshot whose write was cut short
    second = monitoring.upsert_confirmed_labels(spark, feedback, known, table)
    assert (first["version"], second["version"]) == (0, 2) and first["quarantined"] == second["quarantined"]
    one, two = (sorted(map(tuple, monitoring.confirmed_labels(spark, table, v).collect())) for v in (0, 2))
    assert one == two == sorted(map(tuple, monitoring.feedback_upsert(spark, tables).collect()))

