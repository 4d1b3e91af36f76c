"""Column statistics against numpy, on rows built to be hard, and on the tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowrank.operators import drift, ingest
from flowrank.plans import flows
from flowrank.sources.tables import NATIVE_COLUMNS


def test_a_class_named_null_joins_the_flows_without_class(spark):
    rows = spark.createDataFrame([("null", 1), (None, 1), ("Benign", 0)], "attack_class string, y_is_attack int")
    got = ingest.dataset_manifest(rows, len(NATIVE_COLUMNS)).first()
    assert got.class_counts == {"null": 2, "Benign": 1} and got.n_classes == 2


def test_baseline_of_a_feature_without_finite_values_is_empty(spark):
    rows = spark.range(20).select(F.col("id").cast("double").alias("x"), F.lit(None).cast("double").alias("y"))
    got = {r.feature: r for r in drift.drift_baseline(rows, ["x", "y", "missing"]).collect()}
    assert got["x"].status == "measured" and got["x"].null_rate == 0.0
    for name in ("y", "missing"):
        assert tuple(got[name])[1:] == ("unmeasured", None, None, None, None)


def test_class_balance_counts_every_clean_flow(spark, tables):
    clean = flows.clean_flows(spark, tables)
    table = clean.select("attack_class", "y_is_attack").toPandas()
    got = {(r.attack_class, r.y_is_attack): r.rows for r in ingest.class_balance(clean).collect()}
    want = table.groupby(["attack_class", "y_is_attack"], dropna=False).size()
    assert sum(got.values()) == len(table) and sorted(got.values()) == sorted(want.tolist())
