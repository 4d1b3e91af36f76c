"""Registered models: scores of the whole flow history, and their comparison on confirmed flows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.functions.expr import volume
from flowrank.operators import evaluate as ev
from flowrank.operators import feedback as fb
from flowrank.operators import priority as pr
from flowrank.session import shared_dir, work_dir
from flowrank.sources.outputs import replaced
from flowrank.sources.tables import VOLUME_FEATURE, model_run, netflows, read_table, unique_flows

CANDIDATE_RUN = "tr-20260313-01"
RULES = ["run_id", "rule_id", "tree", "conditions", "value"]


REVIEW_COLUMNS = ("run_id STRING, n BIGINT, alerts BIGINT, precision DOUBLE, fn_rate DOUBLE, pr_auc DOUBLE, "
                  "lost_attacks BIGINT, pr_auc_regression BOOLEAN, precision_below_floor BOOLEAN")


def current_decisions(spark: SparkSession, base: str) -> DataFrame:
    """The analysts' current decision on each known flow."""
    decisive, _ = fb.decisive_feedback(read_table(spark, base, "label_feedback"), netflows(spark, base, ["flow_id"]))
    return fb.current_labels(decisive)


def confirmed_flows(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """Flows that analysts have decided on: flow_id, ``columns`` and the current label."""
    labels = current_decisions(spark, base).select("flow_id", "label")
    return unique_flows(spark, base, ["flow_id", *columns]).join(labels, "flow_id")
