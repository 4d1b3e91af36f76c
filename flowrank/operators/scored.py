"""The scored evaluation set: one row per scored flow with its probability and truth.

Both inputs are collapsed to one row per ``flow_id`` by an aggregate on that key, so
the join reuses their hash partitioning on ``flow_id`` and needs no further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.functions.expr import clean_class, label_flag, volume
from flowrank.sources.tables import DEFAULT_RUN, VOLUME_FEATURE, read_table


def run_scores(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN,
               split: str | None = "test") -> DataFrame:
    """flow_scores of one run (and split), exact repeats collapsed to one row per flow."""
    fs = read_table(spark, base, "flow_scores").filter(F.col("run_id") == run_id)
    if split is not None:
        fs = fs.filter(F.col("split") == split)
    return (fs.select("flow_id", "scored_at", "split", F.col("probability").alias("p"))
            .dropDuplicates(["flow_id"]))


def flow_truth(spark: SparkSession, base: str, volume_feature: str = VOLUME_FEATURE) -> DataFrame:
    """Per flow: binary truth ``y`` from Label, cleaned ``attack_class`` and ``vol``."""
    nf = read_table(spark, base, "netflows", ["flow_id", "Label", "Attack", volume_feature])
    return (nf.dropDuplicates(["flow_id"])
            .select("flow_id",
                    label_flag("Label").alias("y"),
                    clean_class("Attack").alias("attack_class"),
                    volume(volume_feature).alias("vol")))


def scored_set(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN,
               split: str | None = "test", volume_feature: str = VOLUME_FEATURE) -> DataFrame:
    """E: one row per flow of the run's split, joined to its truth.

    Columns: flow_id, scored_at, split, p, y, attack_class, vol.
    """
    return run_scores(spark, base, run_id, split).join(
        flow_truth(spark, base, volume_feature), on="flow_id", how="inner")
