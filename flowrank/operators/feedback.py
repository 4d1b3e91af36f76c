"""Analyst feedback: confirmed-label table, served performance and retrain signals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowrank.functions.expr import is_benign, strip_ws
from flowrank.operators.ingest import clean_flows
from flowrank.sources.tables import dealt_by_id

DECISIVE = {"confirmed_attack": 1, "false_positive": 0}
FN_RATE_MAX, PRECISION_MIN, PR_AUC_MIN, CLASS_RECALL_MIN = 0.05, 0.70, 0.90, 0.50
NEW_DATA_SHARE, LABEL_VOLUME, MODEL_AGE_DAYS = 0.10, 250_000, 30
FIRST_TRAIN_MIN_ROWS, SHRINK_BLOCK, COOLDOWN_HOURS = 50_000, 0.9, 24


def normalised_verdict(c="verdict") -> F.Column:
    """Trimmed, lower-cased, inner spaces as '_'."""
    return F.replace(F.lower(strip_ws(c)), F.lit(" "), F.lit("_"))


def decisive_feedback(feedback: DataFrame, known_flows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decisive rows of known flows with a 0/1 label, rows of unknown flows).

    Membership in the flow table is a semi/anti join on flow_id against the known ids.
    """
    v = normalised_verdict()
    label = F.when(v == "confirmed_attack", 1).when(v == "false_positive", 0)
    fb = feedback.withColumn("label", label.cast("int"))
    ids = dealt_by_id(known_flows.select("flow_id"))
    known = fb.join(ids, on="flow_id", how="left_semi")
    unknown = fb.join(ids, on="flow_id", how="left_anti")
    return known.filter(F.col("label").isNotNull()), unknown


def current_labels(decisive: DataFrame) -> DataFrame:
    """One row per flow: the latest decisive decision (ties by larger feedback_id) wins.

    A grouped ``max_by`` combines partial winners map-side, so a flow with a huge
    number of decisions never gathers them in one place.
    """
    order = F.struct("decided_at", "feedback_id")
    win = F.max_by(F.struct("label", "attack_class", "analyst", "decided_at", "feedback_id"), order)
    g = decisive.groupBy("flow_id").agg(win.alias("w"), F.count(F.lit(1)).alias("n_decisions"))
    return g.select("flow_id", F.col("w.label").alias("label"),
                    strip_ws(F.col("w.attack_class")).alias("attack_class"),
                    F.col("w.analyst").alias("analyst"), F.col("w.decided_at").alias("decided_at"),
                    F.col("w.feedback_id").alias("feedback_id"), "n_decisions")


def relabelled_flows(raw: DataFrame, decisions: DataFrame) -> DataFrame:
    """The clean flow table with the analysts' labels in place of the exported ones.

    A clean row stands for all flows with its content. The latest decision on any of them (ties by
    larger feedback_id) labels it, so a decision on a copy that the cleaning drops counts as well. An
    attack without a class from the analyst keeps its own, unless that is benign. Adds label_source:
    'analyst' or 'exported'; and exported_label, the label before.
    """
    decided = decisions.select("flow_id", F.struct("decided_at", "feedback_id", "label", "attack_class").alias("decision"))
    clean = clean_flows(raw.join(decided, "flow_id", "left"), largest=("decision",))
    by_analyst = F.col("decision").isNotNull()
    own = F.when(~F.coalesce(is_benign("attack_class"), F.lit(False)), F.col("attack_class"))
    attack_class = F.when(F.col("decision.label") == 0, "Benign").otherwise(F.coalesce("decision.attack_class", own))
    return clean.withColumns({
        "exported_label": F.col("y_is_attack"),
        "y_is_attack": F.coalesce("decision.label", "y_is_attack"),
        "attack_class": F.when(by_analyst, attack_class).otherwise(F.col("attack_class")),
        "label_source": F.when(by_analyst, "analyst").otherwise("exported")}).drop("decision")
