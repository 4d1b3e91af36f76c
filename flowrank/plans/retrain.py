"""Learning from analysts' decisions: the relabelled training table and the retrained candidate.

Candidates are kept in a registry folder. A candidate is part of the registry once its entry, the
last thing that a run writes, is whole, so a run that is cut short leaves the registry as it was.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flowrank.operators import attribution as at
from flowrank.operators import drift as dr
from flowrank.operators import evaluate as ev
from flowrank.operators import feedback as fb
from flowrank.operators import gates as gt
from flowrank.operators import ingest as ig
from flowrank.operators import model as md
from flowrank.operators import rules as ru
from flowrank.plans.model import train_on
from flowrank.plans.registry import current_decisions, promoted, stored_models
from flowrank.session import shared_dir, work_dir
from flowrank.sources.outputs import versions
from flowrank.sources.tables import MODEL_FEATURES, NATIVE_COLUMNS, VOLUME_FEATURE, netflows

log = logging.getLogger(__name__)

#: Candidates that a registry offers for promotion or rollback.
KEPT_MODELS = 3


def feedback_training_table(spark: SparkSession, base: str) -> DataFrame:
    """Write the clean flows with the analysts' labels in place of the exported ones, and return them.

    A report beside the table says how many rows analysts decided on, and how many labels that changed.
    """
    folder = work_dir(spark, "feedback-training")
    raw = netflows(spark, base, ["flow_id", *NATIVE_COLUMNS, "Label", "Attack"])
    rows, seen = fb.relabelled_flows(raw, current_decisions(spark, base)), Observation()
    rows.observe(seen, F.count("*").alias("rows"), F.count_if(F.col("label_source") == "analyst").alias("decided"),
                 F.count_if(F.col("exported_label") != F.col("y_is_attack")).alias("labels_changed")
                 ).drop("exported_label").write.parquet(f"{folder}/flows")
    report = seen.get
    spark.createDataFrame([tuple(report.values())], ", ".join(f"{c} long" for c in report)).write.json(f"{folder}/report")
    log.info("training table with feedback in %s: %s", folder, report)
    return spark.read.parquet(f"{folder}/flows")


def candidates(spark: SparkSession, registry: str, keep: int = KEPT_MODELS) -> list[dict]:
    """The last ``keep`` registered candidates, latest first: run_id, status, trained_at and folder."""
    whole = [v for v, done in versions(spark, f"{registry}/entries").items() if done][-keep:]
    return [spark.read.json(f"{registry}/entries/v={v}").first().asDict() for v in reversed(whole)]


def register(spark: SparkSession, registry: str, entry: dict) -> None:
    """Add a candidate to the registry, in one step. Earlier bundles stay in place."""
    known = versions(spark, f"{registry}/entries")
    spark.createDataFrame([tuple(entry.values())], ", ".join(f"{c} string" for c in entry)).coalesce(1).write.json(
        f"{registry}/entries/v={max(known, default=-1) + 1}")


RETRAIN_COLUMNS = ("n_train BIGINT, n_test BIGINT, n_confirmed BIGINT, roc_auc DOUBLE, roc_gap DOUBLE, pr_auc DOUBLE, "
                   "precision DOUBLE, fn_rate DOUBLE, alert_reduction DOUBLE, min_class_recall DOUBLE, "
                   "base_pr_auc DOUBLE, gates_pass BOOLEAN, eligible BOOLEAN")


def feedback_retrain(spark: SparkSession, base: str, registry: str | None = None, seed: int = 42) -> DataFrame:
    """Retrain on the relabelled flows, judge the result and register it as a candidate.

    One row: sizes, quality on the test flows, the average precision of the model in service on the
    same flows, whether every acceptance gate passes, and whether the candidate may replace it. The
    candidate's folder holds the bundle (model, threshold, features, grids), its trees as additive
    rules, which any job for stored models can score with, and the drift baseline of its training data.
    """
    registry = registry or f"{shared_dir(spark)}/model-registry"
    trained_at = datetime.now(timezone.utc)
    run_id = f"retrain-{trained_at:%Y%m%dT%H%M%S%f}"
    folder = f"{registry}/models/{run_id}"
    flows = feedback_training_table(spark, base)
    served = promoted(stored_models(spark, base))
    features = list(dict.fromkeys([*MODEL_FEATURES, VOLUME_FEATURE]))
    extra = [f for f in ru.used_features(served.rules) if f not in MODEL_FEATURES] if served else []
    info = train_on(flows, folder, seed, MODEL_FEATURES, also=("attack_class", "label_source", *extra))
    model = md.load_bundle(spark, folder)[0]

    frame = spark.read.parquet(f"{folder}/model_frame")
    base_p = ru.probability(served.rules) if served else F.lit(None).cast("double")
    md.score(model, frame, list(MODEL_FEATURES)).select(
        "flow_id", "split", F.col("probability").alias("p"), F.col("y_is_attack").alias("y"), "attack_class",
        "label_source", base_p.alias("base_p")).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    train, test = (scores.where(F.col("split") == part) for part in ("train", "test"))
    values = gt.gate_vocabulary(ev.flow_metrics(test, info["threshold"]).first().asDict(),
                                ev.ranking_metrics(test, train).first().asDict())
    values["weakest_recall"] = ev.per_class_recall(test, info["threshold"]).agg(F.min("recall")).first()[0]
    base_quality = ev.auc_and_ap(test.select(F.col("base_p").alias("p"), "y")).first()["avg_precision"] if served else None
    sizes = {r["split"]: r for r in scores.groupBy("split").agg(
        F.count("*").alias("n"), F.count_if(F.col("label_source") == "analyst").alias("confirmed")).collect()}
    passed = gt.gate_flags(values)["all_pass"]
    eligible = passed and (base_quality is None or values["pr_auc"] >= base_quality)

    trees = ru.rules_of_trees(at.load_trees(spark, f"{folder}/model"), list(MODEL_FEATURES), at.LOGIT_SCALE)
    spark.createDataFrame(trees, ru.RULE_COLUMNS).coalesce(1).write.parquet(f"{folder}/rules")
    dr.drift_baseline(ig.with_split(flows, seed=seed).where("split = 'train'"), features).write.parquet(f"{folder}/drift_baseline")
    result = spark.createDataFrame([(
        *(sizes[s]["n"] if s in sizes else 0 for s in ("train", "test")), sum(r["confirmed"] for r in sizes.values()),
        *(values[c] for c in ("roc_auc", "roc_gap", "pr_auc", "precision", "fn_rate", "alert_reduction", "weakest_recall")),
        base_quality, passed, eligible)], RETRAIN_COLUMNS)
    result.coalesce(1).write.json(f"{folder}/record")
    register(spark, registry, {"run_id": run_id, "status": "candidate", "trained_at": trained_at.isoformat(), "folder": folder})
    return result
