"""Training jobs: fit the classifier on the clean flows, save and reload its bundle,
and report split-gain importance.

The training input (clean flows with split, features and weights) is written once
under the shared work folder, so the boosting passes read a materialised table rather
than recomputing the cleaning and the split on every pass.
"""

from __future__ import annotations

import uuid
from functools import cache

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowrank.functions.expr import hash_order, volume
from flowrank.operators import attribution as at
from flowrank.operators import evaluate as ev
from flowrank.operators import ingest as ig
from flowrank.operators import model as md
from flowrank.operators import priority as pr
from flowrank.operators.rankhist import smallest_hashes
from flowrank.plans.flows import clean_flows
from flowrank.session import work_dir
from flowrank.sources.tables import MODEL_FEATURES, VOLUME_FEATURE


def stored_flows(spark: SparkSession, base: str, folder: str) -> DataFrame:
    """The clean flows of the tables, written once: cleaning is dear, and training reads them many times."""
    clean_flows(spark, base).write.mode("overwrite").parquet(f"{folder}/clean_flows")
    return spark.read.parquet(f"{folder}/clean_flows")


def training_table(clean: DataFrame, folder: str, seed: int = 42,
                   features=MODEL_FEATURES, also: tuple[str, ...] = ()) -> tuple[DataFrame, float]:
    """Write the model frame (split, features, weight, volume, the columns ``also``) of stored clean flows.

    Returns it read back, and the weight of attacks.
    """
    spark = clean.sparkSession
    flows = ig.with_split(clean, seed=seed)
    spw = ig.class_weight(flows).collect()[0]["scale_pos_weight"]
    frame = md.model_frame(flows, list(features), spw, (volume(VOLUME_FEATURE).alias("vol"), *also))
    frame.write.mode("overwrite").parquet(f"{folder}/model_frame")
    return spark.read.parquet(f"{folder}/model_frame"), float(spw)


def train(spark: SparkSession, base: str, folder: str, seed: int = 42, features=MODEL_FEATURES,
          floor: float = 0.70) -> dict:
    """Train on the clean flows of the tables (see ``train_on``)."""
    return train_on(stored_flows(spark, base, folder), folder, seed, features, floor)


def train_on(clean: DataFrame, folder: str, seed: int = 42, features=MODEL_FEATURES, floor: float = 0.70,
             also: tuple[str, ...] = ()) -> dict:
    """Fit, score the test split, fit threshold and grids, and save the bundle in ``folder``.

    The model frame beside it also has the columns ``also`` of the clean flows.
    """
    spark, features = clean.sparkSession, list(features)
    frame, spw = training_table(clean, folder, seed, features, also)
    model = md.fit(frame.filter(F.col("split") == "train"), features, seed)
    test = md.score(model, frame.filter(F.col("split") == "test"), features)
    test.select("flow_id", "y_is_attack", "probability", "vol").write.mode("overwrite").parquet(
        f"{folder}/test_scores")
    scored = spark.read.parquet(f"{folder}/test_scores").select(
        "flow_id", F.col("probability").alias("p"), F.col("y_is_attack").alias("y"), "vol")
    threshold = ev.fit_threshold(scored, floor).collect()[0]["threshold"]
    alerts = scored.filter(F.col("p") >= F.lit(threshold)).select("flow_id", "p", "vol")
    # The grids read the ranked alerts several times.
    pr.priority_rank(alerts).write.mode("overwrite").parquet(f"{folder}/ranked_alerts")
    grids = pr.fit_grids(spark.read.parquet(f"{folder}/ranked_alerts"))
    bundle = {"threshold": threshold, "features": features, "scale_pos_weight": spw, **grids}
    md.save_bundle(spark, model, folder, bundle)
    return {"folder": folder, **bundle}


def fit_classifier(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Attack probability of every test flow from a classifier fitted on the training split."""
    folder = work_dir(spark, "classifier")
    train(spark, base, folder, seed)
    return spark.read.parquet(f"{folder}/test_scores").select("flow_id", "y_is_attack", "probability")


def gain_importance(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Share of total split gain per model feature in the fitted classifier."""
    folder = work_dir(spark, "classifier")
    info = train(spark, base, folder, seed)
    return md.gain_importance(spark, f"{folder}/model", info["features"])


def bundle_roundtrip(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Rescore the test flows with the bundle reloaded from its folder; compare per flow."""
    folder = work_dir(spark, "classifier")
    info = train(spark, base, folder, seed)
    model, bundle = md.load_bundle(spark, folder)
    for key in ("threshold", "features", "p_grid", "vol_grid", "decile_edges"):
        if bundle[key] != info[key]:
            raise AssertionError(f"reloaded bundle differs in {key}")
    test = spark.read.parquet(f"{folder}/model_frame").filter(F.col("split") == "test")
    after = md.score(model, test, list(bundle["features"])).select(
        "flow_id", F.col("probability").alias("probability_after"))
    before = spark.read.parquet(f"{folder}/test_scores").select(
        "flow_id", F.col("probability").alias("probability_before"))
    return (before.join(after, on="flow_id", how="full")
            .select("flow_id", "probability_before", "probability_after",
                    F.coalesce(F.col("probability_before") == F.col("probability_after"),
                               F.lit(False)).alias("equal")))


def test_attributions(spark: SparkSession, folder: str, features) -> DataFrame:
    """Per-feature log-odds contributions of the test flows of the bundle in ``folder``."""
    trees = at.load_trees(spark, f"{folder}/model")
    test = spark.read.parquet(f"{folder}/model_frame").filter(F.col("split") == "test")
    return at.path_contributions(test, "flow_id", list(features), trees)


def row_attributions(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Signed contribution of each model feature to each test flow's log-odds.

    The contributions of a flow plus one bias shared by all flows add up to the flow's
    log-odds, so they say which features pushed a score up and which pulled it down.
    """
    folder = work_dir(spark, "classifier")
    info = train(spark, base, folder, seed)
    return test_attributions(spark, folder, info["features"])


ATTRIBUTION_SAMPLE = 6000


def global_attribution(spark: SparkSession, base: str, seed: int = 42,
                       sample: int = ATTRIBUTION_SAMPLE) -> DataFrame:
    """Mean |contribution| per model feature and its share of the total, over a seeded sample.

    The sample is the ``sample`` test flows first in the seeded hash order (all test
    flows when there are fewer), cut exactly without sorting them in one task.
    """
    folder = work_dir(spark, "classifier")
    info = train(spark, base, folder, seed)
    test = spark.read.parquet(f"{folder}/model_frame").filter(F.col("split") == "test")
    if test.count() <= sample:
        chosen = test
    else:
        keyed = test.withColumn("_h", hash_order(seed, "flow_id"))
        chosen = keyed.filter(smallest_hashes(keyed, None, "_h", "flow_id", {None: int(sample)}))
    trees = at.load_trees(spark, f"{folder}/model")
    contrib = at.path_contributions(chosen, "flow_id", info["features"], trees)
    per = contrib.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs"))
    # One row per model feature, so the unpartitioned total is over a handful of rows.
    total = F.sum("mean_abs").over(Window.partitionBy())
    return per.select("feature", "mean_abs",
                      F.when(total > 0, 100.0 * F.col("mean_abs") / total).otherwise(0.0).alias("share_pct"))


def local_explanation(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Contributions of the highest-scored test flow (ties: smallest flow_id), ranked by size."""
    folder = work_dir(spark, "classifier")
    info = train(spark, base, folder, seed)
    top = (spark.read.parquet(f"{folder}/test_scores")
           .orderBy(F.col("probability").desc(), F.col("flow_id").asc()).limit(1).select("flow_id"))
    test = spark.read.parquet(f"{folder}/model_frame").filter(F.col("split") == "test")
    row = test.join(F.broadcast(top), on="flow_id")
    contrib = at.path_contributions(row, "flow_id", info["features"], at.load_trees(spark, f"{folder}/model"))
    # One flow: the window orders its handful of feature rows.
    order = Window.orderBy(F.abs("contribution").desc(), F.col("feature").asc())
    return contrib.select("flow_id", "feature", "contribution", F.row_number().over(order).cast("int").alias("rank"))


def feature_selection(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Removal audit of the native features: screen statistics, gain share and role.

    role is 'excluded' (left out by hand), 'noise' (near-constant), 'leak' (solo AUC at the leak bar), 'redundant' (a
    stronger feature of its correlated set stays), 'dominant' (heavy, yet the others detect as
    well without it), 'low_gain' or 'selected'; ``rank`` orders the selected set. Quality is
    judged on a part of the training flows that the trial fits do not see.
    """
    from flowrank.operators import profile as pf
    from flowrank.operators import selection as sl
    from flowrank.plans.flows import REDUNDANCY_EXCLUDED
    from flowrank.sources.tables import NATIVE_COLUMNS

    folder = work_dir(spark, "feature-selection")
    clean = stored_flows(spark, base, folder)
    frame, _ = training_table(clean, folder, seed, NATIVE_COLUMNS)
    screen = {r["feature"]: r.asDict() for r in pf.screen_profile(clean, NATIVE_COLUMNS).collect()}
    role = {f: sl.EXCLUDED for f in REDUNDANCY_EXCLUDED}
    role.update({f: sl.NOISE for f, s in screen.items() if s["near_constant"] and f not in role})
    role.update({f: sl.LEAK for f, s in screen.items() if s["leak_suspect"] and f not in role})
    alive = [f for f in NATIVE_COLUMNS if f not in role]
    held = F.pmod(F.xxhash64(F.lit(seed), F.lit("trial"), "flow_id"), F.lit(5)) == 0
    train_rows = frame.filter(F.col("split") == "train")
    fit_rows, held_rows = train_rows.filter(~held), train_rows.filter(held)
    precision = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", metricName="areaUnderPR")

    @cache
    def trial(*features: str) -> tuple[GBTClassificationModel, dict[str, float]]:
        """A fit on ``features`` and its split-gain shares."""
        ranker = md.fit(fit_rows, list(features), seed, md.RANKER_PARAMS)
        path = f"{folder}/ranker-{uuid.uuid4().hex[:8]}"
        ranker.write().save(path)
        return ranker, {r["feature"]: r["gain_pct"] for r in md.gain_importance(spark, path, list(features)).collect()}

    def quality(features: list[str]) -> float:
        """Held-out average precision of the fit on ``features``."""
        return precision.evaluate(md.score(trial(*features)[0], held_rows, features).select(
            "probability", F.col("y_is_attack").cast("double").alias("label")))

    gain0 = trial(*alive)[1]
    pairs = [(r["f1"], r["f2"], r["abs_r"]) for r in pf.correlation_pairs(clean, alive).collect()]
    redundant = sl.represented(sl.correlated_sets(pairs, pf.REDUNDANT_ABS_R), gain0)
    role.update({f: sl.REDUNDANT for f in redundant})
    pool = [f for f in alive if f not in redundant]
    gain = trial(*pool)[1]
    leaned_on = sl.replaceable(gain, quality(pool), lambda f: quality([p for p in pool if p != f]))
    if leaned_on:
        role[leaned_on] = sl.DOMINANT
        pool.remove(leaned_on)
        gain = gain0 | trial(*pool)[1]
    chosen = sl.strongest({f: gain.get(f, 0.0) for f in pool})
    role.update({f: (sl.SELECTED if f in chosen else sl.LOW_GAIN) for f in pool})
    rows = []
    for f in NATIVE_COLUMNS:
        s = screen[f]
        g = gain.get(f, gain0.get(f))
        rows.append((f, s["family"], s["unique"], s["zero_frac"], s["solo_auc"], s["near_constant"],
                     s["leak_suspect"], None if g is None else float(g), role[f], redundant.get(f),
                     chosen.index(f) + 1 if f in chosen else None))
    schema = ("feature STRING, family STRING, unique BIGINT, zero_frac DOUBLE, solo_auc DOUBLE, "
              "near_constant BOOLEAN, leak_suspect BOOLEAN, gain_pct DOUBLE, role STRING, "
              "redundant_with STRING, rank INT")
    # One row per native column: the audit is as small as the column list.
    return spark.createDataFrame(rows, schema)


SUMMARY_COLUMNS = ("features ARRAY<STRING>, gain_pct ARRAY<DOUBLE>, families ARRAY<STRING>, volume_feature STRING, "
                   "balanced BOOLEAN, diverse BOOLEAN, near_constant BIGINT, leak BIGINT, redundant BIGINT, "
                   "dominant BIGINT, low_gain BIGINT")


def selection_summary(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """One row on the screened feature set: gain balance, families, volume feature and removals per reason."""
    from flowrank.operators import selection as sl

    audit = feature_selection(spark, base, seed).collect()
    chosen = sorted((r for r in audit if r["role"] == sl.SELECTED), key=lambda r: (-r["gain_pct"], r["feature"]))
    features, gains = [r["feature"] for r in chosen], [r["gain_pct"] for r in chosen]
    families = sorted({r["family"] for r in chosen})
    low, high = sl.BALANCED_GAIN_PCT
    removed = [sum(r["role"] == role for r in audit)
               for role in (sl.NOISE, sl.LEAK, sl.REDUNDANT, sl.DOMINANT, sl.LOW_GAIN)]
    return spark.createDataFrame([(features, gains, families, sl.volume_feature(features),
                                   all(low <= g <= high for g in gains), len(families) > 1, *removed)], SUMMARY_COLUMNS)


RUN_COLUMNS = ("folder STRING, features ARRAY<STRING>, n_train BIGINT, n_test BIGINT, threshold DOUBLE, "
               "roc_auc_test DOUBLE, avg_precision_test DOUBLE, roc_gap DOUBLE, precision DOUBLE, "
               "recall DOUBLE, f1 DOUBLE, alert_reduction_pct DOUBLE, all_pass BOOLEAN, "
               "risk_records BIGINT")


def training_run(spark: SparkSession, base: str, seed: int = 42, floor: float = 0.70,
                 select: bool = True) -> DataFrame:
    """End-to-end training run; one record of what it produced.

    Screens the native features (``select``; else the five default model features),
    splits, fits, fits the threshold at the precision ``floor``, evaluates on the test
    split (and on train for the AUC gap), gates the result, fits the priority grids and
    writes, under one run folder: the feature audit, the bundle (model, threshold,
    grids), the risk index of the test flows as JSON lines with explicit nulls, and the
    run record.
    """
    from flowrank.operators import gates as gt
    from flowrank.operators import routing as rt

    folder = work_dir(spark, "training-run")
    features = list(MODEL_FEATURES)
    if select:
        audit = feature_selection(spark, base, seed)
        audit.write.mode("overwrite").parquet(f"{folder}/feature_audit")
        features = [r["feature"] for r in spark.read.parquet(f"{folder}/feature_audit")
                    .filter(F.col("rank").isNotNull()).orderBy("rank").collect()]
    info = train(spark, base, folder, seed, features, floor)
    model, bundle = md.load_bundle(spark, folder)
    frame = spark.read.parquet(f"{folder}/model_frame")
    test = spark.read.parquet(f"{folder}/test_scores").select(
        "flow_id", F.col("probability").alias("p"), F.col("y_is_attack").alias("y"), "vol")
    train_scores = md.score(model, frame.filter(F.col("split") == "train"), features).select(
        "flow_id", F.col("probability").alias("p"), F.col("y_is_attack").alias("y"))
    threshold = info["threshold"]
    flow = ev.flow_metrics(test, threshold).collect()[0].asDict()
    ranking = ev.ranking_metrics(test, train_scores).collect()[0].asDict()
    flags = gt.gate_flags(gt.gate_vocabulary(flow, ranking))
    served = pr.served_priority(test, threshold, bundle["p_grid"], bundle["vol_grid"], bundle["decile_edges"])
    records = rt.risk_records(served.select("flow_id", "p", "verdict", "priority", "decile"), seed)
    records.write.mode("overwrite").option("ignoreNullFields", "false").json(f"{folder}/risk_index")
    n_records = spark.read.json(f"{folder}/risk_index").count()
    sizes = {r["split"]: r["n"] for r in frame.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    record = (folder, features, sizes.get("train", 0), sizes.get("test", 0), threshold,
              ranking.get("roc_auc_test"), ranking.get("avg_precision_test"), ranking.get("roc_gap"),
              flow.get("precision"), flow.get("recall"), flow.get("f1"), flow.get("alert_reduction_pct"),
              flags["all_pass"], n_records)
    out = spark.createDataFrame([record], RUN_COLUMNS)
    out.coalesce(1).write.mode("overwrite").json(f"{folder}/run_record")
    return spark.read.schema(RUN_COLUMNS).json(f"{folder}/run_record")
