"""Classifier jobs: ranking quality on held-out flows, gain shares, bundle round trip."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowrank.plans import model

from conftest import data_root


def test_classifier_gain_and_roundtrip(spark):
    base = os.path.join(data_root(), "sf0.01")
    scores = model.fit_classifier(spark, base).toPandas()
    p, y = scores.probability.to_numpy(), scores.y_is_attack.to_numpy()
    assert ((p >= 0) & (p <= 1)).all()
    pos, neg = p[y == 1], p[y == 0]
    auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert auc >= 0.90
    gains = model.gain_importance(spark, base).toPandas()
    assert (gains.gain_pct >= 0).all() and math.isclose(gains.gain_pct.sum(), 100.0)
    again = model.bundle_roundtrip(spark, base).toPandas()
    assert len(again) == len(scores) and again.equal.all()
    # Refitting with the same seed and input gives the same probabilities.
    merged = scores.merge(again, on="flow_id")
    assert np.array_equal(merged.probability.to_numpy(), merged.probability_before.to_numpy())


def test_global_and_local_explanations(spark):
    base = os.path.join(data_root(), "sf0.01")
    shares = model.global_attribution(spark, base).toPandas()
    assert sorted(shares.feature) == sorted(model.MODEL_FEATURES)
    assert (shares.mean_abs >= 0).all() and math.isclose(shares.share_pct.sum(), 100.0)
    local = model.local_explanation(spark, base).toPandas().sort_values("rank")
    assert list(local["rank"]) == list(range(1, len(model.MODEL_FEATURES) + 1))
    assert local.flow_id.nunique() == 1
    mags = local.contribution.abs().to_list()
    assert mags == sorted(mags, reverse=True)
    scores = model.fit_classifier(spark, base).toPandas()
    best = scores.sort_values(["probability", "flow_id"], ascending=[False, True]).iloc[0]
    assert local.flow_id.iloc[0] == best.flow_id


def test_training_run_writes_its_outputs(spark):
    import json

    base = os.path.join(data_root(), "sf0.01")
    rec = model.training_run(spark, base).collect()[0]
    assert rec.features and rec.n_test > 0 and rec.risk_records == rec.n_test
    assert 0 < rec.threshold < 1 and rec.roc_auc_test >= 0.9
    audit = spark.read.parquet(f"{rec.folder}/feature_audit").toPandas()
    assert list(audit.sort_values("rank").dropna(subset=["rank"]).feature) == list(rec.features)
    lines = [json.loads(r.value) for r in spark.read.text(f"{rec.folder}/risk_index").collect()]
    normal = [x for x in lines if x["verdict"] == "NORMAL"]
    # NORMAL records keep their null fields as explicit JSON nulls.
    assert normal and all("triage_priority" in x and x["triage_priority"] is None for x in normal)


@pytest.mark.parametrize("job", [model.fit_classifier, model.feature_selection])
def test_training_reads_flows_that_are_cleaned_already(spark, tables, monkeypatch, job):
    class Seen(Exception):
        pass

    def table(clean, *_):
        raise Seen(clean._jdf.queryExecution().optimizedPlan().toString())
    monkeypatch.setattr(model, "training_table", table)
    with pytest.raises(Seen) as seen:
        job(spark, tables)
    assert "Aggregate" not in str(seen.value)
