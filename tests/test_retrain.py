"""Analysts' labels in the training table, and the candidate that is trained on them."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from conftest import data_root, duck
from test_outputs import newest
from test_registry import average_precision, probabilities

from flowrank.operators import evaluate as ev
from flowrank.plans import flows, monitoring, retrain
from flowrank.sources.tables import MODEL_FEATURES, NATIVE_COLUMNS


def test_decisions_label_the_row_that_stands_for_the_flow(spark, tables):
    clean = {r.flow_id: r for r in flows.clean_flows(spark, tables).collect()}
    decisions = monitoring.feedback_upsert(spark, tables).collect()
    raw = duck(tables).sql(f"""
        SELECT flow_id, min(flow_id) OVER (PARTITION BY {", ".join(NATIVE_COLUMNS)}, Label, Attack) AS kept
        FROM netflows""").fetchall()
    kept = dict(raw)
    latest = {}
    for d in sorted(decisions, key=lambda d: (d.decided_at, d.feedback_id)):
        if kept[d.flow_id] in clean:
            latest[kept[d.flow_id]] = d
    assert any(d.flow_id != k for k, d in latest.items())  # decisions on dropped copies
    got = retrain.feedback_training_table(spark, tables)
    rows = got.collect()
    assert len(rows) == len(clean)
    changed = 0
    for r in rows:
        before, d = clean[r.flow_id], latest.get(r.flow_id)
        want = (before.y_is_attack, before.attack_class, "exported")
        if d:
            own = None if (before.attack_class or "").upper() == "BENIGN" else before.attack_class
            want = (d.label, "Benign" if d.label == 0 else own if d.attack_class is None else d.attack_class, "analyst")
        assert (r.y_is_attack, r.attack_class, r.label_source) == want
        assert all(r[c] == before[c] for c in NATIVE_COLUMNS)
        changed += before.y_is_attack != want[0]
    report = spark.read.json(newest(spark, "feedback-training") + "/report").first()
    assert (report.rows, report.decided, report.labels_changed) == (len(clean), len(latest), changed)


def test_candidate_is_judged_and_registered(spark, tmp_path):
    base, registry = os.path.join(data_root(), "sf0.01"), str(tmp_path)
    got = retrain.feedback_retrain(spark, base, registry).first()
    (entry,) = retrain.candidates(spark, registry)
    assert entry["status"] == "candidate"
    table = retrain.feedback_training_table(spark, base).toPandas()
    scores = spark.read.parquet(f"{entry['folder']}/scores").toPandas()
    assert got.n_train + got.n_test == len(table) == len(scores)
    assert got.n_confirmed == (table.label_source == "analyst").sum()
    assert got.roc_auc >= 0.90
    test = scores[scores.split == "test"].merge(table[["flow_id", *NATIVE_COLUMNS]], on="flow_id")
    y = test.y.to_numpy()
    assert math.isclose(got.pr_auc, average_precision(test.p.to_numpy(), y))
    promoted = duck(base).sql("""SELECT conditions, value FROM model_rules WHERE run_id = (
        SELECT max_by(run_id, trained_at) FROM model_runs WHERE status = 'promoted')""").fetchall()
    assert math.isclose(got.base_pr_auc, average_precision(probabilities(test, promoted), y))
    assert got.eligible == (got.gates_pass and got.pr_auc >= got.base_pr_auc)
    # The stored rules are the fitted model.
    rules = [(r.conditions, r.value) for r in spark.read.parquet(f"{entry['folder']}/rules").collect()]
    assert np.allclose(probabilities(test, rules), test.p, atol=2e-6)
    baseline = spark.read.parquet(f"{entry['folder']}/drift_baseline").collect()
    assert {r.feature for r in baseline} == set(MODEL_FEATURES)


def test_registry_keeps_three_and_ignores_unfinished_entries(spark, tmp_path):
    registry = str(tmp_path)
    assert retrain.candidates(spark, registry) == []
    for i in range(4):
        retrain.register(spark, registry, {"run_id": f"r{i}", "folder": "f"})
    os.makedirs(f"{registry}/entries/v=4")  # cut short before anything was written
    assert [c["run_id"] for c in retrain.candidates(spark, registry)] == ["r3", "r2", "r1"]
    retrain.register(spark, registry, {"run_id": "r5", "folder": "f"})
    assert [c["run_id"] for c in retrain.candidates(spark, registry)] == ["r5", "r3", "r2"]


def test_labels_travel_with_the_training_rows(spark, tmp_path, monkeypatch):
    class Seen(Exception):
        pass

    def stop(scored, *_):
        raise Seen(scored._jdf.queryExecution().optimizedPlan().toString())
    monkeypatch.setattr(ev, "flow_metrics", stop)
    with pytest.raises(Seen) as seen:
        retrain.feedback_retrain(spark, os.path.join(data_root(), "sf0.01"), str(tmp_path))
    (folder,) = os.listdir(tmp_path / "models")
    frame = spark.read.parquet(str(tmp_path / "models" / folder / "model_frame"))
    assert {"attack_class", "label_source"} <= set(frame.columns)
    assert "Join" not in str(seen.value)
