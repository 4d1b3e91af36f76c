"""The monitoring job lists every monitor's readings once, and the feature summary adds up."""

from __future__ import annotations

import os

from conftest import data_root
from pyspark.sql import functions as F

from flowrank.operators import drift, feedback
from flowrank.plans import model, monitoring
from flowrank.sources import tables as tb


def test_every_reading_is_listed_with_its_bound(spark, tables, tmp_path):
    got = monitoring.monitoring_run(spark, tables, out_dir=str(tmp_path / "run")).collect()
    rows = {(r.monitor, r.day, r.subject): (r.value, r.bound, r.status) for r in got}
    assert len(rows) == len(got)
    want = {("feature_psi", r.day, r.feature): (r.psi, 0.25, r.status) for r in monitoring.feature_psi(spark, tables).collect()}
    for name, subject, job in (("score_psi", "probability", monitoring.score_psi), ("volume_psi", "volume", monitoring.volume_psi)):
        for r in job(spark, tables).collect():
            want[name, r.day, subject] = (r.psi, 0.20, "alert" if r.alert else "skipped" if r.psi is None else "ok")
    p = monitoring.served_performance(spark, tables).first()
    for metric, alarm, bound in (("fn_rate", p.fn_rate_alarm, 0.05), ("precision", p.precision_alarm, 0.70),
                                 ("pr_auc", p.pr_auc_alarm, 0.90), ("min_class_recall", p.class_alarm, 0.50)):
        want["performance", None, metric] = (p[metric], bound, "alert" if alarm else "skipped" if p[metric] is None else "ok")
    assert rows.keys() == want.keys()
    for key, (value, bound, status) in want.items():
        assert rows[key][1:] == (bound, status), key
        assert rows[key][0] == value or abs(rows[key][0] - value) < 1e-9
    alerts = sum(status == "alert" for *_, status in want.values())
    text = spark.read.text(str(tmp_path / "run" / "alerts"))
    assert text.count() == alerts


def test_chosen_and_removed_features_make_all_of_them(spark):
    r = model.selection_summary(spark, os.path.join(data_root(), "sf0.01")).first()
    assert len(r.features) + r.near_constant + r.leak + r.redundant + r.dominant + r.low_gain == 37
    assert list(r.gain_pct) == sorted(r.gain_pct, reverse=True) and not {"DURATION_IN", "DURATION_OUT"} & set(r.features)
    assert r.balanced == all(1.5 <= g <= 45 for g in r.gain_pct) and r.diverse == (len(r.families) > 1)
    assert r.volume_feature in r.features


def test_daily_stability_counts_values_without_sorting_them(spark):
    values = spark.sql("select date'2026-03-01' day, 'x' key, cast(id % 10 as double) value from range(1000)")
    psi = drift.psi_by_day(values, [("x", [0.0, 5.0, 9.0], [0.5, 0.5])])
    plan = psi._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan
    assert [(r["n"], round(r["psi"], 12)) for r in psi.collect()] == [(1000, 0.0)]


def test_a_task_compares_no_more_flows_by_id_in_a_larger_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tb, "FLOWS_PER_TASK", 100)
    rows = spark.range(3000).selectExpr("id % 2500 AS flow_id", "id % 2500 AS IN_BYTES")
    rows.write.parquet(tb.table_path(str(tmp_path), "netflows"))
    flows = tb.unique_flows(spark, str(tmp_path))
    per_task = [r["count"] for r in flows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 2500
    assert max(per_task) < 200


def test_flows_are_never_sent_whole_to_every_executor(spark, tables):
    decisions, _ = feedback.decisive_feedback(tb.read_table(spark, tables, "label_feedback"), tb.netflows(spark, tables))
    for rows in (monitoring.volume_psi(spark, tables), decisions):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin [flow_id" in plan and "BroadcastHashJoin [flow_id" not in plan
