"""Streaming jobs: restart without loss or repeats, re-deliveries across batches."""

from __future__ import annotations

import math
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from flowrank.streaming import jobs as streaming

from conftest import duck


def _feed(spark, tables, folder, part, flow_filter):
    """Write one delivery file of netflows into a feed folder laid out like a table."""
    rows = spark.read.parquet(os.path.join(tables, "netflows.parquet")).filter(flow_filter)
    rows.coalesce(1).write.mode("append").parquet(os.path.join(folder, "netflows.parquet"))


def test_ingest_restart_keeps_each_flow_once(spark, tables, tmp_path):
    feed = str(tmp_path / "feed")
    out = str(tmp_path / "out")
    table, checkpoint = f"{out}/flows", f"{out}/checkpoint"
    cut = duck(tables).sql("SELECT median(exported_at) FROM netflows").fetchall()[0][0]
    early, later = F.col("exported_at") < F.lit(cut), F.col("exported_at") >= F.lit(cut)
    _feed(spark, tables, feed, 0, early)
    streaming.run_netflow_ingest(spark, feed, table, checkpoint, max_files=1)
    first = spark.read.parquet(table).count()
    # Second delivery, in export order: the later half plus re-deliveries of a slice of
    # the first half.
    _feed(spark, tables, feed, 1, later | (early & (F.col("flow_id") % 10 == 0)))
    streaming.run_netflow_ingest(spark, feed, table, checkpoint, max_files=1)
    # A restart with nothing new appends nothing.
    streaming.run_netflow_ingest(spark, feed, table, checkpoint, max_files=1)
    result = spark.read.parquet(table)
    want = duck(tables).sql("SELECT count(DISTINCT flow_id) FROM netflows").fetchall()[0][0]
    assert 0 < first < want
    assert result.count() == want
    assert result.select("flow_id").distinct().count() == want
    late = duck(tables).sql(
        "SELECT count(DISTINCT flow_id) FROM netflows WHERE exported_at - first_seen > INTERVAL 1 HOUR"
    ).fetchall()[0][0]
    assert result.filter("late").count() == late


def test_alert_rate_windows(spark, tables):
    got = {r.window_start: r for r in streaming.stream_alert_rate(spark, tables).collect()}
    want = duck(tables).sql("""
        WITH s AS (SELECT DISTINCT flow_id, scored_at, probability FROM flow_scores
                   WHERE run_id = 'tr-20260310-01'),
        t AS (SELECT threshold FROM model_runs WHERE run_id = 'tr-20260310-01')
        SELECT time_bucket(INTERVAL 1 HOUR, scored_at) AS w, count(*) AS n,
               count(*) FILTER (WHERE probability >= (SELECT threshold FROM t)) AS alerts,
               avg(probability) AS m
        FROM s GROUP BY 1""").fetchall()
    assert len(got) == len(want)
    for w, n, alerts, m in want:
        r = got[w]
        assert (r.n, r.alerts) == (n, alerts)
        assert math.isclose(r.alert_rate, alerts / n)
        assert math.isclose(r.mean_probability, m, rel_tol=1e-9)


def test_audit_sample_is_normal_only_and_near_rate(spark, tables):
    sample = {r.flow_id for r in streaming.stream_audit_sample(spark, tables).collect()}
    con = duck(tables)
    normal = {r[0] for r in con.sql("""
        SELECT DISTINCT flow_id FROM flow_scores
        WHERE run_id = 'tr-20260310-01'
          AND probability < (SELECT threshold FROM model_runs WHERE run_id = 'tr-20260310-01')
    """).fetchall()}
    m = len(normal)
    assert sample <= normal
    assert abs(len(sample) - 0.02 * m) <= 4 * math.sqrt(0.0196 * m) + 1
    again = {r.flow_id for r in streaming.stream_audit_sample(spark, tables).collect()}
    assert again == sample


def test_files_newest_first_lose_no_rows(spark, tables, tmp_path):
    """Four deliveries in reverse time order, one per micro-batch, give what one batch gives."""
    feed = str(tmp_path / "feed")
    for name, time in (("netflows", "exported_at"), ("flow_scores", "scored_at")):
        rows = spark.read.parquet(os.path.join(tables, f"{name}.parquet"))
        quarter = F.ntile(4).over(Window.orderBy(F.col(time).desc()))
        rows = rows.withColumn("_part", quarter).persist()
        for part in range(1, 5):
            rows.filter(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(
                os.path.join(feed, f"{name}.parquet"))
        rows.unpersist()
    spark.read.parquet(os.path.join(tables, "model_runs.parquet")).write.parquet(os.path.join(feed, "model_runs.parquet"))
    out = str(tmp_path / "out")

    streaming.run_netflow_ingest(spark, feed, f"{out}/flows", f"{out}/checkpoint", max_files=1)
    con = duck(tables)
    flows = con.sql("SELECT count(DISTINCT flow_id), count(*) FROM netflows").fetchall()[0]
    got = spark.read.parquet(f"{out}/flows")
    assert got.count() == got.select("flow_id").distinct().count() == flows[0]

    streaming.run_arrival_counter(spark, feed, f"{out}/counter", max_files=1)
    days = streaming.arrival_counts(spark, f"{out}/counter").collect()
    assert (sum(r.flows for r in days), sum(r.records for r in days)) == flows
    assert sorted(map(tuple, days)) == sorted(con.sql(streaming.ARRIVAL_COUNTER_SQL).fetchall())

    streaming.run_audit_sample(spark, feed, f"{out}/audit", max_files=1)
    sample = {r.flow_id for r in spark.read.parquet(f"{out}/audit/sample").collect()}
    assert sample == {r.flow_id for r in streaming.stream_audit_sample(spark, tables).collect()}

    streaming.run_alert_rate(spark, feed, f"{out}/rate", max_files=1)
    hours = streaming.hourly_alert_rate(spark, feed, f"{out}/rate")
    want = streaming.stream_alert_rate(spark, tables)
    counts = ["window_start", "n", "alerts"]
    assert sorted(map(tuple, hours.select(counts).collect())) == sorted(map(tuple, want.select(counts).collect()))
