"""Jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from flowrank.plans import evaluation, flows, meter
from flowrank.streaming import jobs as streaming

from conftest import assert_same_rows, duck

CASES = [
    # (job, reference SQL, number of key columns)
    (flows.netflow_ingest, flows.CLEAN_FLOWS_SQL, 1),
    (flows.class_counts, flows.CLASS_COUNTS_SQL, 1),
    (flows.class_balance, flows.CLASS_BALANCE_SQL, 2),
    (flows.top_port_attack_rate, flows.TOP_PORT_ATTACK_RATE_SQL, 1),
    (evaluation.flow_metrics, evaluation.FLOW_METRICS_SQL, 0),
    (evaluation.per_class_recall, evaluation.PER_CLASS_RECALL_SQL, 1),
    (evaluation.precision_at_k, evaluation.PRECISION_AT_K_SQL, 0),
    (meter.rows_per_day, meter.ROWS_PER_DAY_SQL, 2),
    (meter.label_normalise, meter.LABEL_NORMALISE_SQL, 1),
    (meter.attack_rate_by_day, meter.ATTACK_RATE_BY_DAY_SQL, 1),
    (streaming.stream_arrival_counter, streaming.ARRIVAL_COUNTER_SQL, 1),
]


@pytest.mark.parametrize("job,sql,key_len", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, tables, job, sql, key_len):
    got = job(spark, tables).collect()
    want = duck(tables).sql(sql).fetchall()
    assert_same_rows(got, want, key_len)


def test_ordered_jobs_keep_their_order(spark, tables):
    got = [tuple(r) for r in flows.class_counts(spark, tables).collect()]
    want = duck(tables).sql(flows.CLASS_COUNTS_SQL).fetchall()
    assert [r[1] for r in got] == [r[1] for r in want]
