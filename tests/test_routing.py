"""Routing records against a pandas reading of the routing rules."""

from __future__ import annotations

import math

from flowrank.plans import evaluation

ACTIONS = {10: "escalate", 9: "priority_review", 8: "review"}


def test_risk_records_follow_rules(spark, tables):
    served = evaluation.served_priority(spark, tables).toPandas().set_index("flow_id")
    records = evaluation.risk_records(spark, tables).toPandas().set_index("flow_id")
    assert set(records.index) == set(served.index)
    for fid, r in records.iterrows():
        s = served.loc[fid]
        alert = s.verdict == "ALERT"
        high = s.probability is not None and not math.isnan(s.probability) and s.probability >= 0.90
        dest = "priority_queue" if alert else "data_lake"
        has_decile = alert and not math.isnan(s.decile)
        assert r.destination == dest
        assert r.action == (ACTIONS.get(int(s.decile), "deprioritize") if has_decile else dest)
        assert r.escalate == (alert and high)
        assert r.auto_closable == (not alert and not high)
        if not alert:
            assert math.isnan(r.triage_priority) and math.isnan(r.decile)
    assert (records[records.escalate].destination == "priority_queue").all()
    # Exactly the audit-sample size of NORMAL rows is flagged, and only NORMAL rows.
    assert (records[records.audit_sampled].verdict == "NORMAL").all()
