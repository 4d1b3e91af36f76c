"""Gate rules on built metric values, including missing and non-finite ones."""

from __future__ import annotations

import math
from flowrank.plans import evaluation

GOOD_FLOW = {"precision": 0.75, "recall": 0.98, "fn_rate_pct": 2.0, "alert_reduction_pct": 70.0,
             "fp_per_analyst_hour": 3.0, "tp": 98, "fn": 2}
GOOD_RANKING = {"roc_auc_test": 0.99, "avg_precision_test": 0.97, "roc_gap": 0.01}


def test_run_record_agrees_with_its_parts(spark, tables):
    rec = evaluation.run_metrics_record(spark, tables).collect()[0]
    flow = evaluation.flow_metrics(spark, tables).collect()[0]
    gates = evaluation.acceptance_gates(spark, tables).collect()[0]
    assert rec.n_test == flow.tn + flow.fp + flow.fn + flow.tp
    assert rec.precision == flow.precision and rec.all_pass == gates.all_pass
