"""Evaluation operators against brute-force numpy computations on built and real rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from flowrank.operators import evaluate as ev
from flowrank.plans import evaluation
from flowrank.plans.evaluation import _EVAL_SET_SQL

from conftest import duck


def brute_threshold(p, y, floor, fallback=0.5):
    best = None
    for v in sorted(set(p)):
        flagged = p >= v
        if flagged.sum() and y[flagged].sum() / flagged.sum() >= floor:
            best = v
            break
    t = fallback if best is None else best
    flagged = p >= t
    tp = int(y[flagged].sum())
    return t, best is None, tp, int(flagged.sum()) - tp


def brute_auc(p, y):
    pos, neg = p[y == 1], p[y == 0]
    if len(pos) == 0 or len(neg) == 0:
        return None
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def brute_ap(p, y):
    if y.sum() == 0:
        return None
    total = 0.0
    for v in sorted(set(p), reverse=True):
        at = p == v
        flagged = p >= v
        total += y[at].sum() / y.sum() * y[flagged].sum() / flagged.sum()
    return total


def scored_frame(spark, p, y):
    rows = [(i, float(a), int(b)) for i, (a, b) in enumerate(zip(p, y))]
    return spark.createDataFrame(rows, "flow_id long, p double, y int")


# Built scores with heavy ties, a tied positive/negative pair at the top and a tail of
# scores below every precision floor.
BUILT_P = np.array([0.9, 0.9, 0.8, 0.8, 0.8, 0.5, 0.4, 0.4, 0.1, 0.1, 0.0, 0.95])
BUILT_Y = np.array([1, 0, 1, 1, 0, 1, 0, 0, 1, 0, 0, 1])


@pytest.mark.parametrize("floor", [0.5, 0.7, 0.9, 1.01])
def test_fit_threshold_matches_brute_force(spark, floor):
    row = ev.fit_threshold(scored_frame(spark, BUILT_P, BUILT_Y), floor).collect()[0]
    t, fb, tp, fp = brute_threshold(BUILT_P, BUILT_Y, floor)
    assert (row.threshold, row.fallback_used, row.tp, row.fp) == (t, fb, tp, fp)


def test_fit_threshold_scales_with_scores(spark):
    base = ev.fit_threshold(scored_frame(spark, BUILT_P, BUILT_Y), 0.7).collect()[0]
    scaled = ev.fit_threshold(scored_frame(spark, BUILT_P * 0.5, BUILT_Y), 0.7).collect()[0]
    assert not base.fallback_used
    assert math.isclose(scaled.threshold, base.threshold * 0.5)
    assert (scaled.tp, scaled.fp, scaled.flagged) == (base.tp, base.fp, base.flagged)


def test_auc_and_ap_match_brute_force_and_reverse(spark):
    row = ev.auc_and_ap(scored_frame(spark, BUILT_P, BUILT_Y)).collect()[0]
    assert math.isclose(row.roc_auc, brute_auc(BUILT_P, BUILT_Y))
    assert math.isclose(row.avg_precision, brute_ap(BUILT_P, BUILT_Y))
    rev = ev.auc_and_ap(scored_frame(spark, -BUILT_P, BUILT_Y)).collect()[0]
    assert math.isclose(rev.roc_auc, 1 - row.roc_auc)


def test_auc_is_null_with_one_class(spark):
    row = ev.auc_and_ap(scored_frame(spark, BUILT_P, np.zeros_like(BUILT_Y))).collect()[0]
    assert row.roc_auc is None and row.avg_precision is None


def test_roc_curve_points(spark):
    pts = {r.threshold: (r.fpr, r.tpr) for r in ev.roc_curve(scored_frame(spark, BUILT_P, BUILT_Y)).collect()}
    assert pts.pop(None) == (0.0, 0.0)
    pos, neg = BUILT_Y.sum(), (1 - BUILT_Y).sum()
    assert sorted(pts) == sorted(set(BUILT_P))
    for v, (fpr, tpr) in pts.items():
        flagged = BUILT_P >= v
        assert math.isclose(fpr, ((1 - BUILT_Y)[flagged]).sum() / neg)
        assert math.isclose(tpr, BUILT_Y[flagged].sum() / pos)


def _eval_set(tables, split="test"):
    sql = f"WITH {_EVAL_SET_SQL} SELECT p, y FROM e".replace("split = 'test'", f"split = '{split}'")
    rows = duck(tables).sql(sql).fetchall()
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows])


def test_ranking_metrics_on_tables(spark, tables):
    row = evaluation.ranking_metrics(spark, tables).collect()[0]
    p, y = _eval_set(tables)
    pt, yt = _eval_set(tables, "train")
    assert math.isclose(row.roc_auc_test, brute_auc(p, y), rel_tol=1e-12)
    assert math.isclose(row.avg_precision_test, brute_ap(p, y), rel_tol=1e-9)
    assert math.isclose(row.roc_auc_train, brute_auc(pt, yt), rel_tol=1e-12)
    assert math.isclose(row.roc_gap, row.roc_auc_train - row.roc_auc_test, abs_tol=1e-12)


def test_fit_threshold_on_tables(spark, tables):
    row = evaluation.fit_threshold(spark, tables).collect()[0]
    p, y = _eval_set(tables)
    t, fb, tp, fp = brute_threshold(p, y, 0.70)
    assert (row.threshold, row.fallback_used, row.tp, row.fp) == (t, fb, tp, fp)
