"""Hard negatives against a full scan of all scores."""

from __future__ import annotations

import math
import random

import pytest

from flowrank.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score long, rank int"


def vectors(rng: random.Random, n: int, labels: int = 4) -> list[tuple]:
    """Rows around one centre per label, of very different lengths, with repeated vectors."""
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(labels)]
    out = []
    for i in range(n):
        label = rng.randrange(labels)
        size = rng.choice([0.05, 0.5, 1, 4])
        out.append((i, [size * (c + rng.gauss(0, 0.6)) for c in centres[rng.choice([label, 0])]], label, 1, 1))
        if i % 9 == 0:
            out[-1] = (i, out[rng.randrange(len(out))][1], label, 1, 1)
    return out


def full_scan(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    usable = [(i, [math.floor(256 * v) for v in x], label) for i, x, label, *_ in rows
              if None not in (i, x, label) and all(v is not None and math.isfinite(v) for v in x)]
    out = set()
    for anchor, a, label in usable:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(p * q for p, q in zip(a, x)), i, other == label) for i, x, other in usable if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2]][:5]:
            near = [s for s in scored if not s[2] and 30 * minus >= 100 * s[0] >= 90 * minus]
            out |= {(anchor, positive, r + 1, s[1], -minus, -s[0]) for r, s in enumerate(near[:10])}
    return out


def mined(spark, rows: list[tuple], anchors: str) -> list[tuple]:
    # The vectors must be read back as single-precision numbers, as the expected scores are.
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return [tuple(r) for r in hn.hard_negatives(df, df.where(anchors)).collect()]


def single(rows: list[tuple]) -> list[tuple]:
    import numpy as np
    return [(i, None if x is None else [None if v is None else float(np.float32(v)) for v in x], *rest)
            for i, x, *rest in rows]


@pytest.mark.parametrize("cells", [1 << 19, 12 * 20])
def test_all_negatives_are_found_in_any_number_of_rounds(spark, monkeypatch, cells):
    monkeypatch.setattr(hn, "ROUND_CELLS", cells)
    monkeypatch.setattr(hn, "SAMPLE_ROWS", 50)
    monkeypatch.setattr(hn, "BUCKET", 64)
    rows = single(vectors(random.Random(4), 700))
    want = full_scan(rows, {i for i, *_ in rows if i % 10 == 0})
    got = mined(spark, rows, "vec_id % 10 = 0")
    assert len(want) > 500 and len(got) == len(want) and set(got) == want


def test_ranges_leave_out_rows_but_no_hit(monkeypatch):
    import numpy as np
    rng = np.random.default_rng(0)
    x = np.floor(256 * rng.normal(size=(1024, 8)))
    q = np.floor(256 * rng.normal(size=(50, 8)))
    score = (x @ q.T).astype(int)
    low = np.sort(score, axis=0)[-5]
    each = np.arange(50)
    s = hn.Searches(each, each, q, each, low, np.full(50, 1 << 62), False, 5)
    monkeypatch.setattr(hn, "WHOLE", 1.0)
    hits = list(hn._bucket_hits(x, np.linalg.norm(x, axis=1), s, each))
    got = {(int(r), int(a)) for row, at, _ in hits for r, a in zip(row, at)}
    assert got == {(int(r), int(a)) for r, a in zip(*np.nonzero(score >= low))}


def test_odd_rows(spark):
    rows = vectors(random.Random(5), 60)
    rows += [(None, rows[0][1], 1, 1, 1), (100, None, 1, 1, 1), (110, rows[0][1], None, 1, 1),
             (120, [1.0, None], 1, 1, 1), (130, [float("nan")] * 12, 1, 1, 1), (140, [float("inf")] * 12, 1, 1, 1),
             (150, [], 1, 1, 1), (160, [0.0] * 12, 2, 1, 1), (170, [2.0], 3, 1, 1)]
    rows = single(rows)
    got = mined(spark, rows + rows[:30], "vec_id % 10 = 0")
    assert set(got) == full_scan(rows, set(range(0, 200, 10))) and len(got) == len(set(got))


def test_very_large_values_are_drawn_back(spark):
    rows = [(0, [3e38, 1.0], 1, 1, 1), (1, [2e38, 1.0], 1, 1, 1), (2, [5e4, 1.0], 2, 1, 1), (3, [-3e38, 1.0], 2, 1, 1)]
    got = mined(spark, rows, "vec_id = 0")
    bound = math.isqrt((1 << 55) // 2)
    assert got == [] and bound * 256 * 50_000 < 0.3 * bound * bound
    rows[2] = (2, [4e5, 1.0], 2, 1, 1)
    assert mined(spark, rows, "vec_id = 0") == [
        (0, 1, 1, 2, bound * bound + 256 * 256, bound * 256 * 400_000 + 256 * 256)]


def test_nothing_to_search(spark):
    assert mined(spark, [], "vec_id % 10 = 0") == []
    assert mined(spark, single(vectors(random.Random(6), 20)), "vec_id < 0") == []
    assert mined(spark, [(0, [1.0], 1, 1, 1)], "vec_id = 0") == []
