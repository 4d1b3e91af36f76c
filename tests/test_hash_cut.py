"""Exact cuts in the order of a hash: samples and splits."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from flowrank.functions.expr import hash_order
from flowrank.operators import ingest, rankhist
from flowrank.plans import flows


@pytest.mark.parametrize("few", [20_000, 3])
def test_the_smallest_of_each_key_are_taken(spark, monkeypatch, few):
    monkeypatch.setattr(rankhist, "FEW_ROWS", few)
    df = spark.range(5000).select("id", F.when(F.col("id") % 7 > 2, F.col("id") % 2).alias("k"),
                                  hash_order(1, F.floor(F.col("id") / 3)).alias("h"))  # three rows share a hash
    rows = df.collect()
    counts = {0: 700, 1: 1, None: 10_000}
    got = {r.id for r in df.filter(rankhist.smallest_hashes(df, "k", "h", "id", counts)).collect()}
    assert got == {r.id for k, n in counts.items() for r in sorted((r for r in rows if r.k == k), key=lambda r: (r.h, r.id))[:n]}
    assert df.filter(rankhist.smallest_hashes(df, None, "h", "id", {None: 0})).count() == 0
    assert df.filter(rankhist.smallest_hashes(df, None, "h", "id", {None: 1234})).count() == 1234


def test_split_has_the_wanted_sizes_whatever_the_partitions(spark, tables):
    clean = flows.clean_flows(spark, tables)
    one, two = (sorted(map(tuple, ingest.stratified_split(df).collect())) for df in (clean, clean.repartition(7)))
    assert one == two
    n, test = len(one), [y for _, y, split in one if split == "test"]
    assert len(test) == math.ceil(0.3 * n)
    for c in (0, 1):
        share = 0.3 * sum(y == c for _, y, _ in one)
        assert test.count(c) in (math.floor(share), math.ceil(share))
    assert {r[0] for r in one} == {r.flow_id for r in clean.select("flow_id").collect()}
    sample = ingest.fixed_size_sample(clean, 100)
    assert sample.count() == 100 and sample.columns == clean.columns
