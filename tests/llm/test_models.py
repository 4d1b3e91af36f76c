"""Trained models and the URL filter, on small made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from helpers import documents, odd_texts, sentence, words
from pyspark.sql import functions as F

from flowrank.llm import hmm, toxicity, url_filter


def test_toxic_texts_of_unseen_documents_score_higher(spark):
    rng = random.Random(1)
    insults = ["blorgface", "snizzlewit", "gruntlebag"]  # made-up insults

    def text(toxic: int) -> str:
        w = sentence(rng, 60).split()
        for _ in range(5 * toxic):
            w[rng.randrange(60)] = rng.choice(insults)
        return " ".join(w)
    rows = [(i, text(i % 2), i % 2) for i in range(600)]
    table = spark.createDataFrame(rows + [(900, None, 1), (901, "x", None)], "doc_id long, text string, toxic int")
    seen = table.where("doc_id < 400 or doc_id >= 900")
    model = toxicity.fit_toxicity(seen.select("doc_id", "text"), seen.select("doc_id", "toxic"))
    for word in insults:
        assert word.encode() in model.toxic and word.encode() not in model.ordinary
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(table, model).collect()}
    held = [(got[i], y) for i, _, y in rows[400:]]
    right = sum((s >= toxicity.CUT_SCORE) == bool(y) for s, y in held) / len(held)
    assert right > 0.9 and all(0 <= s <= 1 for s in got.values())


def test_copies_of_a_text_tell_nothing():
    rng = random.Random(9)
    copied = sentence(rng, 50)
    toxic = [sentence(rng, 30) + " blorgface " + sentence(rng, 30) for _ in range(60)] + [f"{copied} {i}" for i in range(60)]
    ordinary = [sentence(rng, 60) for _ in range(120)]
    places = toxicity.word_places(toxic), toxicity.word_places(ordinary)
    assert toxicity.telling_words(*places) == [b"blorgface"]  # a made-up insult


def test_blank_and_very_long_texts_are_scored(spark):
    rng = random.Random(10)
    rows = [(i, " blorgface ".join(sentence(rng, 10) for _ in range(4)) if i % 2 else sentence(rng, 40), i % 2)
            for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    got = toxicity.toxicity_scores(documents(spark, odd_texts() * 2), model).collect()
    assert len(got) == 2 * len(odd_texts()) and all(0 <= r.score < toxicity.CUT_SCORE for r in got)
    assert toxicity.toxicity_scores(documents(spark, ["x"]).where("doc_id < 0"), model).count() == 0
    # Where nothing tells the classes apart, no text is called toxic.
    same = table.withColumn("text", F.lit(rows[0][1]))
    model = toxicity.fit_toxicity(same.select("doc_id", "text"), same.select("doc_id", "toxic"))
    assert max(r.score for r in toxicity.toxicity_scores(same, model).collect()) < toxicity.CUT_SCORE


def test_without_labels_every_score_is_zero(spark):
    docs = documents(spark, odd_texts()[:4])
    assert toxicity.fit_toxicity(docs, docs.select("doc_id", F.lit(0).alias("toxic"))) is None
    assert {r.score for r in toxicity.toxicity_scores(docs, None).collect()} == {0.0}


def test_base_score_and_counts_match_a_plain_count(spark):
    rng = random.Random(2)
    texts = odd_texts() + [sentence(rng, 50) for _ in range(30)]
    docs = documents(spark, texts).withColumn("held", F.col("doc_id") % 5 == 0)
    tokens = [words(t) + ["\n"] for t in texts]
    count = Counter(w for i, t in enumerate(tokens) if i % 5 for w in t)
    total = sum(count.values())
    for r in hmm.text_likelihoods(docs).collect():
        t = tokens[r.doc_id]
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in t)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(count[w] > 0 for w in t), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and math.isfinite(r.score) and r.score < 0


@pytest.mark.parametrize("others", [0, 300])
def test_states_differ_where_the_first_texts_are_copies(spark, monkeypatch, others):
    rng = random.Random(5)
    texts = [sentence(rng, 80)] * 400 + [sentence(rng, 80) for _ in range(others)]
    docs = documents(spark, texts).select("doc_id", "text", F.lit(False).alias("held")).repartitionByRange(2, "doc_id")
    chunks = hmm._chunks(docs)
    counts = hmm._word_counts(chunks)

    def distances() -> list[float]:
        emit = hmm.fit_hmm(chunks, *counts).emit
        return [np.abs(emit[:, i] - emit[:, j]).sum() for i in range(hmm.STATES) for j in range(i)]
    assert max(distances()) > 0.5
    monkeypatch.setattr(hmm, "ROUNDS", 0)
    assert min(distances()) > 0.1


def small_model(classes: int = 7) -> hmm.HiddenMarkovModel:
    rng = np.random.default_rng(3)
    model = hmm.HiddenMarkovModel(*[np.zeros(0)] * 6, 0, 0)
    model.fit_tables(rng.random(hmm.STATES), rng.random((hmm.STATES, hmm.STATES)), rng.random((classes, hmm.STATES)))
    return model


def test_forward_recursion_sums_over_all_paths():
    model, x = small_model(), np.array([3, 1, 4, 6, 0, 2])
    lengths = np.array([1, 3, 2])
    got = model.log10_forward(x, lengths)
    for i, seq in enumerate(np.split(x, np.cumsum(lengths)[:-1])):
        total = 0.0
        for path in np.ndindex(*[hmm.STATES] * len(seq)):
            p = model.start[path[0]] * model.emit[seq[0], path[0]]
            for a, b, c in zip(path, path[1:], seq[1:]):
                p *= model.move[a, b] * model.emit[c, b]
            total += p
        assert math.isclose(got[i], math.log10(total), rel_tol=1e-9)


def test_expected_counts_raise_the_likelihood_and_add_up():
    model, rng = small_model(), np.random.default_rng(4)
    x = rng.integers(0, 3, (20, 12)) + 4 * (np.arange(20)[:, None] % 2)
    valid = np.arange(12) < rng.integers(1, 13, 20)[:, None]
    lengths, flat = valid.sum(axis=1), x[valid]
    before = model.log10_forward(flat, lengths).sum()
    for _ in range(3):
        start, move, emit = model.expected_counts(x, valid, np.ones(20, bool))
        assert math.isclose(start.sum(), 20, rel_tol=1e-5) and math.isclose(emit.sum(), valid.sum(), rel_tol=1e-5)
        assert math.isclose(move.sum(), valid.sum() - 20, rel_tol=1e-5)
        model.fit_tables(start, move, emit)
        after = model.log10_forward(flat, lengths).sum()
        assert after > before
        before = after


def test_urls_are_split_and_judged_by_the_longest_rule(spark):
    urls = ["http://www.Example.com/en/1?q", "https://example.com/en/", "http://a.example.com/de#x", "ftp://x.net/es/1",
            "http://notcom/", "http://com", None, "no scheme", "http://a.org/x?u=http://b.com/", ""]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, labels).collect()}
    assert got == {0: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
                   1: ("example.com", "/en/", "example.com/en/", "block"), 2: ("a.example.com", "/de", "com/", "allow"),
                   3: ("x.net", "/es/1", "net/es/", "block"), 4: ("notcom", "/", None, "allow"),
                   5: ("com", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
                   8: ("a.org", "/x", None, "allow"), 9: ("", "", None, "allow")}


def test_bad_branches_stay_apart_and_are_rejected(spark):
    rows = [(i, f"http://h.org/{"spam" if i % 10 == 0 else f"news{i % 10}"}/{i}") for i in range(600)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labels = spark.createDataFrame([(i, 0 if i % 10 == 0 else 1) for i in range(400)], "doc_id long, quality int")
    got = {r.page_id: (r.template, r.verdict) for r in url_filter.judge_urls(pages, labels).collect()}
    assert all(got[i] == (("/spam/*", "block") if i % 10 == 0 else ("/*/*", "allow")) for i in range(600))


def test_a_small_bad_section_of_a_large_host_is_rejected(spark):
    def section(i: int) -> str:
        return "spam" if i % 100 == 0 else f"news{i % 10}"
    pages = spark.createDataFrame([(i, f"http://h.org/{section(i)}/{i}") for i in range(3000)], "page_id long, url string")
    labels = spark.createDataFrame([(i, int(i % 100 > 0)) for i in range(3000)], "doc_id long, quality int")
    got = {r.page_id: (r.template, r.verdict) for r in url_filter.judge_urls(pages, labels).collect()}
    assert all(got[i] == (("/spam/*", "block") if i % 100 == 0 else ("/*/*", "allow")) for i in range(3000))


def test_branches_that_part_deep_in_the_path_stay_apart(spark):
    rows = [(i, f"http://h.org/a/b/c/d/e/f/g/{'spam' if i % 4 == 0 else 'news'}/{i}") for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, labels).collect()}
    assert got == {i: "allow" if i % 4 else "block" for i in range(200)}
