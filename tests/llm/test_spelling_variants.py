"""Spelling variants against every pair of words compared letter by letter."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from helpers import documents, odd_texts
from pyspark.sql import functions as F

from flowrank.llm.spelling_variants import document_words, near_pairs, near_words, variant_forms


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == (short if len(short) < len(long) else short[:i] + short[i + 1:])
               for i in range(len(long)))


def expected(counts: dict[str, int], dominance: int = 2) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= dominance * counts[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def vocabulary(rng: random.Random, n: int) -> list[str]:
    """Made-up words, many of which share long beginnings or repeat a letter."""
    out = set()
    while len(out) < n:
        word = rng.choice(["anten", "aaaa", "çà", "b"]) + "".join(rng.choices("abé", k=rng.randint(1, 5)))
        at = rng.randrange(len(word))
        out |= {word, word[:at] + rng.choice("abé") + word[at:], word[:at] + word[at + 1:]}
    return sorted(w for w in out if w)[:n]


def rows(df) -> dict[str, tuple]:
    got = df.select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len({r[0] for r in got}) == len(got)
    return {r[0]: tuple(r[1:]) for r in got}


def test_every_pair_one_edit_apart_is_found():
    words = vocabulary(random.Random(1), 900)
    got = {(words[i], words[j]) for a, b, _ in near_pairs(words) for i, j in zip(a, b)}
    assert got == {(v, w) for i, v in enumerate(words) for w in words[i + 1:] if one_edit(v, w)}


@pytest.mark.parametrize("tile_words", [25, 4096])
def test_counts_do_not_depend_on_the_tiles(spark, tile_words):
    rng = random.Random(2)
    counts = {w: rng.randint(1, 9) for w in vocabulary(rng, 400)}
    got = near_words(spark.createDataFrame(list(counts.items()), "word string, n long"), tile_words)
    want = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    want = {w: (len(near), min(near, key=lambda v: (-counts[v], v))) for w, near in want.items() if near}
    assert {r["word"]: (r["n_near"], r["form"]) for r in got.collect()} == want


def test_forms_and_roots_of_documents(spark):
    rng = random.Random(3)
    words = vocabulary(rng, 150)
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=60)) + ", ANTENA 1x"
             for _ in range(40)] + odd_texts()
    found = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w)
                    for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    want = expected({w: n for w, n in found.items() if len(w) >= 5 and n >= 3})
    assert any(form != root for form, root, *_ in want.values() if form)
    assert rows(variant_forms(document_words(documents(spark, texts)))) == want


def test_a_long_word_and_its_variant(spark):
    long = "x" * 50_000
    words = [long] * 6 + [long[:-1] + "y"] * 3 + [None, ""] * 5
    got = rows(variant_forms(spark.createDataFrame([(w,) for w in words], "word string")))
    assert got == {long: (None, long, 6, 1, None), long[:-1] + "y": (long, long, 3, 1, 6)}


def test_no_words(spark):
    nothing = documents(spark, ["a b"]).where(F.lit(False))
    assert variant_forms(document_words(nothing)).count() == 0
