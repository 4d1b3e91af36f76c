"""Operators on documents against brute force, on small made-up rows."""

from __future__ import annotations

import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from helpers import documents, odd_texts, sentence, words
from pyspark.sql import functions as F

from flowrank.llm import decontamination, jaccard_join, license_scan, mixing, packing, pseudonyms, quality_rules
from flowrank.llm.jaccard_join import Similarity
from flowrank.llm.storage import stored


def test_quality_measures_match_a_plain_count(spark):
    rng = random.Random(1)
    repeated = sentence(rng, 12)
    texts = odd_texts() + [f"{sentence(rng, 40)}\n{repeated}\n{repeated} # $\n{repeated}" for _ in range(5)]
    for row in quality_rules.rule_ledger(documents(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        covered = {j for i in range(len(w) - 7) if runs[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))


def test_policies_and_ablation_agree_with_single_rules(spark):
    rng = random.Random(2)
    docs = documents(spark, [sentence(rng, n) + " #" * h for n in (5, 50) for h in (0, 4, 40)] * 2)
    ledger = quality_rules.rule_ledger(docs).toPandas()
    bits = {r: 1 << i for i, r in enumerate(quality_rules.RULES)}
    mask = quality_rules.STANDARD.mask()
    for row in quality_rules.ablation(quality_rules.rule_ledger(docs), quality_rules.STANDARD).collect():
        assert row.failed == ((ledger.failed & bits[row.rule]) != 0).sum()
        assert row.rejected_alone == ((ledger.failed & mask) == bits[row.rule]).sum()
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(ledger.doc_id[(ledger.failed & mask) == 0])


def linked_components(texts, size: int, percent: int) -> dict[int, int]:
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return dict(enumerate(root))


@pytest.mark.parametrize("size,percent,part", [(4, 85, 2_000_000), (5, 80, 2_000_000), (5, 80, 500)])
def test_similarity_join_finds_exactly_the_linked_groups(spark, size, percent, part):
    rng = random.Random(3)
    texts: list[str | None] = odd_texts()[:-1]
    for n in (5, 8, 11, 25, 60, 200):
        base = sentence(rng, n).split()
        for changes in (0, 0, 1, 1, 2, 3, 6):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(n)] = f"new{rng.randrange(99)}"
            texts.append(" ".join(copy).upper() if changes == 1 else " ".join(copy))
    got = jaccard_join.similar_documents(documents(spark, texts), Similarity(size, percent), part).collect()
    assert {r.doc_id: r.component_id for r in got} == linked_components(texts, size, percent)


def local_bytes(spark) -> int:
    """What the session holds on its local disks."""
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return sum(f.stat().st_size for d in folders for f in Path(d.getPath()).rglob("*") if f.is_file())


def test_search_for_texts_that_stand_alone_needs_little_disk(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(map(str, rng.integers(1 << 30, size=200))) for _ in range(2500)]
    texts[7] = texts[5] + " end"
    docs, sim = documents(spark, texts), Similarity()
    sized = stored(jaccard_join._sized(docs, sim), "sizes").orderBy("doc_id").collect()
    before, partitions = local_bytes(spark), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 64)
    try:
        found = jaccard_join._linkable(docs, spark.createDataFrame(sized), sim).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert {bytes(r[0]) for r in found} == {bytes(sized[i]["set_name"]) for i in (5, 7)}
    # Two fifths of the shingles are looked at, each in 12 bytes.
    assert local_bytes(spark) - before < 14 * 0.4 * sum(r["n_shingles"] for r in sized)


def test_reports_of_shared_shingles_are_few_rows_however_many_texts_share_them():
    rng = np.random.default_rng(4)
    holders = rng.integers(-1 << 63, (1 << 63) - 1, size=20_000)
    table = jaccard_join._packed_counts(np.concatenate((holders, holders[:5000])), np.full(25_000, 3, np.uint32), 6)
    assert table.num_rows <= 64
    names, counts = (jaccard_join._unpacked(table, c, k) for c, k in (("holders", np.int64), ("counts", np.uint32)))
    assert dict(zip(names.tolist(), counts.tolist())) == {h: 6 if i < 5000 else 3 for i, h in enumerate(holders.tolist())}
    assert jaccard_join._packed_counts(holders[:0], np.zeros(0, np.uint32), 6).num_rows == 0


def test_texts_that_share_a_passage_are_told_apart_over_many_stretches(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "STRETCH", 50)
    rng = np.random.default_rng(5)
    passage = " ".join(map(str, range(30)))
    texts = [passage + " " + " ".join(map(str, rng.integers(1 << 30, size=170))) for _ in range(60)]
    texts[7] = texts[5] + " end"
    docs, sim = documents(spark, texts), Similarity()
    sized = stored(jaccard_join._sized(docs, sim), "sizes")
    names = {r.doc_id: bytes(r.set_name) for r in sized.collect()}
    found = [bytes(r[0]) for r in jaccard_join._linkable(docs, sized, sim).collect()]
    assert sorted(found) == sorted((names[5], names[7]))


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(4)
    a, b = sentence(rng, 80), sentence(rng, 80)
    docs = documents(spark, [a, b, a + " end", None, None, "", b])
    kept = jaccard_join.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 4, 5]


def test_benchmark_passages_are_found_word_by_word(spark):
    rng = random.Random(5)
    items = [sentence(rng, 30), sentence(rng, 12), "short Item here", None, "", "the the the"]

    def split(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    texts = odd_texts() + [f"{sentence(rng, 20)} {items[0]} tail", " ".join(items[0].split()[3:13]).replace("w", "W"),
                           " ".join(items[0].split()[3:12]), f"x SHORT, item-here! {items[1]}", sentence(rng, 50),
                           "the the the the"]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.contamination(documents(spark, texts), table).collect()}
    for i, text in enumerate(texts):
        w, hit, found = split(text), set(), set()
        for item, t in enumerate(items):
            v = split(t)
            for k in range(max(1, len(v) - 9) if v else 0):
                p = v[k:k + 10]
                for at in range(len(w) - len(p) + 1):
                    if w[at:at + len(p)] == p:
                        hit |= set(range(at, at + len(p)))
                        found.add(str(item))
        assert (got[i].n_words, got[i].n_hit, list(got[i]["items"])) == (len(w), len(hit), sorted(found)), i


def test_slack_finds_passages_with_an_inserted_word(spark):
    rng = random.Random(6)
    passage = [f"p{i}" for i in range(10)]
    docs = documents(spark, [" ".join(passage), " ".join(passage[:1] + ["and"] + passage[1:]), sentence(rng, 30)])
    items = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")

    index = decontamination.positional_index(docs.coalesce(1))

    def found(slack: int) -> set[int]:
        return {r.row for r in decontamination.passage_matches(index, items, slack=slack).collect()}
    assert found(0) == {0} and found(1) == {0, 1}


def test_mix_meets_targets_without_exceeding_epochs(spark):
    rng = random.Random(7)
    texts = [sentence(rng, rng.randrange(5, 60)) for _ in range(400)] + odd_texts()[:5]
    sources = [None if i % 50 == 0 else "tiny" if i % 50 == 1 else f"s{i % 2}" for i in range(len(texts))]
    docs = documents(spark, texts, sources)
    sizes, plan = mixing.mix_plan(docs)
    total = sum(len(words(t)) for t in texts)
    plan = {r.source: r for r in plan.collect()}
    assert sum(r.target for r in plan.values()) == pytest.approx(total)
    assert all(r.target <= 3 * r.source_size + 1e-6 for r in plan.values())
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in mixing.mixed(docs).collect())
    assert max(Counter(r.doc_id for r in rows).values()) <= 3
    taken = Counter()
    for r in rows:
        taken[r.source] += len(words(r.text))
    assert all(abs(taken[s] - r.target) <= 60 for s, r in plan.items())


def test_packed_rows_restore_every_token(spark):
    rng = random.Random(8)
    texts = odd_texts() + ["it's  <|endoftext|> 2nd\n\n  line", sentence(rng, 3000)]
    with open(packing.default_rank_file(), "rb") as f:
        tokenizer = packing.Tokenizer(f.read())
    parts: dict[int, dict[int, list]] = {}
    for r in packing.packed_rows(documents(spark, texts), packing.default_rank_file(), 256).collect():
        ids, positions = np.frombuffer(r.token_ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == len(positions) == 256 and r.segment_ends[-1] == r.n_tokens
        for a, b, doc, start in zip(r.segment_ends, r.segment_ends[1:], r.doc_ids, r.doc_starts):
            assert positions[a:b].tolist() == list(range(b - a))
            parts.setdefault(doc, {})[start] = ids[a:b].tolist()
    for i, text in enumerate(texts):
        tokens = sum((parts[i][k] for k in sorted(parts[i])), [])
        assert tokens == tokenizer.bpe.encode_ordinary(text or "") + [tokenizer.end]


def test_best_fit_takes_the_fullest_row_with_room():
    lengths = np.random.default_rng(9).integers(1, 65, 500)
    free: list[int] = []
    want = np.empty(500, dtype=int)
    for i in np.argsort(-lengths, kind="stable"):
        fits = [(room, k) for k, room in enumerate(free) if room >= lengths[i]]
        if not fits:
            free.append(64)
            fits = [(64, len(free) - 1)]
        want[i] = min(fits)[0] - lengths[i]
        free[min(fits)[1]] -= lengths[i]
    row = packing.best_fit(lengths, 64)
    used = np.bincount(row, weights=lengths)
    assert used.max() <= 64 and sorted(64 - used) == sorted(free)


def test_licenses_are_recognised_by_their_sentences(spark):
    grant = license_scan.SENTENCES["mit-grant"].replace("the software to", 'the "Software", to')
    texts = [None, "", "Intro text. Released under the MIT License.", f"{grant}:\n\n{license_scan.SENTENCES['mit-notice']}.",
             "A license is a document.", "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.",
             "SOME!! TEXT!!\nRELEASED!! UNDER!! THE!! MIT!! LICENSE.!!"]
    got = {r.doc_id: r.licenses for r in license_scan.find_licenses(documents(spark, texts)).collect()}
    assert got == {0: [], 1: [], 2: ["MIT"], 3: ["MIT"], 4: [], 5: ["Apache-2.0", "CC-BY-NC-4.0"], 6: ["MIT"]}


def test_original_notices_are_recognised(spark):
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""
    gpl = """    This program is free software{mark} you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation{end} either version {version} of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
"""
    texts = [apache, f"Copyright 2020 A. Writer. All rights reserved.\n\n{apache}", apache.replace("\n", "\n# "),
             " ".join(apache.split()), gpl.format(mark=":", end=",", version=3), gpl.format(mark=";", end=";", version=2),
             "All rights reserved.\nReleased under the MIT License\nby the writer"]
    got = {r.doc_id: r.licenses for r in license_scan.find_licenses(documents(spark, texts)).collect()}
    assert got == {0: ["Apache-2.0"], 1: ["Apache-2.0"], 2: ["Apache-2.0"], 3: ["Apache-2.0"],
                   4: ["GPL-3.0-or-later"], 5: ["GPL-2.0-or-later"], 6: ["MIT"]}


def luhn(number: str) -> bool:
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_pseudonyms_keep_format_validity_and_links(spark):
    # Made-up values: test card and account numbers, reserved domains and addresses.
    texts = ["card 4111 1111 1111 1111, again 4111111111111111", "4111-1111-1111-1112 stays; so does 2023-02-30",
             "born 2024-02-29 and 2024-03-01 at 192.0.2.7", "jane.doe7@example.com or +1 (415) 555-0132",
             "GB82WEST12345698765432", None, "", "nothing private in 12 words"]
    docs = documents(spark, texts)
    new = {r.doc_id: r.text for r in pseudonyms.with_pseudonyms(docs, "k").collect()}
    spaced, plain = re.findall(r"[0-9]{4}(?: ?[0-9]{4}){3}", new[0])
    assert spaced.replace(" ", "") == plain != "4111111111111111" and luhn(plain)
    assert new[1] == texts[1] and new[5] is None and new[6] == "" and new[7] == texts[7]
    days = re.findall(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", new[2])
    assert len(set(days)) == 2 and "2024-02-29" not in days and "192.0.2.7" not in new[2]
    assert re.fullmatch(r"[a-z]{4}\.[a-z]{3}[0-9]@example\.com or \+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}", new[3])
    number = new[4][4:] + new[4][:4]
    assert new[4][:2] == "GB" and int("".join(str(int(c, 36)) for c in number)) % 97 == 1


def test_usual_spellings_of_private_values_are_replaced(spark):
    # Made-up values: reserved phone numbers, test card and account numbers, invented secrets.
    values = ["415-555-0132", "415.555.0132", "+44 20 7946 0958", "+442079460958", "020 7946 0958", "12/31/1999",
              "31.12.1999", "2024-03-01", "March 14, 2024", "14 Mar 2024", "GB82 WEST 1234 5698 7654 32",
              "BE68 5390 0754 7034", "3782 822463 10005", "378282246310005", "123-45-6789", "Zx81kQ27pLm4",
              "12345678901234", "hunter2hunter2"]
    before = [""] * 15 + ['token="', "password=", "api_key: "]
    after = [""] * 7 + ["T10:00"] + [""] * 3 + [" IS MINE"] + [""] * 3 + ['"', "", ""]
    docs = documents(spark, [f"see {b}{v}{a}" for b, v, a in zip(before, values, after)])
    new = {r.doc_id: r.text for r in pseudonyms.with_pseudonyms(docs, "k").collect()}
    found = [new[i][len("see " + b):len(new[i]) - len(a)] for i, (b, a) in enumerate(zip(before, after))]
    for i, (b, v, a) in enumerate(zip(before, values, after)):
        assert new[i].startswith("see " + b) and new[i].endswith(a) and found[i] != v, (v, new[i])
        assert i in (8, 9) or re.sub("[0-9A-Za-z]", "x", found[i]) == re.sub("[0-9A-Za-z]", "x", v), (v, new[i])
    digits = [re.sub("[^0-9]", "", f) for f in found]
    assert digits[0] == digits[1] and digits[2] == digits[3] and digits[12] == digits[13] and luhn(digits[12])
    assert found[5].split("/") == [found[6].split(".")[i] for i in (1, 0, 2)]


def test_number_pairs_are_permuted_without_collision(spark):
    pair = pseudonyms.permute_pair("k", F.col("id") % 7, F.floor(F.col("id") / 7), (7, 11))
    pairs = spark.range(7 * 11).select(pair.alias("p"))
    got = {(r.p.l, r.p.r) for r in pairs.collect()}
    assert got == {(i, j) for i in range(7) for j in range(11)}


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    assert jaccard_join.similar_documents(docs).count() == 0
    assert decontamination.contamination(docs, items).count() == 0
    assert mixing.mixed(docs).count() == 0
    assert quality_rules.keep_good(docs).count() == 0
    assert packing.packed_rows(docs, packing.default_rank_file()).count() == 0
    assert license_scan.find_licenses(docs).count() == 0


def test_rows_without_an_id_or_with_a_shared_one_are_judged_each(spark):
    rng = random.Random(12)
    leak, clean, bad = sentence(rng, 40), sentence(rng, 60), "too short"
    rows = [(None, leak), (None, clean), (None, bad), (7, clean + " end"), (7, leak + " x"), (7, bad), (8, sentence(rng, 50))]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, row string")
    good = quality_rules.keep_good(docs)
    assert sorted(r.text for r in good.collect()) == sorted(t for _, t in rows if t != bad)
    single = jaccard_join.one_per_group(good)
    assert single.columns == docs.columns
    assert sorted(r.text[:80] for r in single.collect()) == sorted(t[:80] for t in (leak, clean, rows[-1][1]))
    items = spark.createDataFrame([(None, " ".join(leak.split()[5:20]))], "item_id long, text string")
    assert sorted(r.text for r in decontamination.without_benchmark(docs, items).collect()) == sorted(
        t for _, t in rows if leak not in t)
    (found,) = {(r.n_hit, len(r.items)) for r in decontamination.contamination(docs, items).collect() if r.n_hit}
    assert found == (15, 0)
    assert jaccard_join.one_per_group(spark.createDataFrame([(3, leak)] * 3, "doc_id long, text string")).count() == 1


def test_positions_of_rows_beyond_two_bytes():
    tokens = np.arange(70_000) % 500
    (batch,) = packing._pack([1], [tokens], 80_000, 499)
    positions = np.frombuffer(batch.column("position_ids")[0].as_py(), "<u4")
    assert np.array_equal(positions, np.concatenate([np.arange(70_000), np.arange(10_000)]))
    assert np.array_equal(np.frombuffer(batch.column("token_ids")[0].as_py(), "<u2")[:70_000], tokens)


def test_private_values_in_long_runs_without_blanks(spark):
    runs = ["x" * 1_000_000, "x@" + "a." * 20_000 + "a", "a.b-" * 100_000, "1-" * 200_000, "password=" * 50_000,
            "x" * 200_000 + " joe@example.com " + "y" * 200_000]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(runs)], "doc_id long, text string, n_private string")
    start = time.time()
    got = {r.doc_id: r for r in pseudonyms.with_pseudonyms(docs, "k").collect()}
    assert time.time() - start < 60
    assert all(r.n_private == "kept" and len(r.text) == len(runs[i]) for i, r in got.items())
    assert got[0].text == runs[0] and got[5].n_private_ == 1 and "joe@" not in got[5].text


def test_pseudonyms_without_a_key_can_not_be_foretold(spark, tmp_path):
    spark.createDataFrame([(1, "joe@example.com"), (2, "joe@example.com")], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))

    def texts(**key) -> set[str]:
        return {r.text for r in pseudonyms.pseudonymised_documents(spark, str(tmp_path), **key).collect()}
    assert len(texts()) == 1 and texts() != texts() and texts(key="k") == texts(key="k")
