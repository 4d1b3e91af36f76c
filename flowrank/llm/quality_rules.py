"""Quality rules as a ledger of failure bits, judged afterwards by versioned policies.

Every rule is evaluated once per document. The ledger keeps one bit per failed rule beside
the measurements, so a new policy version, or the question what a rule costs, is answered
from the ledger without reading any text again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.llm.tokens import find_words, per_text, run_hashes, slices
from flowrank.sources.tables import read_table

RUN = 8  # words in a repeated run

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words"]

#: Rule name -> condition under which a document fails it. A rule's position is its bit.
RULES: dict[str, Callable[[], Column]] = {
    "too_short": lambda: F.col("n_words") < 20,
    "repeated_runs": lambda: 100 * F.col("n_repeat_words") > 30 * F.col("n_words"),
    "symbols": lambda: 10 * F.col("n_symbols") > F.col("n_words"),
    "duplicate_lines": lambda: 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
    "short_words": lambda: F.col("word_chars") < 2 * F.col("n_words"),
    "long_words": lambda: F.col("word_chars") > 15 * F.col("n_words"),
}


@dataclass(frozen=True)
class Policy:
    """A named version of the verdict: a document goes when it fails any of these rules."""

    version: str
    rules: tuple[str, ...]

    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE = Policy("base", ("too_short", "repeated_runs"))
STANDARD = Policy("standard-1", tuple(RULES))

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _line_counts(text: str | None) -> tuple[int, int]:
    """Lines that hold a word, and how many of them equal an earlier line."""
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return len(lines), len(lines) - len(set(lines))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Measurements of the column ``text`` beside the other column."""
    for batch in slices(batches):
        texts = batch.column("text")
        words = find_words(texts)
        at, runs = run_hashes(words, words.hashes(), RUN)
        owner = words.text_of_word()
        # Runs are equal only within one text, so the text's number joins the key.
        key = runs ^ (owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        _, group, size = np.unique(key, return_inverse=True, return_counts=True)
        edges = np.zeros(len(words.start) + 1, dtype=np.int64)
        repeated = at[size[group] > 1]
        edges[repeated] += 1
        np.subtract.at(edges, repeated + RUN, 1)
        covered = np.cumsum(edges)[:-1] > 0
        # Code points of a UTF-8 text are its bytes other than continuation bytes.
        points = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
        symbols = np.concatenate(([0], np.cumsum(_SYMBOL[words.data])))[words.text_start]
        lines = np.array([_line_counts(t) for t in texts.to_pylist()], dtype=np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_pydict({
            batch.schema.names[0]: batch.column(0),
            "n_words": words.counts().astype(np.int64),
            "word_chars": per_text(words, points[words.end] - points[words.start]),
            "n_symbols": np.diff(symbols).astype(np.int64),
            "n_dup_lines": lines[:, 1],
            "n_lines": lines[:, 0],
            "n_repeat_words": per_text(words, covered),
        })


def _judged(rows: DataFrame) -> DataFrame:
    """Measurements and failure bits of ``text`` beside the one column before it."""
    kept = rows.schema[0]
    measures = ", ".join(f"{m} long" for m in MEASURES)
    measured = rows.mapInArrow(_measure, f"{kept.name} {kept.dataType.simpleString()}, {measures}")
    bits = sum((F.when(rule(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
                for i, rule in enumerate(RULES.values())), F.lit(0).cast("long"))
    return measured.withColumn("failed", bits)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: its measurements and ``failed``, one bit per failed rule.

    Reads ``doc_id`` and ``text``. A null or blank text has no words and fails ``too_short``.
    Repeated rows stay repeated. Nothing is shuffled.
    """
    return _judged(docs.select("doc_id", "text"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask())) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy costs: documents it fails, and those only it rejects.

    Documents are first counted per bit pattern, so what is left to combine is at most one
    row per pattern. Returns rule, failed and rejected_alone.
    """
    mask = policy.mask()
    patterns = (ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits"))
                .agg(F.count("*").alias("n")))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"),
                                         F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
                                for r in policy.rules])).alias("r")
    return (patterns.select("bits", "n", rules)
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))
                       .otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))
                       .otherwise(0)).alias("rejected_alone")))


def keep_good(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The rows that pass a policy, with all their columns.

    Rows pass through the measurements whole, each judged by its own text, so nothing is shuffled and
    no key is needed.
    """
    judged = _judged(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "text"))
    return judged.where(passes(policy)).select("row.*")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measure every document and judge it by the base rules and the standard policy."""
    ledger = rule_ledger(read_table(spark, tables, "documents", ["doc_id", "text"]))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), passes(STANDARD).alias("kept"),
        "failed", F.lit(STANDARD.version).alias("policy"))
