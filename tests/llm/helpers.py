"""Small document tables with odd rows, built by the tests. All texts are made up."""

from __future__ import annotations

import random
import re

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "size long, target string, head string, position int, copies int")


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def sentence(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{int(rng.paretovariate(0.7)) % vocabulary}é" for _ in range(n))


def documents(spark, texts: list[str | None], sources: list[str | None] | None = None):
    """A table with the columns of ``documents`` and extra ones named like internal columns."""
    rows = [(i, t, "en", sources[i] if sources else f"s{i % 3}", len(t or ""), 1, "x", None, 2, 3)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    return [None, "", " \t\n ", "one", "one", "Ünï \x0b côde\n\nline\nline\nline", "a " * 30_000, "x" * 300_000]
