"""Spelling variants: frequent words that differ from a more frequent one by a single edit.

Two words are near if one inserted, deleted or replaced letter turns one into the other. That
is so when their common beginning and their common end together reach the longer word's length
less one, which is tested for whole blocks of words at once, on padded matrices of code points.

Near words share their first half or their second half, so only words that do are compared.
Each such group is cut into tiles of bounded size, however many words share a beginning, and
each tile sends on one row per word: how many near words it met, and the best of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowrank.llm.storage import stored

#: Letters of Latin-1, which make up a word.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Words of one group that a task holds for one side of a comparison.
TILE_WORDS = 4096
#: Words of small groups that share a matrix, and cells that a matrix of long words may have.
_BLOCK, _CELLS = 384, 8_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def document_words(docs: DataFrame) -> DataFrame:
    """One row per run of letters in ``text``: doc_id and word, with A to Z in lower case.

    A null text has no words.
    """
    runs = F.explode(F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(LETTERS), F.lit(0)))
    return docs.select("doc_id", runs.alias("word"))


def common_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every row of ``a`` and every row of ``b``, how many leading columns are equal."""
    alive = np.ones((len(a), len(b)), dtype=bool)
    length = np.zeros(alive.shape, dtype=np.uint8 if a.shape[1] < 256 else np.int32)
    same = np.empty_like(alive)
    for k in range(a.shape[1]):
        np.equal(a[:, k, None], b[None, :, k], out=same)
        np.logical_and(alive, same, out=alive)
        if k % 4 == 3 and not alive.any():
            break
        length += alive
    return length


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as zero-padded code points, from the front and from the back, and their lengths."""
    text = np.array(words, dtype=str)
    forward = np.ascontiguousarray(text).view(np.uint32).reshape(len(text), -1)
    length = np.char.str_len(text)
    if forward.max(initial=0) < 256:
        forward = forward.astype(np.uint8)
    at = length[:, None] - 1 - np.arange(forward.shape[1])
    backward = np.where(at >= 0, np.take_along_axis(forward, np.maximum(at, 0), axis=1), 0).astype(forward.dtype)
    return forward, backward, length


def near_pairs(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of distinct words that are one edit apart, block by block, each pair in one order.

    Yields the places of the first and of the second word, and the length of their common beginning.
    """
    forward, backward, length = code_points(words)
    step = max(1, min(_BLOCK, _CELLS // forward.shape[1]))
    for i in range(0, len(words), step):
        for j in range(i, len(words), step):
            a, b = slice(i, i + step), slice(j, j + step)
            front = common_ends(forward[a], forward[b])
            longer = np.maximum(length[a, None], length[None, b])
            near = front.astype(np.int32) + common_ends(backward[a], backward[b]) >= longer - 1
            near &= np.abs(length[a, None] - length[None, b]) <= 1
            x, y = np.nonzero(near)
            if i == j:
                x, y = x[x < y], y[x < y]
            yield x + i, y + j, front[x, y]


def _tile_rows(rows: pa.Table) -> pa.RecordBatch:
    """Near words within the tiles of ``rows``: per word their number, and the best one."""
    words, n = rows["word"].to_pylist(), rows["n"].to_numpy()
    tile = rows["tile"].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    half, front_shared, chunk, whole = (rows[c].to_numpy() for c in ("half", "by_front", "chunk", "whole"))
    short = rows["short"].to_numpy()
    order = np.lexsort((np.array(words, dtype=str), -n))
    place = np.empty(len(n), dtype=np.int64)
    place[order] = np.arange(len(n))
    count, best = np.zeros(len(n), dtype=np.int64), np.full(len(n), len(n))
    for a, b, front in near_pairs(words):
        # Two longer words meet in their own group; a pair with both halves in common, by its front.
        keep = ((tile[a] == tile[b]) & (short[a] | short[b]) & (whole[a] | (chunk[a] != chunk[b]))
                & (front_shared[a] | (front < half[a])))
        a, b = a[keep], b[keep]
        for one, other in ((a, b), (b, a)):
            count += np.bincount(one, minlength=len(n))
            np.minimum.at(best, one, place[other])
    met = np.flatnonzero(count)
    chosen = order[best[met]]
    return pa.RecordBatch.from_arrays(
        [pa.array([words[i] for i in met], pa.string()), pa.array(count[met]), pa.array(-n[chosen]),
         pa.array([words[i] for i in chosen], pa.string())], ["word", "n_near", "minus_n", "form"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of each tile; the rows of a tile follow each other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        # Everything up to the last change of the tile is complete.
        tiles = batch["tile"]
        change = np.flatnonzero(pc.not_equal(tiles[1:], tiles[:-1]).to_numpy(zero_copy_only=False)) + 1
        if held and tiles[0] != held[-1]["tile"][-1]:
            change = np.append(0, change)
        if len(change):
            yield from _blocks(pa.Table.from_batches([*held, batch.slice(0, change[-1])]))
            held = []
            batch = batch.slice(change[-1])
        held.append(batch)
    if held:
        yield from _blocks(pa.Table.from_batches(held))


def _blocks(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Hand on whole tiles, small ones together, so that few matrices are mostly full."""
    if not rows.num_rows:
        return
    tiles = rows["tile"].combine_chunks()
    first = np.append(0, np.flatnonzero(pc.not_equal(tiles[1:], tiles[:-1]).to_numpy(zero_copy_only=False)) + 1)
    start = 0
    for end in [*first[1:].tolist(), rows.num_rows]:
        upcoming = first[np.searchsorted(first, end, side="right"):][:1]
        if end == rows.num_rows or (upcoming[0] if len(upcoming) else rows.num_rows) - start > _BLOCK:
            yield _tile_rows(rows.slice(start, end - start))
            start = end


def near_words(words: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """For each word with near words: word, n_near, and the best near word as form and form_n.

    ``words`` has distinct rows of word and n. The best one has the largest n; ties go to the
    first in code-point order.
    """
    size = F.length("word")
    # Words of length m and m + 1 meet by the first m // 2 letters, or by the last m - m // 2.
    keyed = words.select("word", "n", size.alias("size"), F.explode(F.array(size, size - 1)).alias("m")).where("m > 0")
    half = F.floor(F.col("m") / 2).cast("int")
    keyed = keyed.withColumn("half", half).select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("by_front"))
    part = F.when(F.col("by_front"), F.substring("word", F.lit(1), F.col("half"))).otherwise(
        F.expr("right(word, m - half)"))
    keyed = keyed.withColumn("key", F.concat_ws(" ", F.format_string("%09d", "m"), "by_front", part))
    large = (keyed.groupBy("key").count().where(F.col("count") > tile_words)
             .select("key", F.ceil(F.col("count") / tile_words).cast("int").alias("chunks")))
    chunk = F.pmod(F.xxhash64("word"), F.col("chunks")).cast("int")
    placed = (keyed.join(large, "key", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
              .withColumn("chunk", chunk)
              .select("*", F.explode(F.expr("sequence(0, chunks - 1)")).alias("other")))
    tiles = placed.select(
        "word", "n", "half", "by_front", "chunk", (F.col("size") == F.col("m")).alias("short"),
        (F.col("chunk") == F.col("other")).alias("whole"),
        F.concat_ws(" ", "key", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("tile"))
    met = tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(
        _compare, "word string, n_near long, minus_n long, form string")
    return met.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus_n", "form")).alias("best")) \
        .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.minus_n")).alias("form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """Follow ``forms`` (word, form) from every word to the last one: word and root.

    Each round doubles the steps taken. No word may lead back to itself.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        reached = stored(reached, "variant-roots")
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(ahead, "root", "left_semi").isEmpty():
            return reached
        reached = reached.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def variant_forms(words: DataFrame, least_length: int = 5, least_count: int = 3, dominance: int = 2) -> DataFrame:
    """Group the spelling variants among ``words``, which has one row per occurrence of a word.

    Returns one row per distinct word of at least ``least_length`` letters and ``least_count``
    occurrences: word; form, its most frequent near word if that occurs ``dominance`` times as
    often, else null; root, the word that the forms lead to (the word itself without a form); n,
    its occurrences; n_near, its near words; form_n. Ties go to the first word in code-point order.
    Null and empty words don't count; without words the result is empty.
    """
    counted = stored(words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
                     .where(F.col("n") >= least_count), "variant-words")
    taken = F.col("form_n") >= dominance * F.col("n")
    found = stored(counted.join(near_words(counted), "word", "left").select(
        "word", F.when(taken, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(taken, F.col("form_n")).alias("form_n")), "variant-forms")
    ends = roots(found.where("form is not null").select("word", "form"))
    return found.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
