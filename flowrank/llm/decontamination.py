"""Find benchmark passages in documents with a distributed positional inverted index.

The index is a written table of blocks. A block covers about a megabyte of whole documents and
lists, for every term, where it stands in them. Every benchmark item is read as overlapping
windows of words, and every window is looked up in every block from its rarest term: that term's
positions, shifted by its place in the window, are intersected with the shifted positions of
the next rarest terms, until all terms are placed. What remains are exact occurrences. With a
slack of some words, the same lists give proximity matches.

Since a block holds its documents whole, no list and no text is ever shuffled; only matches are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowrank.llm.storage import ROW_KEY, stored, with_row_keys, without_rows
from flowrank.llm.tokens import ALPHANUMERIC, find_words, run_hashes, slices
from flowrank.sources.tables import read_table

WINDOW = 10                # words of a passage
BLOCK_BYTES = 1_000_000    # text in a block of the index; a longer document is a block of its own
WINDOWS_AT_ONCE = 200_000  # benchmark windows looked up in one pass; bounds what is broadcast
PLACES_AT_ONCE = 1_000_000  # positions intersected at once inside a block

MATCH = "block long, row int, item_id string, start int, length int, position int"


def positional_index(docs: DataFrame) -> DataFrame:
    """Write the index of all documents, null and empty texts included, and return it.

    One row per block: its ``doc_ids`` and their ``n_words``; its ``terms`` (hashes, ascending)
    and their ``counts``; and the ``positions`` of the first term, then of the second and so on,
    counted through the words of the whole block. Repeated rows and ids are kept apart.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BLOCK_BYTES):
            words = find_words(batch.column("text"), ALPHANUMERIC, lower=True)
            hashes = words.hashes().view(np.int64)
            order = np.argsort(hashes, kind="stable")
            terms, counts = np.unique(hashes[order], return_counts=True)
            columns = {"doc_ids": batch.column("doc_id"), "n_words": words.counts().astype(np.int32),
                       "terms": terms, "counts": counts.astype(np.int32), "positions": order.astype(np.int32)}
            yield pa.RecordBatch.from_pydict({
                name: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))
                for name, values in columns.items()})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    blocks = docs.select("doc_id", "text").mapInArrow(
        run, f"doc_ids array<{id_type}>, n_words array<int>, terms array<long>, counts array<int>, positions array<int>")
    return stored(blocks.withColumn("block", F.monotonically_increasing_id()), "positional-index")


def _windows(items: DataFrame, length: int) -> DataFrame:
    """One row per term of every window: window hash and length, term and its place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"), ALPHANUMERIC, lower=True)
            hashes, ids = words.hashes(), batch.column("item_id")
            for size in range(1, length + 1):
                at, runs = run_hashes(words, hashes, size)
                owner = words.text_of_word()[at]
                if size < length:  # only an item shorter than a window is one itself
                    whole = words.counts()[owner] == size
                    at, runs, owner = at[whole], runs[whole], owner[whole]
                place = np.tile(np.arange(size), len(at))
                yield pa.RecordBatch.from_pydict({
                    "item_id": ids.take(pa.array(np.repeat(owner, size))),
                    "start": pa.array(np.repeat(at - words.first[owner], size), pa.int32()),
                    "length": pa.array(np.full(len(place), size), pa.int32()),
                    "passage": np.repeat(runs, size).view(np.int64),
                    "term": hashes[np.repeat(at, size) + place].view(np.int64),
                    "place": pa.array(place, pa.int32())})
    return (items.select(F.col("item_id").cast("string"), "text").mapInArrow(
        run, "item_id string, start int, length int, passage long, term long, place int"))


class _Lookup:
    """Windows to look up: their terms, rarest first, and the terms' places in the window."""

    def __init__(self, windows: pd.DataFrame, length: int) -> None:
        self.item, self.start = windows["item_id"].to_numpy(), windows["start"].to_numpy()
        self.length = windows["length"].to_numpy()
        # A shorter window repeats its rarest term, which is where it should be.
        terms = np.array([[*t, *[t[0]] * (length - len(t))] for t in windows["terms"]], dtype=np.int64)
        self.place = np.array([[*p, *[p[0]] * (length - len(p))] for p in windows["places"]], dtype=np.int64)
        self.vocabulary, self.term = np.unique(terms, return_inverse=True)
        self.term = self.term.reshape(terms.shape)

    def find(self, n_words: np.ndarray, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray,
             slack: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield document numbers, window numbers and positions of the matches in one block."""
        if not len(terms):
            return
        first = np.concatenate(([0], np.cumsum(n_words, dtype=np.int64)))
        before = np.cumsum(counts, dtype=np.int64) - counts
        places = np.repeat(np.arange(len(terms)) << 32, counts) + positions  # ascending: term, then position
        slot = np.minimum(np.searchsorted(terms, self.vocabulary), len(terms) - 1)
        held = terms[slot] == self.vocabulary
        live = np.arange(len(self.term))
        for column in self.term.T:
            live = live[held[column[live]]]
        n = counts[slot[self.term[live, 0]]].astype(np.int64)
        turn = np.cumsum(n) // PLACES_AT_ONCE
        for some in np.split(np.arange(len(live)), np.flatnonzero(np.diff(turn)) + 1):
            size = n[some]
            window = np.repeat(live[some], size)
            at = positions[np.repeat(before[slot[self.term[live[some], 0]]] - np.cumsum(size) + size, size)
                           + np.arange(len(window))].astype(np.int64)
            doc = np.searchsorted(first, at, side="right") - 1
            begin = at - self.place[window, 0]
            for r in range(1, self.term.shape[1]):
                due = begin + self.place[window, r]
                low, high = np.maximum(due - slack, first[doc]), np.minimum(due + slack, first[doc + 1] - 1)
                term = slot[self.term[window, r]] << 32
                seen = places[np.minimum(np.searchsorted(places, term + low), len(places) - 1)]
                fits = (low <= high) & (seen >= term + low) & (seen <= term + high)
                window, begin, doc = window[fits], begin[fits], doc[fits]
            yield doc, window, begin - first[doc]


def passage_matches(index: DataFrame, items: DataFrame, length: int = WINDOW, slack: int = 0) -> DataFrame:
    """Every place in the indexed documents where a window of a benchmark item occurs.

    Returns block and row (the document's number in the block), item_id, start (of the window in
    the item), length and position (of the window in the document). With ``slack`` each further
    term may stand up to that many words off its place: a proximity match. An item without words
    has no windows; one without an id has matches with a null item_id.
    """
    windows = stored(_windows(items, length), "passage-windows")
    counts = (index.select(F.inline(F.arrays_zip("terms", "counts"))).withColumnRenamed("terms", "term")
              .join(windows.select("term").distinct(), "term", "left_semi")
              .groupBy("term").agg(F.sum("counts").alias("n")))
    # A window with a term that no document holds can't occur; the join leaves it short.
    ranked = stored(windows.distinct().join(counts, "term").groupBy("item_id", "start", "length", "passage")
                    .agg(F.sort_array(F.collect_list(F.struct("n", "place", "term"))).alias("ranked"))
                    .where(F.size("ranked") == F.col("length"))
                    .select("item_id", "start", "length", F.col("ranked.term").alias("terms"),
                            F.col("ranked.place").alias("places")), "passage-terms")
    passes = ranked.count() // WINDOWS_AT_ONCE + 1
    found = [index.sparkSession.createDataFrame([], MATCH)]
    for i in range(passes):
        some = ranked.where(F.pmod(F.xxhash64("item_id", "start"), F.lit(passes)) == i).toPandas()
        if len(some):
            found.append(_look_up(index, _Lookup(some, length), slack))
    return reduce(DataFrame.union, found)


def _look_up(index: DataFrame, lookup: _Lookup, slack: int) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(lookup)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look = shared.value
        for batch in batches:
            for i, block in enumerate(batch.column("block").to_pylist()):
                lists = (batch.column(c)[i].values.to_numpy() for c in ("n_words", "terms", "counts", "positions"))
                for doc, window, position in look.find(*lists, slack):
                    yield pa.RecordBatch.from_pydict({
                        "block": np.full(len(doc), block), "row": doc.astype(np.int32),
                        "item_id": pa.array(look.item[window], pa.string()),
                        "start": look.start[window], "length": look.length[window],
                        "position": position.astype(np.int32)})
    return index.select("block", "n_words", "terms", "counts", "positions").mapInArrow(run, MATCH)


def contamination(docs: DataFrame, items: DataFrame, length: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit and the items whose passages it holds.

    A word is hit when it lies in an occurrence of a passage of ``length`` words of an item; an
    item of fewer words is one passage. Words are runs of ASCII letters, digits and non-ASCII
    characters, ASCII case ignored. A null or empty text has no words and no hits. Repeated
    rows and rows sharing an id are each judged by their own text. Words of items without an id are
    hit like any others; only the list of items can't name them.
    """
    index = positional_index(docs)
    end = F.col("position") + F.col("length")
    earlier = Window.partitionBy("block", "row").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    hits = (passage_matches(index, items, length)
            .withColumn("covered", F.greatest("position", F.max(end).over(earlier)))
            .groupBy("block", "row").agg(F.sum(F.greatest(end - F.col("covered"), F.lit(0))).alias("n_hit"),
                                         F.sort_array(F.collect_set("item_id")).alias("items")))
    rows = (index.select("block", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("row", "doc"))
            .select("block", "row", F.col("doc.doc_ids").alias("doc_id"), F.col("doc.n_words").cast("long").alias("n_words")))
    return rows.join(hits, ["block", "row"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_benchmark(docs: DataFrame, items: DataFrame, length: int = WINDOW) -> DataFrame:
    """The rows whose text holds no benchmark passage, with all their columns."""
    keyed = with_row_keys(docs)
    found = contamination(keyed.select(F.col(ROW_KEY).alias("doc_id"), "text"), items, length)
    return without_rows(keyed, found.where("n_hit > 0").select("doc_id"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, how many words it shares with benchmark passages, and a digest of the items."""
    result = contamination(read_table(spark, tables, "documents", ["doc_id", "text"]),
                           read_table(spark, tables, "benchmark", ["item_id", "text"]))
    return result.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "items")
