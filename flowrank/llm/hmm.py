"""A hidden Markov language model that scores whole texts by their exact likelihood.

Latent states emit word classes, and a class emits its words. Frequent words are classes of
their own; all others share classes by how they end, so the tables that Baum-Welch trains stay
bounded while the counts of single words, of any number, stay in a distributed table. Every
round of Baum-Welch adds up expected counts over all training words in all partitions. A text's
likelihood is then the scaled forward recursion over its classes times its words' shares of
their classes.

Texts are kept between the rounds as chunks: the words of many documents as numbers into a
list of the chunk's distinct words. To count words over all chunks, each chunk sends its list, cut
by ranges of the words' hashes, to one task per range, which adds the counts up and answers every
chunk in the order of its list. Nothing is ever written or moved per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.llm.storage import stored
from flowrank.llm.tokens import find_words, mix, slices
from flowrank.llm.toxicity import held_out
from flowrank.sources.tables import read_table

STATES = 8
ROUNDS = 6
OWN_CLASSES = 20_000   # words above this fraction of all words, hence no more than this many
ENDINGS = 4096         # classes of all other words, by their last bytes
SEGMENT = 128          # words per training sequence; longer texts are trained in such parts
CHUNK_BYTES = 4_000_000
SEED_TEXTS = 300       # distinct texts among which the states' starting points are chosen
UNLIKE = 0.01          # distance from which a text can start a state beside those before it
ADD = 0.1              # pseudo-count of every word and class

#: The token that ends every text.
END = np.int64(0x656E64)

RANGE_WORDS = 1_000_000  # entries of chunks' word lists that one task adds up

CHUNK_SCHEMA = ("doc_ids array<long>, held array<boolean>, lengths array<int>, tokens binary, "
                "terms array<long>, endings binary, n_train long")


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers below 2 ** 32 by byte planes, as many as the largest needs; the first byte counts them."""
    used = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    return bytes([used]) + numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T[:used].tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 4), np.uint8)
    out[:, :len(planes)] = planes.T
    return out.view("<i4").ravel()


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with the end token after each text, their ending classes, tokens per text."""
    words = find_words(texts, lower=True)
    lengths = words.counts() + 1
    at = np.arange(len(words.start)) + words.text_of_word()
    terms = np.full(lengths.sum(), END, dtype=np.int64)
    terms[at] = words.hashes().view(np.int64)
    code = np.zeros(len(words.start), dtype=np.uint64)
    for back in (1, 2, 3):
        inside = words.end - back >= words.start
        code = code * np.uint64(257) + np.where(inside, words.data[words.end - back] + np.uint64(1), np.uint64(0))
    endings = np.zeros(len(terms), dtype=np.int32)
    endings[at] = mix(code) % np.uint64(ENDINGS)
    return terms, endings, lengths


def _chunks(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, CHUNK_BYTES):
            terms, endings, lengths = _tokens(part.column("text"))
            distinct, first, local = np.unique(terms, return_index=True, return_inverse=True)
            train = ~part.column("held").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict({
                "doc_ids": pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "held": pa.array([part.column("held").to_pylist()], pa.list_(pa.bool_())),
                "lengths": pa.array([lengths], pa.list_(pa.int32())),
                "tokens": [_planes(local)], "terms": pa.array([distinct], pa.list_(pa.int64())),
                "endings": [_planes(endings[first])], "n_train": [int(lengths[train].sum())]})
    chunks = docs.select("doc_id", "text", "held").mapInArrow(run, CHUNK_SCHEMA)
    return stored(chunks.withColumn("chunk", F.monotonically_increasing_id()), "hmm-chunks")


def _word_counts(chunks: DataFrame) -> tuple[DataFrame, int]:
    """How often the training texts hold every word of every chunk, and their total of words.

    Written rows of part, chunk and n, the counts in the order of the chunk's words in that part of
    all hashes. One row per part, without chunk, sums up its distinct words: ``own`` and ``own_n``,
    those frequent enough for classes of their own; ``words`` and ``distinct``, the counts of the
    others by ending.
    """
    entries, total = chunks.agg(F.sum(F.size("terms")), F.sum("n_train")).first()
    parts, total = max((entries or 0) // RANGE_WORDS + 1, chunks.sparkSession.sparkContext.defaultParallelism), total or 0
    edges = np.array([-(1 << 63) + i * (1 << 64) // parts for i in range(1, parts)], dtype=np.int64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            held = np.repeat(row["held"], row["lengths"])
            n = np.bincount(row["tokens"][~held], minlength=len(row["terms"]))
            cuts = [0, *np.searchsorted(row["terms"], edges).tolist(), len(n)]
            held_parts = [(i, slice(a, b)) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([i for i, _ in held_parts], pa.int32()),
                "chunk": pa.array([row["chunk"].as_py()] * len(held_parts), pa.int64()),
                "terms": [row["terms"][some].tobytes() for _, some in held_parts],
                "n": [_planes(n[some]) for _, some in held_parts],
                "endings": [_planes(row["endings"][some]) for _, some in held_parts]})

    def add_up(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(t, np.int64) for t in table["terms"].to_pylist()]
        n, endings = (np.concatenate([_from_planes(v) for v in table[c].to_pylist()]) for c in ("n", "endings"))
        terms, first, at = np.unique(np.concatenate(lists), return_index=True, return_inverse=True)
        count = np.bincount(at, weights=n, minlength=len(terms)).astype(np.int64)
        own = (count > total / OWN_CLASSES) | (terms == END)
        rest = ~own & (count > 0)
        ending = endings[first][rest]
        sizes = np.cumsum([len(t) for t in lists])[:-1]
        none = [None] * len(lists)
        return pa.table({
            "part": pa.array([table["part"][0].as_py()] * (len(lists) + 1), pa.int32()),
            "chunk": pa.array([*table["chunk"].to_pylist(), None], pa.int64()),
            "n": pa.array([*[c.astype("<i8").tobytes() for c in np.split(count[at], sizes)], None], pa.binary()),
            "own": pa.array([*none, terms[own]], pa.list_(pa.int64())),
            "own_n": pa.array([*none, count[own]], pa.list_(pa.int64())),
            "words": pa.array([*none, np.bincount(ending, count[rest], ENDINGS)], pa.list_(pa.float64())),
            "distinct": pa.array([*none, np.bincount(ending, minlength=ENDINGS)], pa.list_(pa.int64()))})
    sent = chunks.select("chunk", "held", "lengths", "tokens", "terms", "endings").mapInArrow(
        send, "part int, chunk long, terms binary, n binary, endings binary")
    return stored(sent.groupBy("part").applyInArrow(
        add_up, "part int, chunk long, n binary, own array<long>, own_n array<long>, words array<double>, "
                "distinct array<long>"), "hmm-counts"), total


@dataclass
class HiddenMarkovModel:
    start: np.ndarray      # states
    move: np.ndarray       # states x states
    emit: np.ndarray       # classes x states
    own: np.ndarray        # sorted words with a class of their own
    words: np.ndarray      # training words per ending class
    distinct: np.ndarray   # distinct training words per ending class
    total: int             # training words, and how many distinct ones
    vocabulary: int

    def classes(self, terms: np.ndarray, endings: np.ndarray) -> np.ndarray:
        slot = np.minimum(np.searchsorted(self.own, terms), max(len(self.own) - 1, 0))
        own = self.own[slot] == terms if len(self.own) else np.zeros(len(terms), bool)
        return np.where(own, ENDINGS + slot, endings)

    def expected_counts(self, x: np.ndarray, valid: np.ndarray,
                        opens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward-backward over sequences of classes (rows of ``x``, padded where not valid).

        Returns the expected states at the start of texts, which the rows ``opens`` begin with, the
        moves between states, and the states of each class.
        """
        # Longest first, so that the sequences still running at any step are the first ones.
        lengths = valid.sum(axis=1)
        order = np.argsort(-lengths, kind="stable")
        x, opens = np.ascontiguousarray(x[order].T), opens[order]
        n, steps = len(order), int(lengths.max(initial=0))
        active = n - np.searchsorted(np.sort(lengths), np.arange(steps), side="right")
        start, move, emit = (table.astype(np.float32) for table in (self.start, self.move, self.emit))
        b = emit[x[:steps]]
        forward, gamma, scale = np.empty_like(b), np.empty_like(b), np.empty((steps, n, 1), np.float32)
        for t, k in enumerate(active.tolist()):
            a = b[t, :k] * (start if t == 0 else forward[t - 1, :k] @ move)
            scale[t, :k] = a.sum(axis=1, keepdims=True)
            np.divide(a, scale[t, :k], out=forward[t, :k])
        backward, moves = np.ones((n, STATES), np.float32), np.zeros((STATES, STATES))
        for t in range(steps - 1, -1, -1):
            k = active[t]
            np.multiply(forward[t, :k], backward[:k], out=gamma[t, :k])
            if t:
                ahead = b[t, :k] * backward[:k] / scale[t, :k]
                moves += forward[t - 1, :k].T @ ahead
                backward[:k] = ahead @ move.T
        running = np.arange(n) < active[:, None]
        flat, seen = x[:steps][running], gamma[running]
        emitted = np.stack([np.bincount(flat, seen[:, k], len(self.emit)) for k in range(STATES)], axis=1)
        return gamma[0][opens].sum(axis=0, dtype=np.float64), moves * self.move, emitted

    def log10_forward(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """log10 likelihood of each class sequence, all of them run side by side."""
        order = np.argsort(-lengths, kind="stable")
        first = (np.cumsum(lengths) - lengths)[order]
        active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
        out, a = np.zeros(len(lengths)), np.tile(self.start, (len(lengths), 1))
        for t, n in enumerate(active.tolist()):
            a = (a[:n] if t == 0 else a[:n] @ self.move) * self.emit[x[first[:n] + t]]
            scale = a.sum(axis=1)
            a /= scale[:, None]
            out[:n] += np.log10(scale)
        result = np.empty(len(lengths))
        result[order] = out
        return result

    def fit_tables(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> None:
        self.start = (start + ADD) / (start + ADD).sum()
        self.move = (move + ADD) / (move + ADD).sum(axis=1, keepdims=True)
        self.emit = (emit + ADD) / (emit + ADD).sum(axis=0)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            yield row | {k: row[k].values.to_numpy(zero_copy_only=False) for k in ("held", "lengths", "terms") if k in row} | {
                k: _from_planes(row[k].as_py()) for k in ("tokens", "endings", "classes") if k in row}


def _distinct_texts(chunks: DataFrame, model: HiddenMarkovModel) -> list[dict]:
    """A random sample of the training texts of all chunks, as counts of their classes.

    A text is drawn by a hash of its counts, so copies are drawn as one.
    """
    shared = chunks.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, found = shared.value, {}
        for row in _rows(batches):
            classes, tokens = m.classes(row["terms"], row["endings"]), row["tokens"]
            ends = np.cumsum(row["lengths"], dtype=np.int64)
            first = ends - row["lengths"]
            drawn = mix(np.add.reduceat(mix(classes.astype(np.uint64) + np.uint64(1))[tokens], first)).view(np.int64)
            train = np.flatnonzero(~row["held"])
            if len(found) == SEED_TEXTS:
                train = train[drawn[train] < max(found)]
            keys, at = np.unique(drawn[train], return_index=True)
            for key, i in zip(keys[:SEED_TEXTS].tolist(), train[at[:SEED_TEXTS]].tolist()):
                if key not in found:
                    found[key] = np.unique(classes[tokens[first[i]:ends[i]]], return_counts=True)
            found = {key: found[key] for key in sorted(found)[:SEED_TEXTS]}
        yield pa.RecordBatch.from_pydict({
            "key": pa.array(list(found), pa.int64()),
            "classes": pa.array([c for c, _ in found.values()], pa.list_(pa.int64())),
            "n": pa.array([n for _, n in found.values()], pa.list_(pa.int64()))})
    return (chunks.select("held", "lengths", "tokens", "terms", "endings")
            .mapInArrow(run, "key long, classes array<long>, n array<long>")
            .dropDuplicates(["key"]).orderBy("key").limit(SEED_TEXTS).toArrow().to_pylist())


def _first_guess(chunks: DataFrame, model: HiddenMarkovModel, class_counts: np.ndarray) -> None:
    """Start each state from a text unlike those of the states before it.

    Equal states would stay equal in all rounds. Where no further text differs, a state starts
    from the words of all texts with their shares changed at random.
    """
    overall = (class_counts + ADD) / (class_counts + ADD).sum()
    texts = _distinct_texts(chunks, model)
    shares = np.zeros((len(texts), len(overall)))
    for i, text in enumerate(texts):
        shares[i, text["classes"]] = text["n"]
    lengths = shares.sum(axis=1)
    shares = np.sqrt(shares / lengths[:, None])
    nearest = np.full(len(texts), np.inf)
    weight = np.sqrt(np.minimum(lengths, 200))  # short texts say little
    rng, seeds = np.random.default_rng(STATES), []
    pick = int(np.argmax(weight)) if texts else None
    for _ in range(STATES):
        if texts and nearest[pick] > UNLIKE:
            seeds.append(0.5 * shares[pick] ** 2 + 0.5 * overall)
            nearest = np.minimum(nearest, 1 - shares @ shares[pick])
            pick = int(np.argmax(nearest * weight))
        else:
            seeds.append(overall * rng.uniform(0.5, 1.5, len(overall)))
    emit = np.array(seeds).T
    model.emit = emit / emit.sum(axis=0)


def _sequences(chunks: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """The training texts as classes, so that the rounds neither look words up nor read their names."""
    shared = chunks.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            x = shared.value.classes(row["terms"], row["endings"])[row["tokens"]]
            yield pa.RecordBatch.from_pydict({
                "classes": [x[np.repeat(~row["held"], row["lengths"])].astype("<u2").tobytes()],
                "lengths": [row["lengths"][~row["held"]].astype("<i4").tobytes()]})
    return stored(chunks.select("held", "lengths", "tokens", "terms", "endings").mapInArrow(
        run, "classes binary, lengths binary"), "hmm-sequences")


def _baum_welch_round(sequences: DataFrame, model: HiddenMarkovModel) -> None:
    """One round over all training words; only sums of the bounded tables reach the driver."""
    shared = sequences.sparkSession.sparkContext.broadcast(model)
    size = len(model.emit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        table = np.zeros((size + STATES + 1, STATES))
        for x, lengths in ((np.frombuffer(r["classes"], "<u2"), np.frombuffer(r["lengths"], "<i4"))
                           for batch in batches for r in batch.to_pylist()):
            parts = -(-lengths // SEGMENT)
            turn = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            begin = np.repeat(np.cumsum(lengths) - lengths, parts) + turn * SEGMENT
            left = np.minimum(np.repeat(lengths, parts) - turn * SEGMENT, SEGMENT)
            # Segments of like length run together.
            order = np.argsort(-left, kind="stable")
            begin, left, opens = begin[order], left[order], turn[order] == 0
            for i in range(0, len(begin), 1024):
                span = np.arange(left[i])
                valid = span < left[i:i + 1024, None]
                at = np.where(valid, begin[i:i + 1024, None] + span, begin[i:i + 1024, None])
                start, move, emit = m.expected_counts(x[at], valid, opens[i:i + 1024])
                table[:size] += emit
                table[size:-1] += move
                table[-1] += start
        at = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_pydict({"at": at} | {f"s{k}": table[at, k] for k in range(STATES)})
    columns = [f"s{k}" for k in range(STATES)]
    sums = (sequences.mapInArrow(run, "at long, " + ", ".join(f"{c} double" for c in columns))
            .groupBy("at").agg(*[F.sum(c).alias(c) for c in columns])).toPandas()
    table = np.zeros((size + STATES + 1, STATES))
    table[sums["at"].to_numpy(np.int64)] = sums[columns].to_numpy()
    model.fit_tables(table[-1], table[size:-1], table[:size])


def fit_hmm(chunks: DataFrame, counts: DataFrame, total: int) -> HiddenMarkovModel:
    """Train on all words of the chunks' training texts; see ``_word_counts`` for the other two."""
    parts = counts.where("chunk is null").select("own", "own_n", "words", "distinct").toArrow()
    own, own_n = (parts[c].combine_chunks().flatten().to_numpy() for c in ("own", "own_n"))
    words, distinct = (np.array(parts[c].to_pylist()).reshape(-1, ENDINGS).sum(axis=0) for c in ("words", "distinct"))
    order = np.argsort(own)
    own, own_n = own[order], own_n[order]
    size = ENDINGS + len(own)
    move = np.full((STATES, STATES), 0.1 / (STATES - 1))
    np.fill_diagonal(move, 0.9)
    model = HiddenMarkovModel(np.full(STATES, 1 / STATES), move, np.full((size, STATES), 1 / size), own, words,
                              distinct, total, int(distinct.sum() + (own_n > 0).sum()))
    _first_guess(chunks, model, np.concatenate([words, own_n]))
    sequences = _sequences(chunks, model)
    for _ in range(ROUNDS):
        _baum_welch_round(sequences, model)
    return model


def score_chunks(chunks: DataFrame, counts: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """Score every text of the chunks, with the counts of each chunk's words."""
    answers = (counts.where("chunk is not null").groupBy("chunk")
               .agg(F.sort_array(F.collect_list(F.struct("part", "n"))).alias("answers")))
    shared = chunks.sparkSession.sparkContext.broadcast(model)

    def classed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The chunks with their words' classes, which is all that is sent on of the words."""
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                terms = row["terms"][0].values.to_numpy()
                classes = shared.value.classes(terms, _from_planes(row["endings"][0].as_py()))
                yield pa.RecordBatch.from_arrays(
                    [row[c] for c in sent[:-1]] + [pa.array([_planes(classes)])], sent)
    sent = ["chunk", "doc_ids", "held", "lengths", "tokens", "classes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for row in _rows(batches):
            count = np.frombuffer(b"".join(row["answers"].values.field("n").to_pylist()), "<i8")
            classes = row["classes"]
            ending = np.minimum(classes, ENDINGS - 1)
            share = np.where(classes >= ENDINGS, 1.0,
                             (count + ADD) / (m.words[ending] + ADD * (m.distinct[ending] + 1)))
            base = np.log10((count + ADD) / (m.total + ADD * (m.vocabulary + 1)))
            tokens, lengths = row["tokens"], row["lengths"].astype(np.int64)
            first = np.cumsum(lengths) - lengths
            yield pa.RecordBatch.from_pydict({
                "doc_id": row["doc_ids"].values, "held_out": row["held"], "n_tokens": lengths,
                "n_known": np.add.reduceat((count > 0)[tokens].astype(np.int64), first),
                "train_tokens": np.full(len(lengths), m.total, dtype=np.int64),
                "base_score": np.add.reduceat(base[tokens], first),
                "score": m.log10_forward(classes[tokens], lengths) + np.add.reduceat(np.log10(share)[tokens], first)})
    texts = chunks.drop("n_train").mapInArrow(
        classed, "chunk long, doc_ids array<long>, held array<boolean>, lengths array<int>, tokens binary, classes binary")
    return texts.join(answers, "chunk").drop("chunk").mapInArrow(
        run, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
             "base_score double, score double")


def text_likelihoods(docs: DataFrame) -> DataFrame:
    """Train on the rows of ``docs`` that are not ``held`` and score all of them.

    Takes doc_id, text and held. Returns per row the number of tokens (words and one end), how
    many of them the training texts hold, the size of the training texts, and the log10
    likelihood by word frequency alone (``base_score``) and by the model (``score``). A null or
    empty text is its end token. Repeated rows are scored, and counted, as often as they occur.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", "held")
    chunks = _chunks(docs)
    counts, total = _word_counts(chunks)
    return score_chunks(chunks, counts, fit_hmm(chunks, counts, total))


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents, learning from nine of ten folds."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    return text_likelihoods(docs.withColumn("held", held_out(0, 10)))
