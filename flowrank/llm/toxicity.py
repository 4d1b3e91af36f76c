"""Toxicity scores by compression distance.

One zstandard dictionary is made from toxic texts and one from ordinary texts. A window of words
that the toxic dictionary compresses better by several bytes reads like toxic text. How a
document's windows differ is turned into a score from 0 to 1 by a logistic curve fitted on
labelled documents that neither dictionary has seen.

Toxic texts consist mostly of ordinary words, and so would a dictionary of what is frequent in
them. So each dictionary holds the words that tell its class from the other. They are counted by
the different neighbours that they occur between, or else the copies of one text would fill them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.sources.tables import read_table

WINDOW_WORDS = 16
#: The classifier is fitted on at most this many labelled documents per dictionary and for the
#: curve, chosen by a hash of their ids, none longer than the given characters; a dictionary is
#: made from at most so many characters of them.
DICTIONARY_DOCS, CURVE_DOCS, LONGEST_SAMPLE, SAMPLE_CHARACTERS = 4000, 4000, 50_000, 12_000_000
#: A telling word is so many times as frequent in its class, by so many standard errors.
TIMES_AS_FREQUENT, STANDARD_ERRORS, MOST_WORDS = 5.0, 5.0, 5000
#: The score that the best cut between toxic and ordinary documents is moved to.
CUT_SCORE = 0.7

# An optimal parse, in which only whole words of a dictionary are worth a match.
_SEARCH = dict(strategy=zstandard.STRATEGY_BTOPT, min_match=6, window_log=17, chain_log=16, hash_log=15,
               search_log=5, target_length=64)
# A window that doesn't shrink is stored as it is, whatever the dictionary; this start always shrinks.
_START = bytes(96) + b" "


def windows(text: str | None) -> list[bytes]:
    """The text in lower case, cut into windows of some words; the last may be shorter."""
    words = (text or "").lower().encode().split()
    return [_START + b" ".join(words[i:i + WINDOW_WORDS]) + b" " for i in range(0, len(words), WINDOW_WORDS)]


def word_places(texts: list[str]) -> Counter[bytes]:
    """For each word, the number of different pairs of neighbours that it stands between."""
    seen, places, left = set(), Counter(), SAMPLE_CHARACTERS
    for text in texts:
        left -= len(text)
        if left < 0:
            break
        words = [b"", *text.lower().encode().split(), b""]
        for place in zip(words, words[1:], words[2:]):
            if (name := hash(place)) not in seen:
                seen.add(name)
                places[place[1]] += 1
    return places


def telling_words(own: Counter[bytes], other: Counter[bytes]) -> list[bytes]:
    """Words of ``own`` that are far more frequent there than in ``other``, the most telling last."""
    n, m = own.total(), max(other.total(), 1)
    found = {}
    for word, k in own.items():
        share, elsewhere = k / n, (other[word] + 0.5) / m
        both = (k + other[word]) / (n + m)
        errors = (share - other[word] / m) / np.sqrt(both * (1 - both) * (1 / n + 1 / m) + 1e-300)
        if k >= 3 and share >= TIMES_AS_FREQUENT * elsewhere and errors >= STANDARD_ERRORS:
            found[word] = (errors, word)
    return sorted(found, key=found.get)[-MOST_WORDS:]


def make_dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """The dictionaries of two classes of texts, of equal size, since a match costs more in a larger one."""
    places = word_places(toxic), word_places(ordinary)
    both = [b"  ".join([b"", *telling_words(a, b), b""]) for a, b in (places, places[::-1])]
    size = max(64, *map(len, both))
    # Bytes that no UTF-8 text has match nothing.
    filler = np.random.default_rng(0).integers(0xF8, 0x100, size, dtype=np.uint8).tobytes()
    return tuple(filler[len(d):] + d for d in both)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(compression_params=zstandard.ZstdCompressionParameters(**_SEARCH))
    return zstandard.ZstdCompressor(dict_data=data, compression_params=zstandard.ZstdCompressionParameters(
        write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS, **_SEARCH))


class Distance:
    """Describes how much better a text's windows compress as toxic than as ordinary text."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        self.toxic, self.ordinary = _compressor(toxic), _compressor(ordinary)

    def features(self, text: str | None) -> list[float]:
        """Mean, high and exponential mean gains in bytes; all zero for a text without words."""
        gain = np.array([len(self.ordinary.compress(w)) - len(self.toxic.compress(w)) for w in windows(text)], float)
        if not len(gain):
            return [0.0] * 6
        top = np.sort(gain)[-3:]
        return [gain.mean(), top.mean(), (gain >= 3).mean(), (gain >= 5).mean(),
                float(np.log(np.exp(np.minimum(gain, 40) / 2).mean())), float(np.log(len(gain)))]


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    low: np.ndarray      # the range of each feature that the curve was fitted on
    high: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the last one is the intercept

    def score(self, features: np.ndarray) -> np.ndarray:
        z = (np.clip(features, self.low, self.high) - self.centre) / self.scale @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ridge logistic regression by Newton steps, moved so that the best F1 cut is CUT_SCORE."""
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.column_stack(((x - centre) / scale, np.ones(len(x))))
    w = np.zeros(z.shape[1])
    ridge = np.append(np.ones(z.shape[1] - 1), 1e-3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.diag(ridge), z.T @ (y - p) - ridge * w)
    logit = z @ w
    if np.ptp(logit) < 1e-6:  # nothing tells the classes apart, so every score is their share
        return centre, scale, w
    order = np.argsort(-logit)
    hits = np.cumsum(y[order])
    best = int(np.argmax(2 * hits / (np.arange(1, len(y) + 1) + y.sum())))
    cut = (logit[order[best]] + logit[order[min(best + 1, len(y) - 1)]]) / 2
    w[-1] += np.log(CUT_SCORE / (1 - CUT_SCORE)) - cut
    return centre, scale, w


def _features(docs: DataFrame, toxic: bytes, ordinary: bytes, keep: str, then=None, schema: str = "") -> DataFrame:
    """Apply ``then`` to the window features of every text, or return them as a list."""
    shared = docs.sparkSession.sparkContext.broadcast((toxic, ordinary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distance = Distance(*shared.value)
        for batch in batches:
            x = [distance.features(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column(keep), pa.array(then(np.array(x)) if then else x)],
                                             [keep, "x"])
    kept = docs.schema[keep].dataType.simpleString()
    return docs.select(keep, "text").mapInArrow(run, f"{keep} {kept}, x {schema or 'array<double>'}")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fit the classifier on the rows of ``docs`` (doc_id, text) that ``labels`` calls toxic, 1 or 0.

    The dictionaries and the curve use different documents. Returns None when a class has no
    documents to learn from. Labels or texts that are null are left out.
    """
    spark = docs.sparkSession
    # The sample is chosen by ids alone; only its texts are then read and sent.
    ids = (docs.where(F.length("text").between(1, LONGEST_SAMPLE)).select("doc_id")
           .join(labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int")), "doc_id")
           .withColumn("place", F.xxhash64(F.lit("toxicity"), "doc_id")))
    turn = F.pmod("place", F.lit(10))
    parts = [(1, (turn < 7) & (F.col("toxic") == 1), DICTIONARY_DOCS), (0, (turn < 7) & (F.col("toxic") == 0), DICTIONARY_DOCS),
             (2, turn >= 7, CURVE_DOCS)]
    chosen = [(r["doc_id"], part, r["toxic"]) for part, condition, most in parts
              for r in ids.where(condition).distinct().orderBy("place", "doc_id", "toxic").limit(most).collect()]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sample = docs.select("doc_id", "text").join(
        F.broadcast(spark.createDataFrame(chosen, f"doc_id {id_type}, part int, toxic int")), "doc_id")

    def texts(part: int) -> list[str]:
        return sorted({r[0] for r in sample.where(F.col("part") == part).select("text").collect()},
                      key=lambda t: crc32(t.encode()))
    toxic, ordinary = texts(1), texts(0)
    if not toxic or not ordinary:
        return None
    dictionaries = make_dictionaries(toxic, ordinary)
    fitted = _features(sample.where("part = 2"), *dictionaries, keep="toxic").toPandas()
    if fitted["toxic"].nunique() < 2:
        return None
    fitted = fitted.assign(order=fitted["x"].map(tuple)).sort_values(["toxic", "order"])
    x = np.array(fitted["x"].tolist())
    return ToxicityModel(*dictionaries, x.min(axis=0), x.max(axis=0), *_fit_curve(x, fitted["toxic"].to_numpy(float)))


def toxicity_scores(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """One row per document: doc_id and ``score`` from 0 to 1, higher for likelier toxic text.

    Whole texts are scored. A null text scores like an empty one. Without a model nothing is
    known of any text, and every score is 0.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    return _features(docs, model.toxic, model.ordinary, "doc_id", model.score, "double").withColumnRenamed("x", "score")


def held_out(fold: int, of: int):
    """Whether a document is kept from training: by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold, F.lit(False))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents, learning from the labelled ones of two of three folds."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    labels = read_table(spark, tables, "labels", ["doc_id", "toxic"])
    model = fit_toxicity(docs.where(~held_out(1, 3)), labels)
    return toxicity_scores(docs, model).select(
        "doc_id", held_out(1, 3).alias("held_out"), "score",
        (F.col("score") >= CUT_SCORE).cast("int").alias("predicted"))
