"""Scoring-request bodies: JSON text to model feature rows, and a global response order.

Bodies are parsed once per row into a Spark VARIANT (``try_parse_json``), so a malformed
body yields null instead of failing the job.  The JSON type of every feature value is
read with ``schema_of_variant``, which tells a JSON number from a numeric string and a
boolean from the text "true".  Everything stays a JVM-side column expression: parsing is
map-only and runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A string feature value is accepted when it is one plain decimal number (optional sign,
# digits with an optional fraction, optional exponent), surrounding blanks allowed.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Reject reasons, in the order they are tested.
MALFORMED = "malformed"
NOT_OBJECT = "not_object"
BAD_VALUE = "bad_value:"

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _path(name: str) -> str:
    """A JSON path selecting key ``name`` exactly (case kept, any characters)."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def _probes(v: Column, name: str, i: int) -> list[Column]:
    """JSON type, text, number and truth value of one feature, each read once."""
    path = _path(name)
    return [F.schema_of_variant(F.variant_get(v, path, "variant")).alias(f"_k{i}"),
            F.try_variant_get(v, path, "string").alias(f"_s{i}"),
            F.try_variant_get(v, path, "double").alias(f"_d{i}"),
            F.try_variant_get(v, path, "boolean").alias(f"_b{i}")]


def _feature_value(i: int) -> Column:
    """Value of probed feature ``i``; null marks a bad value.

    Absent key, null, false and the empty string read as 0; true as 1; a JSON number as
    its value; a numeric string as the number it spells.  Any other string, an array or
    an object is bad.
    """
    kind, text, number, truth = (F.col(f"_{p}{i}") for p in "ksdb")
    is_number = kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL")
    is_text = kind == "STRING"
    return (F.when(kind.isNull() | (kind == "VOID"), F.lit(0.0))
            .when(kind == "BOOLEAN", F.when(truth, 1.0).otherwise(0.0))
            .when(is_number, number)
            .when(is_text & (text == ""), F.lit(0.0))
            .when(is_text & text.rlike(NUMERIC_TEXT), F.trim(text).cast("double")))


def request_vectors(requests: DataFrame, features: list[str], carry: list[str] = ()) -> DataFrame:
    """One row per request: its feature values, ``valid`` and ``reject_reason``.

    ``requests`` has request_id and body.  Keys outside ``features`` are ignored.  An
    invalid row names the first problem: 'malformed' (not JSON), 'not_object' (JSON
    but not an object) or 'bad_value:NAME' for the first bad feature in ``features``
    order; its feature columns are null.  ``carry`` columns pass through unchanged.
    """
    carry = list(carry)
    parsed = requests.select("request_id", *carry, F.try_parse_json(F.col("body")).alias("_v"))
    v = F.col("_v")
    probed = parsed.select(
        "request_id", *carry, v.isNull().alias("_malformed"),
        F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)).alias("_object"),
        *[p for i, name in enumerate(features) for p in _probes(v, name, i)])
    valued = probed.select("request_id", *carry, "_malformed", "_object",
                           *[_feature_value(i).alias(name) for i, name in enumerate(features)])
    reason = (F.when(F.col("_malformed"), F.lit(MALFORMED))
              .when(~F.col("_object"), F.lit(NOT_OBJECT)))
    for name in features:
        reason = reason.when(F.col(name).isNull(), F.lit(BAD_VALUE + name))
    staged = valued.select("request_id", *carry, reason.alias("reject_reason"), *features)
    valid = F.col("reject_reason").isNull()
    return staged.select(
        "request_id",
        *[F.when(valid, F.col(name)).cast("double").alias(name) for name in features],
        valid.alias("valid"), "reject_reason", *carry)


def quarantine(requests: DataFrame, vectors: DataFrame) -> DataFrame:
    """Rejected requests with their raw body and the reason they were rejected."""
    rejected = vectors.filter(~F.col("valid")).select("request_id", "reject_reason")
    return requests.join(rejected, on="request_id", how="inner")


def global_order(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """``df`` with ``out`` = 1, 2, ... along ``order`` (a total order), computed distributed.

    The rows are range-partitioned and sorted by ``order``; each row's id carries its
    sorted partition and its place in it.  Per-partition row counts (one small row per
    partition) give the partition offsets, joined back by broadcast.  The numbered rows
    are checkpointed first, so counts and ids come from the same materialised sort.
    """
    pid_bits = 33
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_mid", F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), pid_bits)
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = sorted_rows.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per sorted partition: the running total is over a tiny table.
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(part, pid_bits)
    return (sorted_rows.withColumn("_pid", part)
            .join(F.broadcast(offsets), on="_pid")
            .withColumn(out, (F.col("_offset") + local + F.lit(1)).cast("long"))
            .drop("_pid", "_mid", "_offset"))

