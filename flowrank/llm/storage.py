"""Intermediate tables in the shared work folder, which cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowrank.session import work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame as Parquet below the shared folder and read it back."""
    spark = df.sparkSession
    path = work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: A column that numbers the rows of a table, each with a number of its own.
ROW_KEY = "row_key_"
#: Rows of a few ids each that are still sent to all executors at once.
BROADCAST_KEYS = 2_000_000


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``ROW_KEY``: doc_id where it is a key, else a number given to each row.

    Rows without an id, or that share one, can so be told apart. Numbered rows are written once.
    """
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn(ROW_KEY, F.col("doc_id").cast("long"))
    return stored(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), "row-keys")


def to_all(keys: DataFrame) -> DataFrame:
    """Rows of ids to join with, written once; few are marked to be sent to where the other rows are."""
    keys = stored(keys, "keys")
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def without_rows(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose ``ROW_KEY`` is not among ``keys`` (one column), without that column."""
    gone = to_all(keys.toDF("gone_key_").distinct())
    return keyed.join(gone, keyed[ROW_KEY] == gone["gone_key_"], "left_anti").drop(ROW_KEY)
