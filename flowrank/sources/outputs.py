"""Results that a job leaves in the shared work folder for others to pick up."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from flowrank.session import work_dir

log = logging.getLogger(__name__)


def saved_json(result: DataFrame, label: str) -> DataFrame:
    """Write a result as JSON lines with explicit nulls, and read it back."""
    path = work_dir(result.sparkSession, label)
    result.write.option("ignoreNullFields", "false").json(path)
    log.info("%s written to %s", label, path)
    return result.sparkSession.read.schema(result.schema).json(path)


def versions(spark: SparkSession, table: str) -> dict[int, bool]:
    """Versions ``v=<n>`` of a table in ascending order, and whether each was written to its end."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(table)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return {v: fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{table}/v={v}/_SUCCESS"))
            for v in sorted(int(n[2:]) for n in names if n.startswith("v="))}


def latest_version(spark: SparkSession, table: str) -> str | None:
    """The folder of a table's newest whole version; a version whose write was cut short never counts."""
    whole = [v for v, done in versions(spark, table).items() if done]
    return f"{table}/v={whole[-1]}" if whole else None


def replaced(rows: DataFrame, table: str) -> DataFrame:
    """Make ``rows`` the content of ``table``, as its next version, and read them back.

    Readers see the version before until the new one is whole. Older versions are left in place.
    """
    known = versions(rows.sparkSession, table)
    path = f"{table}/v={max(known, default=-1) + 1}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
