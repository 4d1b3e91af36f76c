"""Table readers and the column vocabulary of the flow tables.

Readers only name columns; Catalyst prunes the Parquet scan to them and pushes
filters into it, so a two-column question reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The 39 native NetFlow measurement columns, in table order.
NATIVE_COLUMNS = [
    "L4_DST_PORT", "PROTOCOL", "L7_PROTO", "IN_BYTES", "IN_PKTS", "OUT_BYTES", "OUT_PKTS",
    "TCP_FLAGS", "CLIENT_TCP_FLAGS", "SERVER_TCP_FLAGS", "FLOW_DURATION_MILLISECONDS",
    "DURATION_IN", "DURATION_OUT", "MIN_TTL", "MAX_TTL", "LONGEST_FLOW_PKT", "SHORTEST_FLOW_PKT",
    "MIN_IP_PKT_LEN", "MAX_IP_PKT_LEN", "SRC_TO_DST_SECOND_BYTES", "DST_TO_SRC_SECOND_BYTES",
    "RETRANSMITTED_IN_BYTES", "RETRANSMITTED_IN_PKTS", "RETRANSMITTED_OUT_BYTES",
    "RETRANSMITTED_OUT_PKTS", "SRC_TO_DST_AVG_THROUGHPUT", "DST_TO_SRC_AVG_THROUGHPUT",
    "NUM_PKTS_UP_TO_128_BYTES", "NUM_PKTS_128_TO_256_BYTES", "NUM_PKTS_256_TO_512_BYTES",
    "NUM_PKTS_512_TO_1024_BYTES", "NUM_PKTS_1024_TO_1514_BYTES", "TCP_WIN_MAX_IN",
    "TCP_WIN_MAX_OUT", "ICMP_TYPE", "ICMP_IPV4_TYPE", "DNS_QUERY_TYPE", "DNS_TTL_ANSWER",
    "FTP_COMMAND_RET_CODE",
]

# Identity columns the model never uses; dropped by the Bernoulli pre-sample.
IDENTITY_COLUMNS = ["IPV4_SRC_ADDR", "IPV4_DST_ADDR", "L4_SRC_PORT", "DNS_QUERY_ID"]

# Identity and transport columns dropped by the clean build.
NON_FEATURE_COLUMNS = IDENTITY_COLUMNS + ["exporter_id", "first_seen", "exported_at"]

# The five model features of the promoted runs, and the traffic-volume feature.
MODEL_FEATURES = ["L4_DST_PORT", "SRC_TO_DST_AVG_THROUGHPUT", "FLOW_DURATION_MILLISECONDS",
                  "MIN_TTL", "IN_BYTES"]
VOLUME_FEATURE = "IN_BYTES"

DEFAULT_RUN = "tr-20260310-01"

#: Flows that one task compares by id at once.
FLOWS_PER_TASK = 200_000

# Columns of the raw flow-meter capture rows that are not measurements.
METER_KEY_COLUMNS = ["record_id", "source_file", "label"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def netflows(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base, "netflows", columns)


def dealt_by_id(flows: DataFrame) -> DataFrame:
    """Flows dealt by id over as many tasks as their number asks for.

    So a task holds no more of them in a larger table. Joins sort them: a few bytes per flow on disk
    can look small enough to be sent whole to every executor, where they take a hundred.
    """
    tasks = max(flows.sparkSession.sparkContext.defaultParallelism, -(-flows.count() // FLOWS_PER_TASK))
    return flows.repartition(tasks, "flow_id").hint("merge")


def unique_flows(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """netflows with re-delivered records collapsed: one row per flow_id.

    Rows sharing a flow_id are identical copies, so any one of them stands for the flow.
    """
    cols = columns or [c for c in netflows(spark, base).columns]
    if "flow_id" not in cols:
        cols = ["flow_id"] + cols
    return dealt_by_id(netflows(spark, base, cols)).dropDuplicates(["flow_id"])


def model_run(spark: SparkSession, base: str, run_id: str) -> dict:
    """The registry row of one run, as a plain dict (the registry is a tiny fixed table)."""
    rows = read_table(spark, base, "model_runs").filter(F.col("run_id") == run_id).collect()
    if not rows:
        raise ValueError(f"run {run_id!r} is not in model_runs")
    return rows[0].asDict()


def meter_measurement_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in METER_KEY_COLUMNS]
