"""Structured Streaming jobs over the flow and score feeds.

Every job reads its table folder as a file stream, keeps its progress and state in a
checkpoint under the shared work folder, and writes to a sink there, so a job that is
stopped (or loses executors) and started again with the same folders continues where
it left off.  ``run_*`` functions start a job and wait until the input present at
start is consumed (``availableNow``); the matching plain-named functions run a job on
a fresh folder and return the sink read back as a batch DataFrame.

Rows may arrive in any order.  No job drops rows behind a watermark: repeats are found at
the sink, in the rows already written there, so nothing has to be remembered in stream
state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from flowrank.functions.expr import hash_unit
from flowrank.operators import requests as rq
from flowrank.operators.routing import route
from flowrank.plans.registry import StoredModel, stored_model
from flowrank.plans.scoring import run_features, score_vectors
from flowrank.session import work_dir
from flowrank.sources.tables import DEFAULT_RUN, model_run, table_path

LATE_AFTER = "1 hour"  # a record exported this long after its first packet is late
AUDIT_RATE = 0.02
AUDIT_SEED = 42
DATE_COLUMN = "first_seen_date"


def table_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one table; the schema comes from the table's footers."""
    path = table_path(base, name)
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/")):
        # A table stored as one file: watch its folder for that file name only.
        folder, _, file_name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# --------------------------------------------------------------------------------------
# Flow ingest: dedupe, late flag, append to a date-partitioned flow table.
# --------------------------------------------------------------------------------------

def _append_new_flows(spark: SparkSession, table: str):
    """foreachBatch sink: append the batch's flows that the table does not hold yet.

    A re-delivered record carries the same first_seen as its original, so only the
    table partitions of the batch's first_seen dates are read (partition pruning) to
    find flows already written.  Replaying a batch after a failure therefore appends
    nothing twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(["flow_id"]).persist()
        dates = [r[0] for r in batch.select(DATE_COLUMN).distinct().collect()]
        if dates:
            new, existing = batch, _read_or_none(spark, table)
            if existing is not None:
                seen = existing.filter(F.col(DATE_COLUMN).isin(dates)).select("flow_id", DATE_COLUMN)
                new = batch.join(seen, on=["flow_id", DATE_COLUMN], how="left_anti")
            new.write.mode("append").partitionBy(DATE_COLUMN).parquet(table)
        batch.unpersist()
    return write


def run_netflow_ingest(spark: SparkSession, base: str, table: str, checkpoint: str,
                       max_files: int | None = None) -> None:
    """Ingest the netflows feed into ``table``; restartable from ``checkpoint``.

    Records may arrive in any order and however late: repeats are found in the table
    itself, so the stream keeps no state and has no watermark to fall behind.
    """
    flows = table_stream(spark, base, "netflows", max_files)
    late = F.col("exported_at") > F.col("first_seen") + F.expr(f"INTERVAL {LATE_AFTER}")
    prepared = (flows
                .withColumn("late", late)
                .withColumn(DATE_COLUMN, F.to_date("first_seen")))
    query = (prepared.writeStream
             .foreachBatch(_append_new_flows(spark, table))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    _await(query)


def stream_netflow_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Ingested flow table: one row per distinct flow_id with the ``late`` flag."""
    run = work_dir(spark, "netflow-ingest")
    table = f"{run}/flows"
    run_netflow_ingest(spark, base, table, f"{run}/checkpoint")
    columns = spark.read.parquet(table_path(base, "netflows")).columns
    return spark.read.parquet(table).select(*columns, "late")


# --------------------------------------------------------------------------------------
# Windowed counters over logged micro-batches.
# --------------------------------------------------------------------------------------

def _wall_time(c):
    """A window bound as UTC wall time without zone (the session zone is UTC)."""
    return F.to_timestamp_ntz(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"))


def _log_batches(frame: DataFrame, reduce_batch, log: str, checkpoint: str) -> None:
    """Reduce every micro-batch and keep the result in a folder of its own below ``log``.

    Counts are taken over the whole log, so a record counts however late it arrives, and a
    repeat is known however old its first delivery is. A replayed batch overwrites its own
    folder, so a restart continues the counts without loss or repeats.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        reduce_batch(batch).write.mode("overwrite").parquet(f"{log}/batch={batch_id}")
    query = (frame.writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    _await(query)


def run_arrival_counter(spark: SparkSession, base: str, out: str, max_files: int | None = None) -> None:
    """Log the netflows feed's deliveries: records per flow and UTC day, and the first of them."""
    flows = table_stream(spark, base, "netflows", max_files).select("flow_id", "exported_at")
    _log_batches(flows, lambda batch: batch.groupBy("flow_id", F.window("exported_at", "1 day")["start"].alias("day"))
                 .agg(F.count(F.lit(1)).alias("records")), f"{out}/arrivals", f"{out}/checkpoint")


def arrival_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per UTC day: records delivered, and flows whose first delivery falls in that day."""
    flows = (spark.read.parquet(f"{out}/arrivals").groupBy("flow_id", "day").agg(F.sum("records").alias("records"))
             .withColumn("first", F.min("day").over(Window.partitionBy("flow_id"))))
    return flows.groupBy("day").agg(
        F.sum("records").cast("long").alias("records"), F.count_if(F.col("day") == F.col("first")).alias("flows")
    ).select(_wall_time("day").alias("day_start"), "records", "flows")


def stream_arrival_counter(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: records delivered and flows first seen that day."""
    run = work_dir(spark, "arrival-counter")
    run_arrival_counter(spark, base, run)
    return arrival_counts(spark, run)


def _run_scores(spark: SparkSession, base: str, run_id: str, max_files: int | None) -> DataFrame:
    return (table_stream(spark, base, "flow_scores", max_files)
            .filter(F.col("run_id") == run_id)
            .select("flow_id", "scored_at", "probability"))


def run_alert_rate(spark: SparkSession, base: str, out: str, run_id: str = DEFAULT_RUN,
                   max_files: int | None = None) -> None:
    """Log the scores of run ``run_id`` as they arrive, exact repeats within a batch once."""
    _log_batches(_run_scores(spark, base, run_id, max_files), lambda batch: batch.dropDuplicates(["flow_id"]),
                 f"{out}/scores", f"{out}/checkpoint")


def hourly_alert_rate(spark: SparkSession, base: str, out: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """One row per hour of the logged scores: scored flows, alerts, alert rate, mean probability."""
    threshold = float(model_run(spark, base, run_id)["threshold"])
    scores = spark.read.parquet(f"{out}/scores").dropDuplicates(["flow_id"])
    return scores.groupBy(F.window("scored_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("probability") >= F.lit(threshold)).alias("alerts"),
        F.avg("probability").alias("mean_probability")).select(
        _wall_time("w.start").alias("window_start"), _wall_time("w.end").alias("window_end"),
        "n", "alerts", (F.col("alerts") / F.col("n")).alias("alert_rate"), "mean_probability")


def stream_alert_rate(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """One row per hour: scored flows, alerts, alert rate and mean probability."""
    run = work_dir(spark, "alert-rate")
    run_alert_rate(spark, base, run, run_id)
    return hourly_alert_rate(spark, base, run, run_id)


# --------------------------------------------------------------------------------------
# Streaming audit sample: a fixed per-flow coin, so restarts and repeats agree.
# --------------------------------------------------------------------------------------

def run_audit_sample(spark: SparkSession, base: str, out: str, run_id: str = DEFAULT_RUN,
                     seed: int = AUDIT_SEED, rate: float = AUDIT_RATE,
                     max_files: int | None = None) -> None:
    """Append NORMAL flows whose seeded coin falls under ``rate`` to ``out``.

    The coin depends on the seed and the flow alone, so the stream needs no state; a flow scored
    again is appended again and merged when the sample is read.
    """
    threshold = float(model_run(spark, base, run_id)["threshold"])
    picked = (_run_scores(spark, base, run_id, max_files)
              .filter(F.col("probability") < F.lit(threshold))
              .filter(hash_unit(seed, "flow_id") < F.lit(float(rate)))
              .select("flow_id"))
    query = (picked.writeStream.format("parquet").outputMode("append")
             .option("path", f"{out}/sample")
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True)
             .start())
    _await(query)


def stream_audit_sample(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Sampled NORMAL flow ids, each once."""
    run = work_dir(spark, "audit-sample")
    run_audit_sample(spark, base, run, run_id)
    return spark.read.parquet(f"{run}/sample").select(F.col("flow_id").cast("long")).dropDuplicates(["flow_id"])


# Reference SQL (DuckDB dialect) for the final state of the arrival counter: daily
# records and the days on which each flow_id first arrived.
ARRIVAL_COUNTER_SQL = """
WITH first AS (SELECT flow_id, min(exported_at) AS first_at FROM netflows GROUP BY flow_id),
r AS (SELECT date_trunc('day', exported_at) AS day_start, count(*) AS records FROM netflows GROUP BY 1),
f AS (SELECT date_trunc('day', first_at) AS day_start, count(*) AS flows FROM first GROUP BY 1)
SELECT CAST(day_start AS TIMESTAMP) AS day_start, records, coalesce(flows, 0) AS flows
FROM r LEFT JOIN f USING (day_start)
"""


# --------------------------------------------------------------------------------------
# Request scoring: parse, score and route each micro-batch to queue, lake and quarantine.
# --------------------------------------------------------------------------------------

QUEUE_SINK = "priority_queue"
LAKE_SINK = "data_lake"
QUARANTINE_SINK = "quarantine"


def _route_requests(model: StoredModel, features: list[str], out: str):
    """foreachBatch sink: parse and score the batch once, then write its three parts.

    Each part goes to ``{out}/{sink}/batch_id={id}`` with overwrite, so a micro-batch
    replayed after a stop or a lost executor replaces its own earlier output instead of
    adding to it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        vectors = rq.request_vectors(batch, features, ["received_at", "client", "body"]).persist()
        try:
            bad = vectors.filter(~F.col("valid")).select(
                "request_id", "received_at", "client", "body", "reject_reason")
            bad.write.mode("overwrite").parquet(f"{out}/{QUARANTINE_SINK}/batch_id={batch_id}")
            good = vectors.filter(F.col("valid"))
            routed = score_vectors(good, model, ["received_at"]).select(
                "request_id", "received_at", "probability", "verdict", "priority", "decile",
                route(p="probability")["destination"].alias("destination")).persist()
            try:
                for sink, verdict in ((QUEUE_SINK, "ALERT"), (LAKE_SINK, "NORMAL")):
                    (routed.filter(F.col("verdict") == verdict)
                     .write.mode("overwrite").parquet(f"{out}/{sink}/batch_id={batch_id}"))
            finally:
                routed.unpersist()
        finally:
            vectors.unpersist()
    return write


def run_score_ingest(spark: SparkSession, base: str, out: str, run_id: str = DEFAULT_RUN,
                     max_files: int | None = None) -> None:
    """Score the score_requests feed with a run's stored model into sinks under ``out``.

    The model is loaded once on the driver; progress is kept in ``{out}/checkpoint``.
    """
    model = stored_model(spark, base, run_id)
    requests = table_stream(spark, base, "score_requests", max_files).select(
        "request_id", "received_at", "client", "body")
    query = (requests.writeStream
             .foreachBatch(_route_requests(model, run_features(spark, base, run_id), out))
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True)
             .start())
    _await(query)


def scored_requests(spark: SparkSession, out: str) -> DataFrame:
    """Union of the queue and lake sinks under ``out``, as a batch DataFrame."""
    parts = [_read_or_none(spark, f"{out}/{sink}") for sink in (QUEUE_SINK, LAKE_SINK)]
    cols = ["request_id", "received_at", "probability", "verdict", "priority", "decile", "destination"]
    frames = [p.select(*cols) for p in parts if p is not None]
    if not frames:
        return spark.createDataFrame([], "request_id BIGINT, received_at TIMESTAMP_NTZ, probability DOUBLE, "
                                         "verdict STRING, priority DOUBLE, decile INT, destination STRING")
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def stream_score_ingest(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Scored and routed requests once the feed present at start is consumed."""
    out = work_dir(spark, "score-ingest")
    run_score_ingest(spark, base, out, run_id)
    return scored_requests(spark, out)
