"""Incremental weather ingest with Structured Streaming.

Landed responses arrive as Parquet files in a landing folder. A file-source
stream picks up each new file once; its checkpoint records which files each
micro-batch covered before the batch runs. Each micro-batch is validated and
flattened like the daily job and written with ``foreachBatch`` into
``batch_id=<n>`` folders of the history and quarantine tables, replacing any
earlier attempt of that batch. A batch replayed after a crash or restart
therefore overwrites its own output instead of adding to it, which makes the
history exactly-once. Late rows are accepted whatever their observation time;
there is no watermark because nothing is aggregated over event time.

A second stream keeps the current conditions: the latest observation of each
city stays in the stream's state, which therefore grows with the cities and not
with the responses, and every micro-batch replaces the table with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tidemill.plans.weather import HISTORY_SCHEMA, flatten_observations, keep_rows, latest_conditions, validate_payloads
from tidemill.sources.versions import VersionedTables, replace_table

LANDING_SCHEMA = StructType(
    [
        StructField("payload_id", LongType()),
        StructField("landed_at", TimestampType()),
        StructField("source_file", StringType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

QUARANTINE_COLUMNS = ["payload_id", "landed_at", "source_file", "http_status", "body", "fault"]


def _batch_writer(history_path: str, quarantine_path: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        validated = validate_payloads(batch).persist()
        try:
            flatten_observations(validated).write.mode("overwrite").parquet(
                f"{history_path}/batch_id={batch_id}"
            )
            keep_rows(validated, valid=False).select(*QUARANTINE_COLUMNS).write.mode(
                "overwrite"
            ).parquet(f"{quarantine_path}/batch_id={batch_id}")
        finally:
            validated.unpersist()

    return write_batch


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    history_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingest stream.

    With ``available_now`` it processes every file present at start, in
    micro-batches of at most ``max_files_per_trigger`` files, and stops;
    otherwise it keeps running on ``processing_time`` triggers.
    """
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(_batch_writer(history_path, quarantine_path)).option(
        "checkpointLocation", checkpoint_path
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_available(
    spark: SparkSession,
    landing_dir: str,
    history_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every landed file not yet ingested, then return."""
    query = start_ingest(
        spark, landing_dir, history_path, quarantine_path, checkpoint_path, max_files_per_trigger
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"weather ingest failed: {query.exception()}")


def update_conditions(
    spark: SparkSession, landing_dir: str, table_path: str, checkpoint_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in every landed file not yet seen, and return the current conditions of all cities.

    The order in which responses land plays no part, nor do stops in between. A
    batch that is repeated after a stop replaces the table with the same rows.
    """
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    conditions = latest_conditions(reader.parquet(landing_dir))
    query = (
        conditions.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, _: replace_table(batch, table_path) and None)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    table = VersionedTables(spark, table_path)
    return table.read("table") if table.version else spark.createDataFrame([], conditions.schema)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The ingested history: one row per valid landed response."""
    with_batch = StructType(HISTORY_SCHEMA.fields + [StructField("batch_id", LongType())])
    return spark.read.schema(with_batch).parquet(history_path).select(
        *[f.name for f in HISTORY_SCHEMA.fields]
    )


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Rejected landed responses with their first fault."""
    return spark.read.parquet(quarantine_path).select(*QUARANTINE_COLUMNS)
