"""Streaming sources for the inbox folders and helpers for starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from billsieve import schemas
from billsieve.storage import glob_paths


def read_invoice_stream(
    spark: SparkSession, folder: str, **options: object
) -> DataFrame:
    """Stream invoice deliveries from Parquet files in `folder`. `options` are passed to Spark's file source."""
    return spark.readStream.schema(schemas.EDI_FILES).options(**options).parquet(folder)


def read_receipt_stream(
    spark: SparkSession, folder: str, **options: object
) -> DataFrame:
    """Stream receipt export rows from Parquet files in `folder`. All rows of an export must arrive together."""
    return (
        spark.readStream.schema(schemas.RECEIPT_EXPORTS)
        .options(**options)
        .parquet(folder)
    )


def was_interrupted(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether the checkpoint has a micro-batch that was started but never committed."""
    last_started_batch, last_committed_batch = (
        max(
            (
                int(path.rpartition("/")[2])
                for path in glob_paths(spark, f"{checkpoint}/{log}/[0-9]*")
            ),
            default=-1,
        )
        for log in ("offsets", "commits")
    )
    return last_started_batch > last_committed_batch


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch of new or updated rows to `process_batch`.

    With a `trigger_interval`, such as "1 minute", the query keeps running. Otherwise it processes the available data
    and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
