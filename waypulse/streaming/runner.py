"""Helpers for starting streaming queries that process each micro-batch with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from waypulse.workspace import materialize, short_lived_intermediates

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def start_stream(
    df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    location: str,
    checkpoint_name: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch(batch, load_id)`` per micro-batch, checkpointing to ``checkpoint_name`` under ``location``.

    ``load_id`` is stable across replays of a batch and differs between checkpoints, so it can identify
    the batch's writes. ``every`` is a trigger interval such as ``"1 minute"``. Streaming aggregations
    use the update ``output_mode``, where each batch contains the rows that changed.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        with short_lived_intermediates(batch.sparkSession):
            if output_mode == "update":
                # Spark commits a batch's state only if all its rows are consumed, which a replay would skip.
                # Reading them back in the caller's session also re-enables adaptive query execution.
                batch = materialize(batch, df.sparkSession)
            process_batch(batch, f"{query_id}-{batch_id}")

    writer = df.writeStream.foreachBatch(run_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{location}/_checkpoints/{checkpoint_name}"
    ).start()


def ticks(spark: SparkSession) -> DataFrame:
    """Return a stream with one row per micro-batch, used to trigger jobs that discover their own input."""
    return spark.readStream.format("rate-micro-batch").load(rowsPerBatch=1)


def run_periodically(
    spark: SparkSession, action: Callable[[], object], location: str, every: str
) -> StreamingQuery:
    """Run ``action`` at an interval such as ``"5 seconds"``, with a checkpoint under ``location``."""
    return start_stream(
        ticks(spark), lambda batch, load_id: action(), location, "ticks", every
    )
