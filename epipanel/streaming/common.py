"""Reading landed tables as streams and running a stream to the end."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epipanel.sources.landing import table_path


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A landed table as a stream of its files.

    With ``name`` the stream reads ``<name>.parquet`` in ``folder`` (the
    landing layout of one dataset per table); without it, every Parquet file
    in ``folder``.  Files are taken oldest first.
    """
    sample = table_path(folder, name) if name else folder
    schema = spark.read.parquet(sample).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A glob, not a plain path: the table may be one file or a folder of part files.
    return reader.parquet(f"{folder}/{name}.parque[t]" if name else folder)


def run_until_caught_up(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Process everything available now, in micro-batches, then stop.

    A later call with the same checkpoint resumes after the last committed
    batch.
    """
    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
