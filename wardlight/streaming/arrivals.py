"""Read a landing directory as a stream and start the queries that consume it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

FILES_PER_BATCH = 1_000


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a landing directory, oldest first."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark skips files that are a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(input_dir)


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query, resuming from the `checkpoint` location if it exists.

    With a trigger `interval` such as '5 minutes', the query runs until stopped. Without one, it
    processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
