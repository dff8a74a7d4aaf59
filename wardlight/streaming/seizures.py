"""Score EEG windows as they arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlight.operators.scoring import PredictFn, score_signals
from wardlight.sources.signals import complete_signals, rejected_signals
from wardlight.streaming.arrivals import start


def start_seizure_score_streams(
    windows: DataFrame,
    load_model: Callable[[], PredictFn],
    base_dir: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append seizure scores for complete windows to one table and rejected windows to another.

    Spark's file sink tracks committed files in a metadata log, so each window appears exactly once
    even if a batch is replayed.
    """
    scores = score_signals(complete_signals(windows), load_model).selectExpr(
        "window_id",
        "probabilities[0] AS seizure_probability",
        "prediction = 0 AS is_seizure",
    )
    tables = {
        "seizure_scores": scores,
        "rejected_windows": rejected_signals(windows, False),
    }
    return [
        start(
            df.writeStream.format("parquet").option("path", f"{base_dir}/{name}"),
            f"{base_dir}/progress/{name}",
            interval,
        )
        for name, df in tables.items()
    ]


def read_seizure_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the scores written so far by `start_seizure_score_streams`."""
    schema = "window_id bigint, seizure_probability double, is_seizure boolean"
    return spark.read.schema(schema).parquet(f"{base_dir}/seizure_scores")
