"""Intermediate results, written to the cluster's shared storage to survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wardlight.support.files import qualify_path, resolve_hadoop_path
from wardlight.support.sizing import is_small

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folder_lock = threading.Lock()
_created_tables: list[str] = []
_table_paths: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _folder_lock:
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir
            and not current_dir.startswith(qualify_path(spark, configured_dir))
        ):
            sc.setCheckpointDir(configured_dir or _create_temp_folder(sc.master))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_path: str | None) -> str:
    """Return the job's output folder, or a new scratch path if none was specified."""
    return (
        new_scratch_path(spark, "output") if output_path is None else str(output_path)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and read it back to truncate lineage and get size stats."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path, "errorifexists")
    _created_tables.append(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _table_paths[materialized_df] = path
    return materialized_df


def drop_scratch_tables(*dfs: DataFrame) -> None:
    """Delete scratch tables that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _table_paths.pop(df, None):
            file_system, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
            file_system.delete(hadoop_path, True)


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize `df` for reuse, unless it is small enough that recomputing it is cheaper."""
    return df if is_small(df) else materialize(df)


@contextmanager
def tidy_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables that `materialize` created while the block ran.

    A job's result may depend on them, so it must be written or collected inside the block.
    """
    n_existing = len(_created_tables)
    try:
        yield
    finally:
        while len(_created_tables) > n_existing:
            file_system, hadoop_path = resolve_hadoop_path(spark, _created_tables.pop())
            file_system.delete(hadoop_path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for repeated scans and unpersist it on exit; lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _create_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="wardlight-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
