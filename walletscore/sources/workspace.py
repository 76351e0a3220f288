"""Intermediate tables stored in the shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import atexit
import logging
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import PurePosixPath
from urllib.parse import urlparse
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from walletscore.sources import filesystem

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# For tables that consist mostly of wallet addresses, whose hex digits Snappy cannot compress.
COMPACT_CODEC = "zstd"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scratch_dir: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="walletscore-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the SparkContext checkpoint directory so MLlib can truncate lineage during iterative fits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    current_dir = spark.sparkContext.getCheckpointDir()
    if current_dir is None or not PurePosixPath(
        urlparse(current_dir).path
    ).is_relative_to(urlparse(checkpoint_dir).path):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the active scratch directory, or the checkpoint directory if there is none."""
    return f"{_scratch_dir.get() or get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid4().hex}"


def resolve_output_dir(spark: SparkSession, path: str | None, purpose: str) -> str:
    """Log and return a query's output directory: ``path`` if provided, otherwise a new temp path."""
    output_dir = path or new_temp_path(spark, purpose)
    log.info("Writing %s to %s", purpose, output_dir)
    return output_dir


@contextmanager
def scratch_directory(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temp directory for all tables materialized within the block, and delete it on exit."""
    path = new_temp_path(spark, purpose)
    token = _scratch_dir.set(path)
    try:
        yield path
    finally:
        _scratch_dir.reset(token)
        filesystem.remove_owned_folder(spark, path)


def write_table(df: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back. Fails if the path exists."""
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str, codec: str | None = None) -> DataFrame:
    """Compute ``df`` once into a temporary Parquet table on shared storage and return that table.

    This truncates the lineage, allows column pruning downstream, and lets Spark plan joins using
    the table's actual size.
    """
    path = new_temp_path(df.sparkSession, purpose)
    materialized_df = write_table(df, path, codec)
    _materialized_paths[materialized_df] = path
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files of DataFrames returned by ``materialize`` in this run, ignoring any others."""
    for df in dfs:
        if df in _materialized_paths:
            filesystem.remove_owned_folder(df.sparkSession, _materialized_paths.pop(df))
