"""Scratch tables, which cut a job's lineage. They live in the shared folder that ``spark.checkpoint.dir`` names.

Each application makes a subfolder of its own there. Only that subfolder is ever cleaned up.
"""

import contextlib
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shortlens.storage import locate

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_app_folders: dict[tuple[str, str], str] = {}
_app_folders_lock = threading.Lock()
_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. If unset, local sessions use the temp directory and others raise an error."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not configured_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return configured_dir or f"file:{tempfile.gettempdir()}"


def _get_app_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_folder(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _app_folders_lock:
        if cache_key not in _app_folders:
            file_system, path = locate(
                spark, f"{checkpoint_dir}/shortlens-{uuid.uuid4().hex}"
            )
            file_system.mkdirs(path)
            file_system.deleteOnExit(path)
            _app_folders[cache_key] = file_system.makeQualified(path).toString()
        return _app_folders[cache_key]


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path that is deleted when the active :func:`scratch_scope` or the application exits."""
    return f"{_active_scope.get() or _get_app_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created in the ``with`` block on exit. Data needed afterwards must be stored elsewhere."""
    scope_dir = scratch_folder(spark, "scope")
    token = _active_scope.set(scope_dir)
    try:
        yield
    finally:
        _active_scope.reset(token)
        file_system, path = locate(spark, scope_dir)
        file_system.delete(path, True)


def materialize(
    df: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame to scratch Parquet files and read it back, using its own session unless ``spark`` is given.

    The result survives executor loss, supports column pruning, and has size statistics for join planning.
    """
    spark = spark or df.sparkSession
    path = scratch_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
