"""Intermediate tables stored in the shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gazelake-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/gazelake/{prefix}-{uuid.uuid4().hex}"
    )


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a local, HDFS or object store ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def materialize(table: DataFrame) -> DataFrame:
    """Write ``table`` to Parquet and return a DataFrame that reads it back.

    This truncates the lineage, enables downstream column pruning and gives the planner accurate size statistics.
    The files are deleted when the enclosing :func:`scratch_scope` exits, or on application exit if there is none.
    """
    return _write_and_reload(table, _scope.get())


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a new scratch directory path that is cleaned up at the same time as :func:`materialize` output."""
    return _new_scoped_folder(spark, _scope.get())


def _write_and_reload(table: DataFrame, scope: ExitStack | None) -> DataFrame:
    folder = _new_scoped_folder(table.sparkSession, scope)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def _new_scoped_folder(spark: SparkSession, scope: ExitStack | None) -> str:
    folder = new_temp_path(spark, "scratch")
    fs, jvm_path = hadoop_path(spark, folder)
    if scope is None:
        fs.deleteOnExit(jvm_path)
    else:
        scope.callback(fs.delete, jvm_path, True)
    return folder


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete tables materialised inside the context on exit. Streaming jobs need this after every micro-batch.

    Yields a function that materialises a table in the parent scope, so that it outlives this context.
    """
    materialize_in_parent_scope = partial(_write_and_reload, scope=_scope.get())
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield materialize_in_parent_scope


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark config ``settings``, skipping any that the user has already set."""
    with ExitStack() as stack:
        for key, value in settings.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that the cluster does not sit idle waiting for straggler tasks."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
