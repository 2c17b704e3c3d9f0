"""Intermediate tables in the cluster's shared scratch directory, which survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from eventimpact.errors import MissingSharedDirectoryError
from eventimpact.files import Location, ManagedDirectory

_pending_cleanup: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "to_remove", default=None
)


def get_scratch_root(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise MissingSharedDirectoryError(
                "set spark.checkpoint.dir to a folder all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="eventimpact-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return the path of a new directory under the scratch root."""
    directory = ManagedDirectory(get_scratch_root(spark), label)
    if (created_dirs := _pending_cleanup.get()) is not None:
        created_dirs.append(directory)
    return directory.path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, computing it once and truncating its lineage.

    Unlike a checkpoint, a Parquet table is compressed, supports column pruning, and gives the
    planner accurate size statistics.
    """
    path = new_scratch_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Track scratch directories created within the context and remove them on exit."""
    created_dirs: list[ManagedDirectory] = []
    token = _pending_cleanup.set(created_dirs)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for directory in created_dirs:
            directory.remove()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle.

    Returns results in input order. Waits for all actions to finish before raising any exception.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
