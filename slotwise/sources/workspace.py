"""The shared working directory for checkpoints, staged tables and default job outputs.

This data survives executor loss because it is stored in the directory that the cluster
configures as ``spark.checkpoint.dir``.
"""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slotwise.sources.files import ScratchDirectory, join_path

logger = logging.getLogger(__name__)

_staged_in_scope: ContextVar[list[ScratchDirectory]] = ContextVar("staged_in_scope")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="slotwise-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    if output_dir is None:
        output_dir = join_path(get_shared_dir(spark), f"{job_name}-{uuid.uuid4().hex}")
    logger.info("%s writes to %s", job_name, output_dir)
    return str(output_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage, for results that are read several times."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(
    df: DataFrame, *partition_by: str, read_as: StructType | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back with its own schema or ``read_as``.

    Unlike ``checkpoint``, this allows column and partition pruning and gives joins accurate size
    statistics. Each table gets its own scratch directory, which is deleted when the application
    or the enclosing ``staging_scope`` exits.
    """
    spark = df.sparkSession
    scratch_dir = ScratchDirectory(spark, get_shared_dir(spark))
    _staged_in_scope.get([]).append(scratch_dir)
    path = join_path(scratch_dir.path, "rows")
    df.write.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(read_as or df.schema).parquet(path)


@contextmanager
def _track_staged_dirs(folders: list[ScratchDirectory]) -> Iterator[None]:
    token = _staged_in_scope.set(folders)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the tables staged within the block on exit. Required for long-running jobs."""
    staged_dirs = []
    try:
        with _track_staged_dirs(staged_dirs):
            yield
    finally:
        for scratch_dir in staged_dirs:
            scratch_dir.remove()


def run_staged_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> Iterator[DataFrame]:
    """Chain ``steps``, yielding each staged result after deleting the previous step's data."""
    previous_dirs = []
    for step in steps:
        with _track_staged_dirs(staged_dirs := []):
            df = stage(step(df))
        for scratch_dir in previous_dirs:
            scratch_dir.remove()
        previous_dirs = staged_dirs
        yield df
