"""Checkpointing and staging of intermediate results so that they survive executor loss.

Data is written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgermark.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ledgermark-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/ledgermark-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregate so that reusing it does not rescan its source.

    Do not use in loops: a checkpoint inherits Spark's size estimate, which every join multiplies until
    arithmetic on the estimate alone stalls the planner. Use ``IterationCheckpoint`` instead.
    """
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize row-level data as Parquet, which is smaller than a ``checkpoint`` and allows column pruning."""
    spark = rows.sparkSession
    path = path or new_scratch_folder(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a staged copy of ``rows`` and delete it on exit."""
    shared_dir = Folder(rows.sparkSession, get_shared_folder(rows.sparkSession))
    dir_name = shared_dir.reserve("ledgermark")
    try:
        yield stage(rows, shared_dir / dir_name)
    finally:
        shared_dir.discard(dir_name)


@contextmanager
def workspace() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that stages DataFrames, and delete all staged copies on exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(staged(rows))


class IterationCheckpoint:
    """Checkpoint for the state of an iterative algorithm. Only the latest iteration is retained."""

    def __init__(self, spark: SparkSession):
        self._shared = Folder(spark, get_shared_folder(spark))
        self._name: str | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Stage the new state and delete the previous one, which must not be read afterwards."""
        previous_name, self._name = self._name, self._shared.reserve("ledgermark")
        staged_df = stage(rows, self._shared / self._name)
        if previous_name:
            self._shared.discard(previous_name)
        return staged_df
