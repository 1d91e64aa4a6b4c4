"""Materialize intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from matricula.filesystem import FileSystem

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="matricula-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder in shared storage, deleted on scope cleanup or application exit."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/matricula-{purpose}-{uuid4().hex}"
    delete_folder = FileSystem(spark, folder).make_temporary_folder(folder)
    if (stack := _cleanup_stack.get()) is not None:
        stack.callback(delete_folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[Callable[[], None]]:
    """Yield a callback that deletes the scratch folders this thread creates inside the block.

    Call it only after the block's result has been persisted outside the scope.
    """
    stack = ExitStack()
    token = _cleanup_stack.set(stack)
    try:
        yield stack.close
    finally:
        _cleanup_stack.reset(token)


def materialize(
    rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back.

    This truncates the lineage like a checkpoint. It also enables column pruning downstream and
    gives Spark the actual data size when it decides whether to use a broadcast join.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, purpose)}/rows"
    rows.write.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(rows.schema).parquet(path)
