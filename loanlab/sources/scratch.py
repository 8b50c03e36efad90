"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from loanlab.sources.filesystem import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. Write or collect results before exiting.

    Folders created outside any scope are kept until the application ends.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_SCOPE.reset, _SCOPE.set(cleanup_stack))
        yield


def _local_scratch_root(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            f"executors cannot reach a local folder; set {SHARED_FOLDER_SETTING} to one that they share"
        )
    return f"file:{tempfile.gettempdir()}"


def _shared_scratch_root(spark: SparkSession) -> str:
    return (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
        or _local_scratch_root(spark)
    )


def _create_folder(
    spark: SparkSession, parent: str, scope: ExitStack | None = None
) -> str:
    path = f"{parent.rstrip('/')}/loanlab-{uuid.uuid4().hex}"
    folder = TemporaryFolder(spark, path)
    if scope is not None:
        scope.callback(folder.remove)
    return path


def local_scratch_folder(spark: SparkSession) -> str:
    """Create a folder on local disk that lasts until the application ends. Raises ``RuntimeError`` on a cluster."""
    return _create_folder(spark, _local_scratch_root(spark))


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in shared storage. It is deleted when the enclosing :func:`scratch_scope` exits."""
    return _create_folder(spark, _shared_scratch_root(spark), _SCOPE.get())


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage without relying on executor storage. Downstream steps benefit from column pruning, and
    Spark knows the table's size when deciding whether to broadcast it.
    """
    return materialize_result(df.sparkSession, lambda: df)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate scratch tables that it created."""
    path = f"{scratch_folder(spark)}/rows"
    with scratch_scope():
        df = build()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserves partitioning and row order.

    Spark manages the checkpoint files. A checkpoint directory is set only if the session has none.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            _create_folder(spark, _shared_scratch_root(spark))
        )
    return df.checkpoint()
