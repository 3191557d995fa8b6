"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.session import is_local
from lapsewatch.sources.files import Location

# As fast as the default codec, which can't compress hex IDs, with output just over half the size.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_app_scratch_dir(spark: SparkSession) -> Location:
    """Return this application's subdirectory of the shared checkpoint directory.

    The checkpoint directory is optional only in local mode, which falls back to a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lapsewatch-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir) / f"lapsewatch-{sc.applicationId}"


def new_scratch_dir(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path under the application's scratch directory."""
    return get_app_scratch_dir(spark) / f"{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables that ``materialize`` writes within this block when the block exits.

    Yield a function for materializing results that must outlive the block.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield materialize_in_outer_scope


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table in the scratch directory and read it back.

    Unlike a cache, the table survives executor loss, supports column pruning on later reads, and
    gives the planner its actual size for choosing a join strategy. It is deleted when the
    application or the enclosing ``short_lived_tables`` block exits.
    """
    spark = rows.sparkSession
    staging_dir = new_scratch_dir(spark, "stage")
    cleanup = staging_dir.create_temporary_folder()
    if stack := _cleanup_stack.get():
        stack.callback(cleanup)
    path = (staging_dir / "rows").path
    rows.write.options(**_COMPRESSION_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
