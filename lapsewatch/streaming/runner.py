"""Shared streaming infrastructure: a file source, a restartable sink and running totals.

Joins with stored tables run inside ``foreachBatch``, where a micro-batch can be aggregated before
the join and adaptive query execution can handle skewed keys; a stream-static join ahead of a
stateful operator allows neither. Running totals are stored in the output table and tied to one
checkpoint: creating a checkpoint truncates them first, and each write is tagged with its
checkpoint and micro-batch ID, so a replayed batch is not counted twice.

No job uses a watermark, because orders can arrive months late and must still be counted.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.schemas import Table
from lapsewatch.session import is_local, get_shuffle_partitions
from lapsewatch.sources.files import Location
from lapsewatch.sources.scratch import materialize, short_lived_tables
from lapsewatch.sources.versions import REPLACE, UPSERT, Version, VersionedFolder
from lapsewatch.sources.warehouse import Warehouse

# Maximum micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 256 * 2**30
# A cluster may still be scaling up when a stream starts, so assume at least this many cores.
MIN_CLUSTER_CORES = 2_048
# Late rows are never dropped, so state must be able to grow beyond the heap. A state store
# configured on the session takes precedence.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class NotStreamable(ValueError):
    """Raised when a table cannot be streamed directly from its files, e.g. with pending upserts."""


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that incrementally updates warehouse tables from ``source``.

    ``prepare`` transforms the stream, ``apply`` writes one tagged micro-batch, and ``result``
    reads the current result, even while the stream is running. ``outputs`` are the tables owned
    exclusively by the job, and ``joins`` are its lookup tables. ``model`` identifies the model it
    applies, if any, and ``has_state`` indicates whether ``prepare`` uses Spark's state store.
    """

    name: str
    source: Table
    outputs: tuple[Table, ...]
    prepare: Callable[[DataFrame], DataFrame]
    apply: Callable[[Warehouse, DataFrame, str], None]
    result: Callable[[Warehouse], DataFrame]
    joins: tuple[Table, ...] = ()
    model: str | None = None
    has_state: bool = False

    def start(
        self,
        warehouse: Warehouse,
        landing_path: str,
        every: str | None = None,
        max_batch_bytes: int = MAX_BATCH_BYTES,
        origin: str = "",
    ) -> StreamingQuery:
        """Stream the Parquet files in ``landing_path``, resuming from the last checkpoint.

        ``every`` is the trigger interval, such as ``"5 minutes"``; without it, the query stops
        after processing the available data. If ``origin`` is given and differs from that of the
        last run, the query restarts from scratch.
        """
        checkpoint = self._checkpoint(warehouse, origin)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_tables():
                self.apply(
                    warehouse, batch_df, f"{self.name}-{checkpoint.tag}-{batch_id}"
                )

        # By default the file source ignores files more than a week older than the newest one.
        reader = warehouse.spark.readStream.schema(self.source.schema)
        configured_reader = reader.options(
            maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
        )
        writer = (
            self.prepare(configured_reader.parquet(landing_path))
            .writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint.location.path)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        with (
            _use_state_store_conf(warehouse.spark) if self.has_state else nullcontext()
        ):
            return writer.start()

    def catch_up(
        self, spark: SparkSession, data_dir: str, out_dir: str | None
    ) -> DataFrame:
        """Process all new files of the stored source table and return the result.

        The job restarts from scratch if the source was rewritten, or its model or a lookup table
        changed, so the result matches that of a batch job. Raises ``NotStreamable`` if the
        source has pending upserts.
        """
        warehouse = Warehouse.over(spark, data_dir, out_dir)
        versions = warehouse.versions(self.source)
        if any(version.kind == UPSERT for version in versions):
            raise NotStreamable(
                f"{self.source.name} has pending upserts; compact it first"
            )
        input_fingerprints = (
            _get_source_fingerprint(versions[0].location),
            warehouse.fingerprint(*self.joins),
            self.model,
        )
        origin = hashlib.sha256(repr(input_fingerprints).encode()).hexdigest()[:12]
        self.start(
            warehouse, _build_path_glob(versions), origin=origin
        ).awaitTermination()
        return self.result(warehouse)

    def _checkpoint(self, warehouse: Warehouse, origin: str) -> Version:
        """Get or create the checkpoint. A new one is committed only after truncating the outputs."""
        checkpoints = VersionedFolder(warehouse.location / f"{self.name}_checkpoint")
        for checkpoint in checkpoints.current():
            if checkpoint.tag.startswith(origin):
                return checkpoint
        with checkpoints.writing(
            REPLACE, origin + uuid.uuid4().hex[:12]
        ) as new_checkpoint:
            for table in self.outputs:
                warehouse.truncate(table)
        return new_checkpoint


def select_columns(*columns: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``prepare`` step that prunes columns at the scan, which ``foreachBatch`` cannot."""
    return lambda stream: stream.select(*columns)


def merge_increments(
    warehouse: Warehouse,
    table: Table,
    increments: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the updated rows for the keys in ``increments``, which must have one row per key.

    ``aggregate_fn`` combines rows with the same key. The table's other rows are only scanned.
    """
    if warehouse.is_blank(table):
        return increments
    increments = materialize(increments)
    existing = warehouse.read(table, keys=increments)
    return aggregate_fn(existing.select(increments.columns).unionByName(increments))


def _get_source_fingerprint(location: Location) -> tuple:
    """Return a fingerprint that is stable across appends but changes when the table is rewritten."""
    files = location.spark.read.format("binaryFile").load(location.path)
    oldest_file = F.min(struct(unix_micros("modificationTime"), "path", "length"))
    return location.uri(), *(files.agg(oldest_file).first()[0] or ())


def _build_path_glob(versions: list[Version]) -> str:
    """Build a glob matching exactly these versions, since the file source takes a single path."""
    paths = [
        re.sub(r"([\\{}\[\]*?,])", r"\\\1", version.location.uri())
        for version in versions
    ]
    parent = os.path.commonprefix(paths).rpartition("/")[0]
    return parent + "/{" + ",".join(path[len(parent) + 1 :] for path in paths) + "}"


@contextmanager
def _use_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure the state store and cap shuffle partitions at one per core.

    Every state partition commits in every micro-batch, so a partition count tuned for batch jobs
    would slow a stream down. A query started in this block keeps these settings; the session's
    configuration is restored on exit.
    """
    cores = spark.sparkContext.defaultParallelism
    if not is_local(spark):
        cores = max(cores, MIN_CLUSTER_CORES)
    overrides = {
        name: spark.conf.get(name, value) for name, value in STATE_STORE_CONF.items()
    }
    overrides["spark.sql.shuffle.partitions"] = str(
        min(get_shuffle_partitions(spark), cores)
    )
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)
