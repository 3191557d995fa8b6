"""Setup and shared utilities for operators running in the executors' Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Sequence
from itertools import filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

import lapsewatch
from lapsewatch.sources.scratch import new_scratch_dir

# Spark's default batch of 10,000 rows uses far too much memory when the rows are documents.
MAX_BATCH_BYTES = 8 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "lapsewatch-workers.zip"
_upload_lock = threading.Lock()


def prepare_workers(spark: SparkSession | None = None) -> None:
    """Ship this package to the executors and set an Arrow batch size limit if none is configured.

    Defaults to the active session, for callers that only build a column and have no session.
    """
    spark = spark or SparkSession.active()
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(MAX_BATCH_BYTES))
    package_dir = Path(lapsewatch.__file__).parent
    with _upload_lock:
        is_shipped = any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        )
        if package_dir.is_dir() and not is_shipped:
            scratch_dir = new_scratch_dir(spark, "code")
            scratch_dir.create_temporary_folder()
            (scratch_dir / _ARCHIVE_NAME).create(_zip_package(package_dir))
            spark.sparkContext.addPyFile((scratch_dir / _ARCHIVE_NAME).uri())


def to_list_array(rows: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list column with one list per input array."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    values = np.concatenate([np.empty(0, dtype), *rows], dtype=dtype, casting="unsafe")
    return pa.ListArray.from_arrays(offsets, values)


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a float64 matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def chunk_text(text: str, size: int) -> list[str]:
    """Split text into one or more chunks of ``size`` characters; the last may be shorter."""
    return [text[start : start + size] for start in range(0, len(text) or 1, size)]


def batch_texts(texts: Iterable[str], target_chars: int) -> Iterator[list[str]]:
    """Yield batches of consecutive texts, flushing each once it has ``target_chars`` characters."""
    batch, n_chars = [], 0
    for text in texts:
        batch.append(text)
        n_chars += len(text)
        if n_chars >= target_chars:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch


class BoundedCache(dict):
    """Caches a function's results for short texts. Cleared when full to bound memory usage."""

    def __init__(
        self,
        compute: Callable[[str], bytes],
        capacity: int = 700_000,
        max_key_length: int = 32,
    ):
        self.compute = compute
        self.capacity = capacity
        self.longest = max_key_length

    def __missing__(self, text: str) -> bytes:
        if len(text) > self.longest:
            return self.compute(text)
        self.learn([text], lambda _: [self.compute(text)])
        return self[text]

    def learn(
        self, texts: Iterable[str], compute_batch: Callable[[list[str]], list[bytes]]
    ) -> None:
        """Compute and cache missing short texts in one batch. ``texts`` must be distinct."""
        if len(self) >= self.capacity:
            self.clear()
        misses = [
            text
            for text in filterfalse(self.__contains__, texts)
            if len(text) <= self.longest
        ]
        self.update(zip(misses, compute_batch(misses)))


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
