"""Read and write a corpus as binary files of bit-packed token ids.

The output directory holds the files and a Parquet table ``manifest``, which lists them in order
with each file's document id range and starting token offset. Each task attempt uses unique file
names and only files in the manifest are read, so orphaned files from a lost executor are ignored.
Executors access the directory through Arrow's file systems: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32
from pyspark.sql.pandas.types import from_arrow_schema

from lapsewatch.llm.corpus import null_to_empty, read_table, read_vocabulary
from lapsewatch.llm.packed_ids import PackedReader, PackedWriter, bits_for
from lapsewatch.llm.tokenizing import encoder_of
from lapsewatch.llm.workers import prepare_workers
from lapsewatch.sources.files import Location
from lapsewatch.sources.scratch import new_scratch_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
# A task rolls over to a new file once the current one holds this many tokens.
TOKENS_PER_FILE = 1 << 28

_TOKENS_PER_BATCH = 1 << 21
_MANIFEST_SCHEMA = pa.schema(
    [("file", pa.string())]
    + [
        (name, pa.int64())
        for name in ("first_doc_id", "last_doc_id", "n_docs", "n_tokens")
    ]
)


def write_token_files(
    docs: DataFrame,
    out_dir: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    file_ids: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize the texts, append ``end_id`` to each and write them in ascending ``doc_id`` order.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file and defaults to ``TOKENIZER_FILE`` in
    ``$TOKENIZER_DIR``. Raises ``FileExistsError`` if ``out_dir`` already has a manifest.

    A null or empty text is written as just ``end_id``, and a text is never split across files. Null
    ids sort first. Rows with duplicate ids are all written, ordered by text. Empty input produces
    an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    location = Location(spark, out_dir)
    if (location / "manifest").exists():
        raise FileExistsError(f"{out_dir} holds token files already")
    prepare_workers(spark)
    tokenizer_json = spark.sparkContext.broadcast(
        read_vocabulary(tokenizer_path, TOKENIZER_FILE)
    )
    bit_width = bits_for(
        max(encoder_of(tokenizer_json.value).vocabulary_size, end_id + 1)
    )
    uri = location.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_file_system(uri)
        fs.create_dir(path)
        for file_idx, first_batch in enumerate(batches):
            name = f"ids-{TaskContext.get().partitionId():08d}-{file_idx:06d}-{uuid.uuid4().hex}.bin"
            with fs.open_output_stream(f"{path}/{name}") as file:
                writer = PackedWriter(file, bit_width)
                for batch in chain([first_batch], batches):
                    ids, ends = encoder_of(tokenizer_json.value).encode(batch["text"])
                    ends_with_eos = ends + np.arange(1, len(ends) + 1)
                    writer.add(
                        batch["doc_id"], np.insert(ids, ends, end_id), ends_with_eos
                    )
                    if writer.n_ids >= file_ids:
                        break
                writer.finish()
            doc_ids = writer.doc_ids
            entry = (
                name,
                doc_ids[0].as_py(),
                doc_ids[-1].as_py(),
                len(doc_ids),
                writer.n_ids,
            )
            yield pa.record_batch([[value] for value in entry], _MANIFEST_SCHEMA)

    texts = docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    entries = sorted_texts.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    )
    # The unpartitioned window holds only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    entries.withColumn("start", start).write.parquet((location / "manifest").path)


def read_manifest(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read the manifest: one row per file, for lookups by document id or token offset."""
    return spark.read.parquet((Location(spark, token_dir) / "manifest").path)


def read_token_files(
    spark: SparkSession, token_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

    ``ids`` is an array, or binary little-endian uint32 values if ``as_bytes`` is set.
    """
    prepare_workers(spark)
    uri = Location(spark, token_dir).uri()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_file_system(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                yield from _read_document_batches(
                    PackedReader(file), entry["start"], as_bytes
                )

    manifest = read_manifest(spark, token_dir).select("file", "start")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(read_files, schema)


def packed_token_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back to get offsets and checksums.

    If ``out_dir`` is omitted, files stay in the shared scratch directory until the application ends.
    """
    if out_dir is None:
        scratch_dir = new_scratch_dir(spark, "tokens")
        scratch_dir.create_temporary_folder()
        out_dir = scratch_dir.path
    write_token_files(read_table(spark, data_dir), out_dir, tokenizer_path)
    tokenized_docs = read_token_files(spark, out_dir, as_bytes=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _read_document_batches(
    reader: PackedReader, start: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a file's documents in batches of about ``_TOKENS_PER_BATCH`` tokens."""
    batch_starts = np.searchsorted(
        reader.bounds, np.arange(0, reader.bounds[-1], _TOKENS_PER_BATCH)
    )
    for first, stop in pairwise(np.unique([*batch_starts, len(reader.doc_ids)])):
        bounds = reader.bounds[first : stop + 1]
        ids = reader.ids(bounds[0], bounds[-1])
        offsets = (bounds - bounds[0]).astype(np.int32)
        if as_bytes:
            buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids)]
            column = pa.Array.from_buffers(pa.binary(), stop - first, buffers)
        else:
            column = pa.ListArray.from_arrays(offsets, ids.view(np.int32))
        columns = [
            reader.doc_ids[first:stop],
            start + bounds[:-1],
            np.diff(bounds),
            column,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")
