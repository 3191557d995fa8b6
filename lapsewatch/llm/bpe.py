"""Shuffle-free byte-level BPE encoding and decoding of documents.

``ranks_path`` points to a ranks file in ``.tiktoken`` format and defaults to ``RANKS_FILE``
in ``$TOKENIZER_DIR``. The file is only needed on the driver. There are no special tokens.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, sha2, size

from lapsewatch.llm.bpe_codec import BpeCodec, codec_of
from lapsewatch.llm.corpus import null_to_empty, read_table, read_vocabulary
from lapsewatch.llm.workers import to_list_array, prepare_workers

RANKS_FILE = "byte_bpe_50k.tiktoken"


def broadcast_codec(ranks_path: str | None = None) -> Callable[[], BpeCodec]:
    """Broadcast the ranks and return a function that tasks call to get the codec."""
    spark = SparkSession.active()
    prepare_workers(spark)
    broadcast_ranks = spark.sparkContext.broadcast(
        read_vocabulary(ranks_path, RANKS_FILE)
    )
    return lambda: codec_of(broadcast_ranks.value)


def encode(text: Column | str, ranks_path: str | None = None) -> Column:
    """Encode text as an array of token IDs. Null or empty text yields an empty array."""
    get_codec = broadcast_codec(ranks_path)

    @arrow_udf("array<int>")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        return to_list_array(list(get_codec().encode(texts.to_pylist())), np.int32)

    return bpe_encode(null_to_empty(text))


def decode(ids: Column | str, ranks_path: str | None = None) -> Column:
    """Decode token IDs to bytes. Returns null if the array is null or contains an unknown ID."""
    get_codec = broadcast_codec(ranks_path)

    @arrow_udf("binary")
    def bpe_decode(id_arrays: pa.Array) -> pa.Array:
        rows = (
            row.values.fill_null(-1).to_numpy() if row.is_valid else None
            for row in id_arrays
        )
        return pa.array(
            [row if row is None else get_codec().decode(row) for row in rows],
            pa.binary(),
        )

    return bpe_decode(ids)


def round_trip(text: Column | str, ranks_path: str | None = None) -> Column:
    """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded`` bytes."""
    get_codec = broadcast_codec(ranks_path)

    @arrow_udf("ids array<int>, decoded binary")
    def bpe_round_trip(texts: pa.Array) -> pa.Array:
        encoded = list(get_codec().encode(texts.to_pylist()))
        fields = to_list_array(encoded, np.int32), pa.array(
            map(get_codec().decode, encoded), pa.binary()
        )
        return pa.StructArray.from_arrays(fields, ["ids", "decoded"])

    return bpe_round_trip(null_to_empty(text))


def encode_documents(docs_df: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Return token ``ids`` and verification digests for every input row, including duplicates.

    ``ids_sha256`` hashes the space-separated decimal IDs. ``decoded_sha256`` hashes the decoded
    bytes, so it matches the digest of the full text at any length. Null text is treated as empty
    and has no IDs. Empty input yields an empty result, and extra columns are ignored.
    """
    prepare_workers(docs_df.sparkSession)
    encoded_df = docs_df.select("doc_id", round_trip("text", ranks_path).alias("coded"))
    ids_string = array_join(col("coded.ids").cast("array<string>"), " ")
    return encoded_df.select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
        "coded.ids",
    )


def bpe_digests(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    return encode_documents(read_table(spark, data_dir), ranks_path).drop("ids")
