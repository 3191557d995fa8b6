"""Sequential surrogate keys for rows stored in Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lapsewatch.sources.scratch import materialize


def with_surrogate_key(parquet_df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based sequential key to an unfiltered Parquet scan, by file path and row index.

    The key is the row's index in its file, offset by the row count of the preceding files. This
    avoids sorting or shuffling the rows, gives duplicate rows distinct keys, and is deterministic
    across task retries and input splits.
    """
    indexed_df = parquet_df.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.row_index").alias("_row"),
    )
    # The unpartitioned window processes only one row per file.
    offset = F.sum("count").over(Window.orderBy("_file")) - col("count")
    file_offsets = (
        indexed_df.groupBy("_file").count().select("_file", offset.alias("_before"))
    )
    surrogate_key = (col("_before") + col("_row") + 1).alias(output_col)
    return indexed_df.join(materialize(file_offsets), "_file").select(
        surrogate_key, *parquet_df.columns
    )
