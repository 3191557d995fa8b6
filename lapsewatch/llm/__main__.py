"""CLI entry point for the corpus jobs: ``python -m lapsewatch.llm JOB DATA_DIR OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.llm import (
    bpe,
    fingerprints,
    language,
    mixing,
    neighbours,
    quality,
    secret_scan,
    simhash,
    token_counts,
    token_files,
)
from lapsewatch.llm.corpus import read_table
from lapsewatch.session import build_session


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with near-duplicates removed."""
    return simhash.drop_near_duplicates(read_table(spark, data_dir))


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with credentials redacted."""
    return secret_scan.redact_secrets(read_table(spark, data_dir))


TABLE_JOBS = {
    job.__name__: job
    for job in (
        language.document_languages,
        quality.quality_scores,
        simhash.simhash_groups,
        deduplicated_documents,
        fingerprints.document_sketches,
        secret_scan.secret_spans,
        redacted_documents,
        mixing.source_mix,
        token_counts.sentence_token_counts,
        bpe.bpe_digests,
        neighbours.nearest_neighbours,
    )
}
TOKEN_FILES = "token_files"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on a folder of tables and write its result to a new folder."""
    summaries = {name: job.__doc__.splitlines()[0] for name, job in TABLE_JOBS.items()}
    summaries[TOKEN_FILES] = "All documents as binary files of bit-packed token ids."
    parser = argparse.ArgumentParser(
        prog="python -m lapsewatch.llm",
        description=main.__doc__,
        epilog="\n".join(f"{name:24}{summary}" for name, summary in summaries.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=summaries, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and embeddings"
    )
    parser.add_argument("output", help="the folder to create")
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't set it"
    )
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.job == TOKEN_FILES:
        token_files.write_token_files(read_table(spark, args.data_dir), args.output)
    else:
        TABLE_JOBS[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
