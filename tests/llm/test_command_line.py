"""Tests for running the corpus jobs from the command line."""

import pytest

from lapsewatch.llm.__main__ import TABLE_JOBS, main
from lapsewatch.llm.token_files import read_token_files
from tests.llm.samples import read_parquet_rows


@pytest.mark.parametrize(
    "job", ["document_sketches", "redacted_documents", "token_files"]
)
def test_job_writes_a_row_for_every_document(spark, small_dir, tmp_path, job):
    output_path = str(tmp_path / "result")
    main([job, small_dir, output_path])
    output_df = (
        spark.read.parquet(output_path)
        if job in TABLE_JOBS
        else read_token_files(spark, output_path)
    )
    assert output_df.select("doc_id").distinct().count() == len(
        read_parquet_rows(small_dir)
    )


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__doc__.splitlines()[0] in help_text for job in TABLE_JOBS.values())
