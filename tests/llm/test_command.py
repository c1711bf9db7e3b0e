import pytest
from pyspark.errors import AnalysisException

from inktrail.llm import queries
from inktrail.llm.__main__ import JOBS, build_parser, main
from tests.helpers import assert_same_rows, collect_dicts


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(job.__name__ in help_text for job in JOBS)


def test_job_writes_output_and_fails_if_it_already_exists(spark, exports, tmp_path):
    corpus_dir = exports["sf0.001"]
    output_dir = str(tmp_path / "counts")
    main(["document_token_counts", corpus_dir, output_dir])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["document_token_counts", corpus_dir, output_dir])
    expected = collect_dicts(queries.document_token_counts(spark, corpus_dir))
    assert_same_rows(spark.read.parquet(output_dir), expected)
