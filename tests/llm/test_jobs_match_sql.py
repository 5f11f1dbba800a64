import pytest

from airtally.llm import jobs
from airtally.llm.statements import sql
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "job",
    [
        jobs.url_verdicts,
        jobs.exact_duplicates,
        jobs.frequent_lines,
        jobs.near_duplicates,
        jobs.nearest_embeddings,
    ],
)
def test_corpus_job_matches_reference_sql(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), sql(job.__name__), sample_dir)
