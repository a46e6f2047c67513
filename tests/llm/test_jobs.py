"""Tests for the corpus jobs: parity with reference SQL, empty input and the CLI."""

from pathlib import Path

import pytest

from slotwise import cli
from slotwise.llm import jobs, jobs_sql
from tests.support import assert_matches_sql, store

JOBS = cli.jobs([jobs])
SQL_BY_JOB = {
    "archive_pages": jobs_sql.ARCHIVED_PAYLOADS,
    "exact_duplicates": jobs_sql.EXACT_GROUPS,
    "repeated_passages": jobs_sql.REMAINING_WORDS,
}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, sample_tables, name):
    assert_matches_sql(
        JOBS[name](spark, sample_tables), SQL_BY_JOB[name], sample_tables
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(spark, tiny_tables, tmp_path, name):
    for table in ("documents", "pages", "conversations"):
        store(tmp_path, table, [], tiny_tables)
    assert JOBS[name](spark, str(tmp_path)).collect() == []


def test_readme_and_cli_help_list_every_job():
    readme = Path(jobs.__file__).with_name("README.md").read_text()
    help_text = cli.build_parser([jobs]).format_help()
    assert all(f"`{name}`" in readme and name in help_text for name in JOBS)
