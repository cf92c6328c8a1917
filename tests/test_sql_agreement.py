"""Tests that each job with a reference SQL query returns the same columns and rows as that query."""

import importlib

import pytest

from chatsieve.catalog import all_jobs
from tests.awkward import generate_edge_case_tables
from tests.support import (
    START,
    assert_matches_sql,
    make_word_update,
    make_block_update,
    make_message,
    write_tables,
)

JOBS = all_jobs()
SQL_QUERIES = {
    name.lower(): sql
    for package in ("jobs", "streaming", "reports", "graphs", "learning")
    for name, sql in vars(
        importlib.import_module(f"chatsieve.{package}.duckdb_sql")
    ).items()
    if name.lower() in JOBS
}


@pytest.fixture(scope="module")
def other_awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=2)
    )


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_job_matches_sql(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), SQL_QUERIES[name], data_dir)


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_job_matches_sql_without_broadcast_joins(
    spark, without_broadcasts, other_awkward_dir, name
):
    assert_matches_sql(
        JOBS[name](spark, other_awkward_dir), SQL_QUERIES[name], other_awkward_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "moderate",
        "mask_words_asof_latest",
        "embedded_banned_words",
        "banned_phrase_hits",
        "block_list_history",
        "publish_word_batches",
    ],
)
def test_long_texts_and_lists_are_not_truncated(spark, tmp_path, name):
    # Synthetic padding, with the significant values placed last to detect truncation.
    names = [f"n{i}" for i in range(50_000)]
    input_dir = write_tables(
        tmp_path,
        messages=[
            make_message(4, "bob", "ann", "я" * 300_000 + "spam"),
            make_message(5, "bob", "ann", " ".join(names) + " spam bad word"),
            make_message(6, names[-1], "ann"),
        ],
        block_updates=[make_block_update(1, "ann", *names)],
        word_updates=[make_word_update(2, "spam"), make_word_update(3, "bad word")],
        word_batches=[(1, START, names[:-1], [word.upper() for word in names])],
    )
    assert_matches_sql(JOBS[name](spark, input_dir), SQL_QUERIES[name], input_dir)
