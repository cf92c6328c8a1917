"""All texts in this module are synthetic test data."""

import random
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from chatsieve.llm import __main__ as command_line
from chatsieve.plans.scratch import get_shared_dir
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, make_documents_df, random_text
from tests.support import load

STAGES = dict(corpus_pipeline.STAGES)
FETCHED_AT = datetime(2025, 3, 1, 12, 0, 0, 123456, timezone.utc)


def write_corpus(data_dir, texts):
    documents = {
        "doc_id": pa.array(texts, pa.int64()),
        "text": pa.array(texts.values(), pa.string()),
        "lang": pa.array(["en"] * len(texts), pa.string()),
        "fetched": pa.array([FETCHED_AT] * len(texts), pa.timestamp("us", "UTC")),
        "n_chars": pa.array([len(text or "") for text in texts.values()], pa.int64()),
    }
    pq.write_table(pa.table(documents), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": [1], "quality": [1]}), data_dir / "labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    a, b, c, d, footer = (
        random_text(rng, num_words) for num_words in (200, 200, 60, 200, 8)
    )
    texts = {
        1: f"{a}\n{footer}",
        2: "spam " * 50,
        3: f"{footer}!\n{b} <{c}>",
        4: a,
        5: f"{a} with a few more words",
        6: f"{d} [{c}]",
        7: None,
    }
    scratch_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    tables_before = set(scratch_dir.glob("parcels-*"))
    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, texts), f"{tmp_path}/out"
    )

    stage_outputs = [
        {row.doc_id: row for row in load(tmp_path / "out", name)} for name in STAGES
    ]
    assert [sorted(rows) for rows in stage_outputs] == [
        [1, 3, 4, 5, 6],
        [1, 3, 5, 6],
        *[[1, 3, 6]] * 3,
    ]
    for doc_id, text in {1: texts[1], 3: f"{b} <{c}>", 6: f"{d} []"}.items():
        assert stage_outputs[3][doc_id] == (doc_id, text, "en", FETCHED_AT, len(text))
    assert sorted(collect_by_id(result_df)) == [1, 3, 6]
    assert set(scratch_dir.glob("parcels-*")) == tables_before


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stage_preserves_columns_of_edge_case_documents(spark, texts, tmp_path, name):
    docs_df = make_documents_df(spark, texts)
    result_df = STAGES[name](spark, docs_df, write_corpus(tmp_path, {}))
    rows = collect_by_id(result_df)
    assert result_df.dtypes == docs_df.dtypes and 0 < len(rows) < len(texts)
    assert all(row["with.dot"] == row.kept == "extra" for row in rows.values())
    ids_without_words = {
        doc_id for doc_id, text in texts.items() if not brute_force.words(text)
    }
    assert ids_without_words & rows.keys() == (
        ids_without_words if name == "minhash_near_dedup" else set()
    )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {})).count() == 0


def test_cli_runs_query_and_writes_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    data_dir = write_corpus(tmp_path, {1: "a line", 2: "a line\nanother"})
    command_line.main(["repeated_lines", data_dir, f"{data_dir}/lines.parquet"])
    assert {row.doc_id: row.text for row in load(data_dir, "lines")} == {
        1: "a line",
        2: "another",
    }
