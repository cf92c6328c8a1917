import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatsieve.llm import exact_dedup
from chatsieve.llm.duckdb_sql import EXACT_DUPLICATES
from chatsieve.llm.exact_dedup import Batch, Snapshot, find_exact_duplicates
from chatsieve.llm.fuse_filter import FuseFilter
from chatsieve.llm.queries import exact_duplicates
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, make_documents_df
from tests.support import assert_matches_sql


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 1000, 200_000])
def test_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63, size + 100_000)
    fuse_filter = FuseFilter.of(np.repeat(keys[:size], 2))
    assert fuse_filter.may_hold(keys[:size]).all()
    assert fuse_filter.may_hold(keys[size:]).mean() < 1.3 / 256
    assert size < 100_000 or 8 * len(fuse_filter.cells) / size < 9.5


def test_deduplicates_edge_cases_across_snapshots(spark, texts, without_broadcasts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups["".join(brute_force.words(text))].append(doc_id)
    expected = {}
    for content, ids in groups.items():
        canonical_id = min(ids, key=lambda doc_id: (-len(texts[doc_id] or ""), doc_id))
        sha256 = hashlib.sha256(content.encode()).hexdigest()
        expected |= {
            doc_id: (doc_id, canonical_id, len(ids), doc_id == canonical_id, sha256)
            for doc_id in ids
        }
    rows = collect_by_id(find_exact_duplicates(make_documents_df(spark, texts)))
    assert {doc_id: tuple(row) for doc_id, row in rows.items()} == expected


def test_resolves_hash_collisions_by_comparing_content(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "digest_of", lambda sha256: F.length(sha256).cast("bigint")
    )
    Batch.of(make_documents_df(spark, {1: "old", 2: "o l d", 3: "other"})).seal(
        f"{tmp_path}/it's first"
    )
    snapshot = Snapshot.open(spark, f"{tmp_path}/it's first")
    batch = Batch.of(
        make_documents_df(spark, {7: "new", 8: "old\n", 9: " new"}), [snapshot]
    )
    assert {row.doc_id: row.class_id for row in batch.members.collect()} == {
        7: 7,
        8: 1,
        9: 7,
    }
    assert [
        row.content for row in batch.seal(f"{tmp_path}/second").texts.collect()
    ] == [b"new"]
    assert snapshot.texts.count() == 2 and not spark.catalog.listTables(
        pattern="chatsieve*"
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, {})).count() == 0


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        exact_duplicates(spark, sample_dir), EXACT_DUPLICATES, sample_dir
    )
