import zlib
from bisect import bisect_right
from collections import Counter
from itertools import count

import pyarrow.parquet as pq
import pytest

from chatsieve.llm.queries import shard_assignment
from chatsieve.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import collect_by_id, make_documents_df


def test_edge_case_texts_match_reference_consistent_hashing(spark, texts, tmp_path):
    docs_df = make_documents_df(spark, texts)
    ring = sorted(
        spark.range(7 * 4).selectExpr("xxhash64('node', id)", "id DIV 4").collect()
    )
    keys_df = (
        docs_df.filter("doc_id IS NOT NULL")
        .selectExpr("xxhash64(doc_id)", "doc_id")
        .distinct()
    )
    capacity = Counter(n % 7 for n in range(len(texts)))
    load = Counter()
    expected = {}
    for position, doc_id in sorted(keys_df.collect()):
        candidate_shards = (
            ring[n % len(ring)][1] for n in count(bisect_right(ring, (position, 7)))
        )
        shard = next(
            shard for shard in candidate_shards if load[shard] < capacity[shard]
        )
        text_bytes = (texts[doc_id] or "").encode()
        expected[doc_id] = (
            doc_id,
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
            shard,
            load[shard],
        )
        load[shard] += 1
    assignment_df = assign_shards(docs_df, 7, virtual_nodes=4)
    assert {
        doc_id: tuple(row) for doc_id, row in collect_by_id(assignment_df).items()
    } == expected

    write_shards(
        docs_df, assignment_df, f"{tmp_path}/shards", rows_per_file=load[3] // 2 + 1
    )
    assert len(list(tmp_path.glob("shards/shard=3/part=*/*.parquet"))) == 2
    written = pq.read_table(f"{tmp_path}/shards/shard=3")["document"].to_pylist()
    assert [row["doc_id"] for row in written] == [
        n for n, row in expected.items() if row[3] == 3
    ]


def test_adding_a_shard_reassigns_few_documents(spark):
    docs_df = spark.range(20_000).selectExpr("id AS doc_id", "'the same text' AS text")
    before, after = (
        collect_by_id(assign_shards(docs_df, num_shards, slack=0.1))
        for num_shards in (24, 25)
    )
    assert (
        max(Counter(row.shard for row in after.values()).values()) <= 1.1 * 20_000 / 25
    )
    assert sum(before[n].shard != after[n].shard for n in before) < 2 * 20_000 / 25


@pytest.mark.parametrize("texts", [{}, {5: None, 6: ""}])
def test_fewer_documents_than_shards(spark, texts):
    rows = assign_shards(make_documents_df(spark, texts), 24).collect()
    assert sorted(row[1:] for row in rows) == [
        (8, 0, shard, 0) for shard in range(len(texts))
    ]


def test_query_balances_shards_without_python_udfs(spark, sample_dir, capsys):
    result_df = shard_assignment(spark, sample_dir)
    loads = Counter(row.shard for row in result_df.collect())
    assert (
        sorted(loads) == list(range(24))
        and max(loads.values()) - min(loads.values()) <= 1
    )
    result_df.explain()
    assert "Python" not in capsys.readouterr().out
