import random
import re

import pytest

from chatsieve.llm import near_dedup
from chatsieve.llm.minhash import MinHash
from chatsieve.llm.near_dedup import find_near_duplicates
from chatsieve.llm.parcels import map_tiles
from chatsieve.llm.queries import near_duplicates
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, make_documents_df, random_text


def assert_components(result_df, texts):
    expected = {
        doc_id: (
            doc_id,
            len(brute_force.shingles(texts[doc_id])),
            component,
            doc_id == component,
        )
        for doc_id, component in brute_force.find_near_duplicate_components(
            texts
        ).items()
    }
    assert {
        doc_id: tuple(row) for doc_id, row in collect_by_id(result_df).items()
    } == expected


def test_collision_threshold_depends_on_miss_rate():
    assert 64 < MinHash().min_collisions < MinHash(miss_rate=0.01).min_collisions < 96
    assert MinHash(percent=100).min_collisions == 128


def test_clusters_edge_cases_chains_and_near_threshold_texts(
    spark, small_blocks, texts
):
    rng = random.Random(2)
    words = random_text(rng, 400).split()
    passage = random_text(rng, 60)
    chain = [" ".join(words[start : start + 74]) for start in range(0, 300, 10)]
    infixes = [random_text(rng, rng.randint(8, 30)) for _ in range(40)]
    suffixes = [random_text(rng, rng.randint(1, 15)) for _ in range(90)]
    near_threshold_texts = [
        f"{passage} {rng.choice(infixes)} {suffix}" for suffix in suffixes
    ]
    texts = texts | dict(
        zip(rng.sample(range(1000, 2000), 120), chain + near_threshold_texts)
    )
    assert_components(find_near_duplicates(make_documents_df(spark, texts)), texts)


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "", 3: "a b", 4: "A\tB", 5: "b a"}])
def test_handles_no_candidate_pairs(spark, texts):
    assert_components(find_near_duplicates(make_documents_df(spark, texts)), texts)


def test_query_matches_brute_force_on_sample_data(
    spark, sample_dir, sample_texts, without_broadcasts
):
    assert_components(near_duplicates(spark, sample_dir), sample_texts)


def test_tile_lookup_does_not_shuffle_shingle_sets(
    spark, without_broadcasts, monkeypatch, capsys
):
    def spy_map_tiles(members, *args):
        members.explain()
        return map_tiles(members, *args)

    monkeypatch.setattr(near_dedup, "map_tiles", spy_map_tiles)
    passage = random_text(random.Random(0), 60)
    texts = {n: f"{passage} {n}" for n in range(3)}
    assert_components(find_near_duplicates(make_documents_df(spark, texts)), texts)
    plan = capsys.readouterr().out
    assert "shingles#" in plan and not re.search(r"Exchange.*\n.*\bshingles#", plan)
