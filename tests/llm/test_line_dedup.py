import random

import pytest

from chatsieve.llm import line_dedup, segments
from chatsieve.llm.edit_distance import is_within_edit_distance
from chatsieve.llm.line_dedup import remove_repeated_lines
from chatsieve.llm.parcels import BLOCK_BYTES_SETTING, map_tiles
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    apply_random_edits,
    make_documents_df,
    random_text,
)
from tests.support import settings


def run_line_dedup(spark, texts, *options):
    rows = collect_by_id(
        remove_repeated_lines(make_documents_df(spark, texts), *options)
    )
    return {doc_id: row.text for doc_id, row in rows.items()}


def test_banded_edit_distance_matches_brute_force():
    rng = random.Random(0)
    for _ in range(5000):
        a = "".join(rng.choices("ab語", k=rng.randint(0, 14)))
        b = apply_random_edits(rng, a, rng.randint(0, 8), "ab語")
        max_edits = rng.randint(0, 5)
        assert is_within_edit_distance(a, b, max_edits) == (
            brute_force.edit_distance(a, b) <= max_edits
        )


def test_matches_brute_force_on_edge_cases(spark, small_blocks, texts):
    assert run_line_dedup(spark, texts) == brute_force.remove_duplicate_lines(
        texts, 2, 20
    )


@pytest.mark.parametrize("edits", [0, 1, 3])
def test_deduplicates_similar_lines_across_many_tiles(spark, small_blocks, edits):
    rng = random.Random(edits)
    line = random_text(rng, 2)
    lines = [apply_random_edits(rng, line, rng.randint(0, 6)) for _ in range(360)]
    texts = {n: "\n".join(lines[n::120]) for n in range(120)}
    expected = brute_force.remove_duplicate_lines(texts, edits, 8)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert run_line_dedup(spark, texts, edits, 8) == expected


@pytest.mark.parametrize("edits", [1, 2])
def test_splitting_skewed_segments_preserves_matches(spark, monkeypatch, edits):
    rng = random.Random(edits)

    def generate_field():
        return "".join(rng.choices("ab語😀", k=rng.randint(2, 4)))

    lines = [
        f"sent by {generate_field()} on aaaaaa {generate_field()} ago"
        for _ in range(200)
    ]
    lines += [
        apply_random_edits(rng, line, rng.randint(1, 3), "ab語😀")
        for line in lines[:100]
    ]
    texts = {n: "\n".join(lines[n::70]) for n in range(70)}
    monkeypatch.setattr(segments, "_MOST_SLICES", 1)
    with settings(spark, {BLOCK_BYTES_SETTING: "20000"}):
        actual = run_line_dedup(spark, texts, edits, 8)
    assert actual == brute_force.remove_duplicate_lines(texts, edits, 8)


def test_avoids_all_pairs_comparison_for_templated_lines(spark, monkeypatch):
    rng, pair_counts = random.Random(0), []

    def spy_map_tiles(tiles, *args):
        sizes = (
            tiles.selectExpr("tile", "int(indexed) a", "int(probes) b")
            .groupBy("tile")
            .sum()
        )
        pair_counts.extend(indexed * probes for _, indexed, probes in sizes.collect())
        return map_tiles(tiles, *args)

    template = "Your order {:018x} has left our warehouse and will arrive within three working days"
    lines = [template.format(rng.getrandbits(72)) for _ in range(20_000)]
    texts = {n: "\n".join(lines[n::100]) for n in range(100)}
    monkeypatch.setattr(line_dedup, "map_tiles", spy_map_tiles)
    near_duplicate = lines[7][:14] + "z" + lines[7][15:25] + lines[7][26:]
    assert run_line_dedup(spark, texts | {100: near_duplicate}) == texts | {100: ""}
    assert sum(pair_counts) < 5 * len(lines)


def test_removes_only_exact_and_near_duplicate_lines(spark):
    texts = {
        1: "Copyright by owner 2024\n\nok\n",
        2: "ok!\nCopyright by owner 2025\n\nok\nCopyright by owner 1995.\nCopyright by owner 2024",
    }
    rows = collect_by_id(remove_repeated_lines(make_documents_df(spark, texts)))
    assert rows[1][1:] == (2, 0, 0, texts[1])
    assert rows[2][1:] == (5, 2, 1, "ok!\n\nCopyright by owner 1995.\n")


@pytest.mark.parametrize("texts", [{}, {1: None, 2: " \n", 3: " \n"}])
def test_handles_empty_and_blank_input(spark, texts):
    assert run_line_dedup(spark, texts) == {
        doc_id: text or "" for doc_id, text in texts.items()
    }
