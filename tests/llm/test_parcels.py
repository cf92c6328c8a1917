from typing import NamedTuple

import numpy as np
import pytest

from chatsieve.llm import byte_bpe, parcels
from chatsieve.llm.corpus import resolve_tokenizer_path
from chatsieve.llm.language_model import LanguageModel, PitmanYorConfig, tokenize
from chatsieve.llm.line_dedup import remove_repeated_lines
from chatsieve.llm.near_dedup import find_near_duplicates
from chatsieve.llm.suffix_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, make_documents_df
from tests.support import settings


@pytest.fixture
def use_relays(monkeypatch, small_blocks):
    return lambda: monkeypatch.setattr(parcels, "_MOST_BLOCKS_WITHOUT_RELAYS", 0)


def test_relays_limit_all_to_all_shuffle_rows_and_preserve_response_order(
    spark, use_relays
):
    class Numbers(NamedTuple):
        number: np.int64

    def route_to_all_buckets(block):
        return np.arange(100), Numbers(100 * block.doc_id[0] + np.arange(100))

    def attach_responses(block, responses):
        return {"doc_id": block.doc_id, "answers": [responses.number]}

    use_relays()
    with settings(spark, {parcels.BLOCK_BYTES_SETTING: "64"}):
        blocks = parcels.Blocks.of(spark.range(100).selectExpr("id doc_id", "'' text"))
    requests = blocks.send(route_to_all_buckets, Numbers).stored()
    assert requests.via.rows.count() + requests.rows.count() <= 2 * 100 * 10
    assert {
        row[1] for row in requests.rows.groupBy("address").sum("items").collect()
    } == {100}
    responses = requests.reply(lambda request: Numbers(-request.number), Numbers)
    rows = blocks.to_frame(
        attach_responses, "doc_id long, answers array<long>", responses
    ).collect()
    assert dict(rows) == {
        n: [-100 * n - bucket for bucket in range(100)] for n in range(100)
    }


def test_deduplication_with_relays_matches_brute_force(spark, texts, use_relays):
    use_relays()
    docs = make_documents_df(spark, texts)
    lines = {
        doc_id: row.text
        for doc_id, row in collect_by_id(remove_repeated_lines(docs)).items()
    }
    assert lines == brute_force.remove_duplicate_lines(texts, 2, 20)
    passages = collect_by_id(remove_repeated_passages(docs))
    spans = {
        doc_id: list(zip(row.span_starts, row.span_ends))
        for doc_id, row in passages.items()
    }
    assert spans == brute_force.find_duplicate_spans(texts, 50)
    components = {
        doc_id: row.component_id
        for doc_id, row in collect_by_id(find_near_duplicates(docs)).items()
    }
    assert components == brute_force.find_near_duplicate_components(texts)


def test_encoding_with_relays_matches_direct_shuffle(spark, texts, use_relays):
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    direct = collect_by_id(byte_bpe.encode(make_documents_df(spark, texts), ranks))
    use_relays()
    assert (
        collect_by_id(byte_bpe.encode(make_documents_df(spark, texts), ranks)) == direct
    )


def test_language_model_with_relays_matches_direct_shuffle(spark, texts, use_relays):
    def fit_and_score():
        tokens = tokenize(make_documents_df(spark, texts))
        model = LanguageModel.fit(tokens, PitmanYorConfig(burn_in=0, samples=1))
        return tokens.fanout, collect_by_id(model.score(tokens))

    _, direct = fit_and_score()
    use_relays()
    fanout, relayed = fit_and_score()
    assert fanout > 1 and relayed.keys() == direct.keys()
    for doc_id, row in relayed.items():
        assert row[:5] == pytest.approx(direct[doc_id][:5])
        # Words with equal counts get IDs in arrival order, so the sampled table counts differ.
        assert row.score == pytest.approx(direct[doc_id].score, rel=0.1, abs=1)
