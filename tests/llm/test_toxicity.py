import pickle
import random
import tracemalloc
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chatsieve.llm import arrays, toxicity
from chatsieve.llm.corpus import assign_fold, read_documents, read_labels
from chatsieve.llm.parcels import (
    BLOCK_BYTES_SETTING,
    CHUNK_BYTES,
    Blocks,
    Parcels,
    Texts,
    small_batches,
)
from chatsieve.llm.queries import toxicity_scores
from chatsieve.llm.toxicity import FtrlConfig, train_toxicity
from tests.llm.corpora import collect_by_id, make_documents_df, random_text
from tests.support import settings

LABELS_SCHEMA = "doc_id bigint, toxic int"
FAST_CONFIG = FtrlConfig(mixing_steps=1)


def test_skip_grams_distinguish_word_order(spark, small_blocks):
    rng = random.Random(0)
    # Synthetic text: "you ... grelk" is labeled toxic, and "grelk ... you" is not.
    templates = ["{} grelk {} you {}", "{} You {} GRELK! {}"]
    texts = {
        n: templates[n % 2].format(*(random_text(rng, k) for k in (8, 1, 8)))
        for n in range(800)
    }
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(600)], LABELS_SCHEMA)
    model = train_toxicity(
        make_documents_df(spark, texts), labels_df, FtrlConfig(mixing_steps=2)
    )
    assert all(
        row.predicted == n % 2
        for n, row in collect_by_id(
            model.score(make_documents_df(spark, texts))
        ).items()
    )
    assert len(model.weights) < 10 and model.weights.all()


def test_edge_case_texts_and_labels(spark, texts):
    label_rows = [(n, [0, 1, None][n % 3]) for n in texts] + [
        (None, 1),
        (max(texts), 0),
        (10**6, 1),
    ]
    model = train_toxicity(
        make_documents_df(spark, texts),
        spark.createDataFrame(label_rows, LABELS_SCHEMA),
        FAST_CONFIG,
    )
    scores = {
        n: row.score
        for n, row in collect_by_id(
            model.score(make_documents_df(spark, texts))
        ).items()
    }
    assert scores.keys() == texts.keys() and all(
        0 <= score <= 1 for score in scores.values()
    )
    score_by_text = {texts[doc_id] or "": score for doc_id, score in scores.items()}
    assert all(
        score_by_text[texts[doc_id] or ""] == score for doc_id, score in scores.items()
    )


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "some words"}])
def test_no_labels(spark, texts):
    model = train_toxicity(
        make_documents_df(spark, texts),
        spark.createDataFrame([], LABELS_SCHEMA),
        FAST_CONFIG,
    )
    assert [
        row.score for row in model.score(make_documents_df(spark, texts)).collect()
    ] == [0.5] * len(texts)


def test_query_precision_and_recall_on_held_out_labels(spark, data_root):
    rows = collect_by_id(toxicity_scores(spark, str(data_root / "sf0.1")))
    labels = pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pylist()
    label_by_id = {label["doc_id"]: label["toxic"] for label in labels}
    pairs = [
        (rows[doc_id].predicted, label_by_id[doc_id])
        for doc_id in label_by_id
        if rows[doc_id].held_out
    ]
    tp, fn, fp = (pairs.count(pair) for pair in [(1, 1), (0, 1), (1, 0)])
    assert tp / (tp + fn) > 0.75 and tp / (tp + fp) > 0.9


def test_per_language_recall_is_independent_of_partitioning(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    is_held_out = assign_fold(5) == 0
    docs_df = read_documents(spark, data_dir)
    labels_df = read_labels(spark, data_dir)
    toxic_df = docs_df.join(
        labels_df.where(is_held_out & (F.col("toxic") == 1)), "doc_id", "semi"
    )
    recalls, weights = [], []
    for num_partitions in (1, 32):
        model = train_toxicity(
            docs_df.repartition(num_partitions), labels_df.where(~is_held_out)
        )
        scored_df = model.score(toxic_df).join(toxic_df, "doc_id")
        recalls.append(dict(scored_df.groupBy("lang").avg("predicted").collect()))
        weights.append(dict(zip(model.features, model.weights)))
    assert recalls[0] == recalls[1] and min(recalls[1].values()) >= 0.5, str(recalls)
    assert weights[0] == weights[1]


def _train_and_score_rare_insult(spark, has_rare_insult):
    """Train on 2,000 documents in 50 partitions and many blocks, then score three unseen texts."""
    rng = random.Random(0)
    # Synthetic text: "grelk" is a common insult, and "snorv" is a rare one.
    insults = [
        "snorv" if has_rare_insult(n) else "grelk" if n % 8 == 1 else ""
        for n in range(2000)
    ]
    rows = [
        (n, f"{random_text(rng, 6)} {word}", int(bool(word)))
        for n, word in enumerate(insults)
    ]
    schema = "doc_id bigint, text string, toxic int"
    docs_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 50), schema
    ).localCheckpoint()
    with settings(spark, {BLOCK_BYTES_SETTING: "3000"}):
        model = train_toxicity(docs_df, docs_df)
    unseen_texts = {
        n: f"{word} {random_text(rng, 6)}"
        for n, word in enumerate(["", "grelk", "snorv"])
    }
    scores = collect_by_id(model.score(make_documents_df(spark, unseen_texts)))
    return [scores[n].score for n in unseen_texts]


def test_learns_insult_confined_to_one_partition(spark):
    clean, common, rare = _train_and_score_rare_insult(
        spark, lambda n: n < 40 and n % 2 == 0
    )
    assert clean < 0.5 < min(common, rare), (clean, common, rare)


def test_learns_insult_occurring_once_per_partition(spark):
    clean, common, rare = _train_and_score_rare_insult(spark, lambda n: n % 40 == 0)
    assert clean < 0.5 < min(common, rare), (clean, common, rare)


def test_training_state_does_not_pass_through_driver(spark, monkeypatch):
    # Synthetic text: "grelk" is an insult, and splitting a hash digest yields many rare features.
    words_expr = "regexp_replace(sha2(string(id), 512), '(.{6})', '$1 ')"
    docs_df = spark.range(1000).selectExpr(
        "id AS doc_id",
        f"concat({words_expr}, if(id % 2 = 1, ' grelk', '')) AS text",
        "id % 2 AS toxic",
    )
    transfer_sizes = []
    original_broadcast = spark.sparkContext.broadcast

    def record_size(value):
        transfer_sizes.append(len(pickle.dumps(value)))
        return value

    def spy_on_action(name, recorder):
        original_action = getattr(type(docs_df), name)
        monkeypatch.setattr(
            type(docs_df), name, lambda df: recorder(original_action(df))
        )

    for name in ("collect", "toArrow", "toPandas"):
        spy_on_action(name, record_size)
    spy_on_action("toLocalIterator", lambda rows: map(record_size, rows))
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: original_broadcast(record_size(value)),
    )
    model = train_toxicity(docs_df, docs_df, FtrlConfig(mixing_steps=2))
    assert sum(transfer_sizes) < 10_000
    scores = collect_by_id(
        model.score(make_documents_df(spark, {0: "hello", 1: "hello grelk"}))
    )
    assert [scores[n].predicted for n in (0, 1)] == [0, 1]


@pytest.mark.parametrize("tasks", [1, 8])
def test_each_block_reads_entire_shared_table_without_broadcast(
    spark, small_blocks, tasks
):
    class Numbers(NamedTuple):
        number: np.int64

    # Synthetic text from hash digests, large enough for several parcels per block.
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "sha2(string(id), 512) AS text"
    )
    blocks = Blocks.dealt(docs_df, joined=20)
    squares_df = spark.range(30).selectExpr("id AS address", "id * id AS number")
    shared_table = Parcels.from_frame(
        squares_df.repartition(4, "address"), Numbers
    ).shared()

    def emit_shared_values(inputs):
        num_docs = sum(len(batch.doc_id) for batch in next(inputs))
        for scan in inputs:
            yield num_docs, Numbers(np.concatenate([record.number for record in scan]))

    output = blocks.send_gradually(
        emit_shared_values, Numbers, shared_table, readings=2, tasks=tasks
    )
    plan = output.rows._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and "Sort [address" in plan
    with small_batches(spark):
        actual = output.to_frame(
            Numbers._asdict, "address bigint, number bigint"
        ).collect()
    block_sizes = [
        size for _, size in blocks.rows.groupBy("address").sum("items").collect()
    ]
    assert len(block_sizes) == 5 and sum(block_sizes) == 20_000
    expected = [(size, n * n) for size in block_sizes for n in range(30)]
    assert sorted(map(tuple, actual)) == sorted(2 * expected)


def test_training_block_is_split_into_bounded_rows(spark):
    # Synthetic text from hash digests, which compress poorly.
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "sha2(string(id), 512) AS text"
    )
    blocks_df = Blocks.dealt(docs_df).rows
    num_blocks, num_docs, max_row_bytes = blocks_df.selectExpr(
        "count(DISTINCT address)", "sum(items)", "max(length(parcel))"
    ).first()
    assert (num_blocks, num_docs) == (1, 20_000) and max_row_bytes < CHUNK_BYTES


@pytest.mark.parametrize("gap", [1, 65_534, 65_535, 65_536, 3 * 65_535])
def test_feature_delta_encoding_is_compact_and_lossless(gap):
    features = np.array([*range(2000), 1999 + gap, toxicity.INTERCEPT_INDEX], np.uint32)
    assert toxicity._delta_encode(features).nbytes < 0.6 * features.nbytes
    for subset in (features, features[-3:]):
        assert (
            toxicity._delta_decode(toxicity._delta_encode(subset)).tolist()
            == subset.tolist()
        )


def test_parameter_mixing_has_low_peak_memory_on_small_corpus(spark, monkeypatch):
    original_mix = toxicity._mix
    page_count = spark.sparkContext.accumulator(0)
    excess_bytes = spark.sparkContext.accumulator(0)

    def profile_mix(*args):
        tracemalloc.start()
        page = original_mix(*args)
        excess_bytes.add(max(tracemalloc.get_traced_memory()[1] - 16 * 1024 * 1024, 0))
        tracemalloc.stop()
        page_count.add(1)
        return page

    monkeypatch.setattr(toxicity, "_mix", profile_mix)
    labels_df = spark.createDataFrame([(0, 0), (1, 1)], LABELS_SCHEMA)
    train_toxicity(
        make_documents_df(spark, {0: "some words", 1: "some other words"}),
        labels_df,
        FAST_CONFIG,
    )
    assert page_count.value > 0 and excess_bytes.value == 0


def test_features_are_complete_and_do_not_cross_document_boundaries():
    texts = ["", "a", "a b", " ", "b c a", "a b a b a b a", "d e f g h", ""]
    actual = toxicity._distinct_features(pa.array(texts))
    for text, (word_features, phrase_features) in zip(texts, actual, strict=True):
        hashes, expected = arrays.hash_strings(pa.array(text.split(), pa.string())), []
        for offsets in toxicity._NGRAM_OFFSETS:
            windows = arrays.hash_windows(hashes, np.zeros(len(hashes)), offsets)[1]
            expected.append(
                {window >> 64 - toxicity.HASH_BITS for window in windows.tolist()}
            )
        expected_phrases = {
            feature + 2**toxicity.HASH_BITS
            for features in expected[1:]
            for feature in features
        }
        assert word_features.tolist() == sorted(expected[0])
        assert phrase_features.tolist() == [
            *sorted(expected_phrases),
            toxicity.INTERCEPT_INDEX,
        ]


def _train_on_copies(num_docs, text):
    """Train one block of ``num_docs`` copies of ``text`` from empty state; return its updates."""
    page_width = toxicity._MAX_PAGE_WIDTH
    id_batches = np.array_split(np.arange(num_docs), 255)
    batches = (
        Texts.of(ids, pa.array([text] * len(ids)), label=pa.array(ids % 2 == 0))
        for ids in id_batches
    )
    page_starts = np.arange(0, toxicity.INTERCEPT_INDEX + 1, page_width)
    pages = [
        toxicity._StatePage(start, np.zeros(1, np.uint8))
        for start in page_starts[:, None]
    ]
    inputs = iter([batches, pages, pages])
    return [
        updates
        for _, updates in toxicity._learn(
            FtrlConfig(passes_per_step=1), page_width, 0, inputs
        )
    ]


@pytest.mark.parametrize("documents", [255, 256, 65_536])
def test_document_frequency_does_not_overflow(documents):
    counts = [
        updates.documents for updates in _train_on_copies(documents, "some words")
    ]
    assert np.concatenate(counts).tolist() == [documents] * 4
