"""Pack tokenized documents into training sequences, splitting only those longer than a sequence."""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from chatsieve.llm.bin_plan import Pattern, plan_bins
from chatsieve.llm.corpus import select_utf8_texts
from chatsieve.llm.word_shuffle import (
    ID_BYTES,
    Encoder,
    count_ids,
    encode_by_words,
    split_at_whitespace,
)
from chatsieve.plans.ordered import with_preceding_aggregates
from chatsieve.plans.scratch import checkpoint_rows

_PLACEMENT_COLUMNS = (
    "length",
    "first_turn",
    "last_turn",
    "first_sequence",
    "first_offset",
    "each",
)


def tokenize(docs: DataFrame, tokenizer_path: str, eos_token_id: int = 0) -> DataFrame:
    """Return each ``doc_id`` with its packed token ``ids``, terminated by ``eos_token_id``.

    An empty text yields only the EOS token. ``tokenizer_path`` is a local ``tokenizers`` file. The
    tokenizer must discard whitespace and never use context across it, because each distinct word
    in the corpus is tokenized once, in isolation.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encode = _build_encoder(definition)
    if not np.array_equal(encode(["a b\nc"])[0], encode(["a", "b", "c"])[0]):
        raise ValueError(
            f"The tokenizer {tokenizer_path} does not treat words separately"
        )
    encoder_factory = partial(
        _load_encoder, docs.sparkSession.sparkContext.broadcast(definition)
    )
    tokens = encode_by_words(
        select_utf8_texts(docs), split_at_whitespace, encoder_factory
    )
    return tokens.withColumn(
        "ids", F.concat("ids", F.lit(eos_token_id.to_bytes(ID_BYTES, "little")))
    )


def split_into_pieces(tokens: DataFrame, capacity: int) -> DataFrame:
    """Split ``ids`` every ``capacity`` tokens; each ``piece`` has a ``start`` and a ``length``."""
    piece_bytes = capacity * ID_BYTES
    starts = F.sequence(F.lit(1), F.length("ids"), F.lit(piece_bytes))
    slices = F.transform(starts, lambda start: F.substring("ids", start, piece_bytes))
    pieces = F.posexplode(F.when(F.length("ids") > 0, slices)).alias("piece", "ids")
    return tokens.select("doc_id", pieces).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        count_ids("ids").alias("length"),
        "ids",
    )


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within it, both zero-based and contiguous.

    Only the length histogram, at most ``capacity`` rows, is collected to the driver. The resulting
    bin-packing plan, whose size is also bounded by the capacity, maps the n-th piece of each length
    to a position. Pieces of equal length are ranked by ``doc_id`` and ``piece``. Other columns are
    passed through.
    """
    passthrough_cols = [
        name for name in pieces.columns if name not in ("sequence_id", "offset")
    ]
    rows = checkpoint_rows(
        pieces.select(
            "length", "doc_id", "piece", F.struct(*passthrough_cols).alias("row")
        )
    )
    histogram = dict(rows.groupBy("length").count().take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Pieces must have 1 to {capacity} tokens")
    placements = rows.sparkSession.createDataFrame(
        pd.DataFrame(
            _iter_placements(plan_bins(histogram, capacity)), columns=_PLACEMENT_COLUMNS
        ),
        ", ".join(f"{name} bigint" for name in _PLACEMENT_COLUMNS),
    )
    ranked_pieces = with_preceding_aggregates(
        rows, ["length"], ["doc_id", "piece"], sums={"turn": F.lit(1)}
    )
    return (
        ranked_pieces.join(F.broadcast(placements), "length")
        .where("turn BETWEEN first_turn AND last_turn")
        .selectExpr(
            "row.*",
            "first_sequence + (turn - first_turn) DIV each AS sequence_id",
            "first_offset + (turn - first_turn) % each * length AS offset",
        )
    )


def build_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into each sequence's ``ids``, with ``doc_ids`` and their ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(parts)
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _iter_placements(plan: Mapping[Pattern, int]) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks and their placement for each length in each pattern."""
    next_rank, sequence_id = Counter(), 0
    for pattern, num_bins in sorted(plan.items(), reverse=True):
        offset = 0
        for length, per_bin in pattern:
            yield length, next_rank[length], next_rank[
                length
            ] + num_bins * per_bin - 1, sequence_id, offset, per_bin
            next_rank[length] += num_bins * per_bin
            offset += length * per_bin
        sequence_id += num_bins


def _load_encoder(definition: Broadcast) -> Encoder:
    return _build_encoder(definition.value)


def _build_encoder(definition: str) -> Encoder:
    """Build a single-threaded word encoder with caching disabled.

    Spark already runs a task on every core, and no word is encoded twice.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if isinstance(tokenizer.model, BPE):
        tokenizer.model._resize_cache(0)

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, int), np.bincount(
            encoding.word_ids, minlength=len(words)
        )

    return encode_words
