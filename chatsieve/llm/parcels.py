"""Batched shuffles for items too small to store as individual Spark rows.

A corpus has a word, n-gram or suffix every few bytes, so one row per item would take many times the
size of the text. Instead, all items sent from one block of documents to one bucket are shuffled as
a single row, a *parcel* of compressed columns. Spark groups parcels by their shuffle key, the
*address*, and a NumPy function processes one address at a time.

Block size is bounded and the bucket count scales with the measured corpus size, so task memory does
not grow with the corpus. A block sends each key only once, so hot keys do not inflate it either.

With very many buckets, a block would have only one or two items per bucket. The shuffle then runs
in two stages: items are repacked at a *relay*, a bucket-sized intermediate address that serves one
group of senders and one range of buckets. With n blocks, each block and each relay then emits about
sqrt(n) parcels.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import groupby
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatsieve.llm.arrays import (
    get_string_buffers,
    mix64,
    lengths_to_offsets,
    iter_chunk_slices,
    find_run_starts,
    to_binary_array,
)
from chatsieve.llm.buckets import read_bucketed, write_bucketed
from chatsieve.plans.lookups import get_shuffle_partitions
from chatsieve.plans.scratch import (
    checkpoint_rows,
    get_checkpoint_path,
    new_scratch_dir,
)
from chatsieve.sources.files import StoragePath

BLOCK_BYTES_SETTING = "spark.chatsieve.blockBytes"
DEFAULT_BLOCK_BYTES = 8 * 1024 * 1024
CHUNK_BYTES = 256 * 1024

_ROW_OVERHEAD_BYTES = 64
_MAX_SPLITS = 4
_SHARED_FILES = 8
_SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "2",
}
# Above this, each parcel of a default-sized block would cover less than a kilobyte of text.
_MOST_BLOCKS_WITHOUT_RELAYS = 8192
_PARCELS_SCHEMA = "address bigint, sender bigint, items bigint, parcel binary"

Columns = Mapping[str, np.ndarray | pa.Array | list]

_created_tables: ContextVar[list[StoragePath]] = ContextVar("made_tables")


class Texts(NamedTuple):
    """The default record type. A record's annotations declare each column's element type.

    ``others`` holds any additional document columns, serialized as one Arrow IPC stream.
    """

    doc_id: np.int64
    text: bytes
    others: np.uint8

    @classmethod
    def of(
        cls, doc_id: np.ndarray, text: pa.Array, **extra_columns: pa.Array
    ) -> "Texts":
        table = pa.table(extra_columns)
        stream = pa.BufferOutputStream()
        with pa.ipc.new_stream(stream, table.schema) as writer:
            writer.write_table(table)
        return cls(doc_id, text, np.frombuffer(stream.getvalue(), np.uint8))

    def other_columns(self) -> Columns:
        table = pa.ipc.open_stream(self.others.tobytes()).read_all()
        return dict(zip(table.column_names, table.columns))


def get_block_bytes(spark: SparkSession) -> int:
    """Return the number of bytes of text that a task processes at a time."""
    return int(spark.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)))


@contextmanager
def temporary_blocks() -> Iterator[None]:
    """Delete intermediate tables created in this context on exit. Write results before exiting."""
    tables: list[StoragePath] = []
    token = _created_tables.set(tables)
    try:
        yield
    finally:
        _created_tables.reset(token)
        for table in tables:
            table.remove()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the batch sizes for Parquet reads and Arrow transfers to Python."""
    original_conf = {key: spark.conf.get(key) for key in _SMALL_BATCH_SETTINGS}
    try:
        for key, value in _SMALL_BATCH_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Materialize rows as a bucketed table that joins on ``key`` can reuse without a shuffle."""
    return _create_bucketed_table(
        rows.repartition(get_shuffle_partitions(rows.sparkSession), key), key
    )[0]


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket using its upper 32 bits, preserving sort order."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).astype(
        np.int64
    )


def take(record: tuple, rows: np.ndarray) -> tuple:
    """Select the given rows from every column of a record."""
    return type(record)(
        *(c.take(rows) if isinstance(c, pa.Array) else c[rows] for c in record)
    )


def map_texts(
    texts: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Replace ``text`` with the columns that ``func`` derives from it, one chunk at a time."""
    output_schema = StructType(
        texts.drop("text").schema.fields + StructType.fromDDL(schema).fields
    )
    arrow_schema = to_arrow_schema(output_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunk_slices(
                _cumulative_text_sizes(batch["text"]), CHUNK_BYTES
            ):
                columns = dict(zip(batch.column_names, batch[rows].columns))
                yield pa.record_batch(columns | func(columns["text"]), arrow_schema)

    return texts.mapInArrow(map_batches, output_schema)


def map_tiles(
    rows: DataFrame,
    order: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, each sorted by ``order``.

    A tile is a group of rows with the same ``tile`` struct; the caller must bound its size. Most
    tiles are tiny, so each call handles many, with the ``tile`` column replaced by an integer ID.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            batch_with_ids = batch.drop_columns("tile").append_column(
                "tile", _assign_tile_ids(batch)
            )
            yield pa.record_batch(func(batch_with_ids), arrow_schema)

    partitioned = rows.repartition(get_shuffle_partitions(rows.sparkSession), "tile")
    return partitioned.sortWithinPartitions("tile", *order).mapInArrow(
        map_batches, schema
    )


@dataclass(frozen=True)
class Parcels:
    """Records of type ``kind``, serialized into ``rows`` with an address and a sender.

    Methods that take a callback invoke it once per address present in these parcels. The callback
    receives that address's items as one record, ordered by sender, followed by one such record for
    each of the ``side_inputs``, cogrouped by address.

    Outgoing items are routed through relays serving ``fanout`` addresses each, unless ``fanout`` is
    1. If these parcels were themselves relayed, ``via`` holds the relays' input. ``tasks`` is the
    partition count set by ``spread``, if any.
    """

    rows: DataFrame
    kind: type
    table: StoragePath | None = field(default=None, kw_only=True)
    fanout: int = field(default=1, kw_only=True)
    via: "Parcels | None" = field(default=None, kw_only=True)
    tasks: int | None = field(default=None, kw_only=True)

    @staticmethod
    def from_frame(rows: DataFrame, kind: type) -> "Parcels":
        """Serialize a DataFrame with an ``address`` column and the numeric columns of ``kind``."""

        def serialize_group(key, table):
            record = kind(*(table[name].to_numpy() for name in kind._fields))
            return pa.table(
                _build_parcel_columns(0, [key[0].as_py()], [0, len(table)], record)
            )

        return Parcels(
            rows.groupBy("address").applyInArrow(serialize_group, _PARCELS_SCHEMA), kind
        )

    @staticmethod
    def side_by_side(first: "Parcels", *others: "Parcels") -> "Parcels":
        """Union ``spread`` parcels with disjoint addresses, preserving each input's partitions."""
        rows, tasks = first.rows, first.tasks
        for other in others:
            rows = rows.union(other.rows)
            tasks = tasks + other.tasks
        return Parcels(rows, first.kind, tasks=tasks)

    def send(self, address: Callable, kind: type, *side_inputs: "Parcels") -> "Parcels":
        """Route items to new addresses. ``address`` returns ascending addresses and a record."""
        fanout = self.fanout
        sent_kind = kind if self.fanout == 1 else _with_destination(kind)

        def route_group(current_address, senders, counts, *records):
            addresses, items = address(*records)
            if fanout > 1:
                items = sent_kind(*items, addresses)
                sender_group = int(mix64(np.array([current_address]))[0]) % fanout
                addresses = addresses // fanout * fanout + sender_group
            starts = find_run_starts(addresses)
            return _build_parcel_columns(
                current_address, addresses[starts], [*starts, len(addresses)], items
            )

        sent = Parcels(
            self._per_address(route_group, _PARCELS_SCHEMA, side_inputs), sent_kind
        )
        if fanout == 1:
            return sent
        return replace(
            sent.send(partial(_route_to_destinations, kind), kind),
            fanout=fanout,
            via=sent,
        )

    def send_gradually(
        self,
        address: Callable,
        kind: type,
        shared: "Parcels",
        readings: int,
        tasks: int,
    ) -> "Parcels":
        """Streaming ``send``, without relays, for addresses too large to deserialize at once.

        ``address`` receives iterators that must be consumed sequentially: one over its own parcels,
        then ``readings`` passes over all ``shared`` parcels. Each yields one record per parcel, in
        no particular order. The callback yields (address, record) pairs, and each pair is emitted
        before the next is computed.

        Each address must have exactly one parcel with ``sender`` 0, as in ``Blocks.dealt``. Parcels
        already ``spread`` over ``tasks`` partitions are not reshuffled. Each task reads the
        ``shared`` table directly, without a broadcast or shuffle. That table must be non-empty, and
        the caller must bound its size.
        """
        record_types = [self.kind] + [shared.kind] * readings
        schema = to_arrow_schema(StructType.fromDDL(_PARCELS_SCHEMA))

        def iter_passes(rows: Iterator[tuple]) -> Iterator[Iterator[tuple]]:
            for pass_index, pass_rows in groupby(rows, lambda row: row[1].as_py()):
                yield (
                    _deserialize_parcels([parcel], record_types[pass_index])
                    for _, _, parcel in pass_rows
                )

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in zip(*batch.columns))
            for current_address, group_rows in groupby(
                rows, lambda row: row[0].as_py()
            ):
                pa.default_memory_pool().release_unused()
                for destination, items in address(iter_passes(group_rows)):
                    columns = _build_parcel_columns(
                        current_address, [destination], [0, len(items[0])], items
                    )
                    yield pa.record_batch(columns, schema)

        rows = _join_shared_parcels(self.spread(tasks).rows, shared.rows, readings)
        return Parcels(rows.mapInArrow(route_batches, _PARCELS_SCHEMA), kind)

    def reply(
        self, respond: Callable, kind: type, *side_inputs: "Parcels"
    ) -> "Parcels":
        """Return one response per item to its sender, in the order the items were sent."""

        def reply_to_senders(current_address, senders, counts, *records):
            return _build_parcel_columns(
                current_address, senders, lengths_to_offsets(counts), respond(*records)
            )

        responses = Parcels(
            self._per_address(reply_to_senders, _PARCELS_SCHEMA, side_inputs), kind
        )
        if self.via is not None:
            responses = self.via.reply(_restore_arrival_order, kind, responses)
        return replace(responses, fanout=self.fanout)

    def reduce(self, merge: Callable, kind: type, *side_inputs: "Parcels") -> "Parcels":
        """Reduce each address's items to one record with ``merge`` and materialize the result."""

        def reduce_group(current_address, senders, counts, *records):
            merged = merge(*records)
            return _build_parcel_columns(
                current_address, [current_address], [0, max(map(len, merged))], merged
            )

        return replace(
            _store(self._per_address(reduce_group, _PARCELS_SCHEMA, side_inputs), kind),
            fanout=self.fanout,
        )

    def to_frame(
        self, columns: Callable, schema: str, *side_inputs: "Parcels"
    ) -> DataFrame:
        """Build a DataFrame using the ``columns`` callback. ``schema`` may include ``address``."""

        def convert_group(current_address, senders, counts, *records):
            output = columns(*records)
            return {
                "address": np.full(max(map(len, output.values())), current_address),
                **output,
            }

        return self._per_address(convert_group, schema, side_inputs)

    def stored(self) -> "Parcels":
        """Materialize the parcels as a bucketed table that later steps read without a shuffle."""
        partitioned = self.rows.repartition(
            get_shuffle_partitions(self.rows.sparkSession), "address"
        )
        via = self.via and self.via.stored()
        return replace(_store(partitioned, self.kind), fanout=self.fanout, via=via)

    def shared(self) -> "Parcels":
        """Materialize the parcels in few enough files that many tasks can each read them all."""
        spark = self.rows.sparkSession
        path, table = _allocate_table(spark)
        writer = self.rows.coalesce(_SHARED_FILES).write.option("compression", "none")
        writer.option("parquet.enable.dictionary", "false").parquet(path)
        return Parcels(
            spark.read.schema(_PARCELS_SCHEMA).parquet(path), self.kind, table=table
        )

    def spread(self, tasks: int) -> "Parcels":
        """Distribute addresses round-robin over ``tasks`` partitions and checkpoint the result.

        A checkpoint preserves this partitioning. A bucketed table uses hash partitioning, which
        would give some tasks several addresses and others none.
        """
        if tasks == self.tasks:
            return self
        spark = self.rows.sparkSession
        partition_id = F.pmod("address", F.lit(tasks)).cast("int")
        with small_batches(spark):
            rows = checkpoint_rows(self.rows.repartitionById(tasks, partition_id))
        table = StoragePath(spark, get_checkpoint_path(rows))
        _created_tables.get([]).append(table)
        return Parcels(rows, self.kind, table=table, tasks=tasks)

    def discard(self) -> None:
        """Delete the backing table. Call only when nothing will read these parcels again."""
        self.table.remove()
        if self.via is not None:
            self.via.discard()

    def _per_address(
        self, func: Callable, schema: str, side_inputs: Sequence["Parcels"]
    ) -> DataFrame:
        kind = self.kind
        side_kinds = [parcels.kind for parcels in side_inputs]
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_group(key, main_table, side_table):
            if not main_table.num_rows:
                return arrow_schema.empty_table()
            # Arrow and NumPy use separate allocators, so release Arrow's freed memory for reuse.
            pa.default_memory_pool().release_unused()
            main_table = main_table.sort_by("sender")
            records = [_deserialize_parcels(main_table["parcel"], kind)]
            for side_index, side_kind in enumerate(side_kinds):
                parcels = side_table.filter(
                    side_table["place"].to_numpy() == side_index
                ).sort_by("sender")
                records.append(_deserialize_parcels(parcels["parcel"], side_kind))
            senders = main_table["sender"].to_numpy()
            counts = main_table["items"].to_numpy()
            return pa.table(
                func(key[0].as_py(), senders, counts, *records), arrow_schema
            )

        groups = self.rows.groupBy("address")
        if not side_inputs:
            return groups.applyInArrow(
                lambda key, main_table: process_group(key, main_table, None), schema
            )
        side_df, *remaining_dfs = (
            p.rows.withColumn("place", F.lit(i)) for i, p in enumerate(side_inputs)
        )
        for df in remaining_dfs:
            side_df = side_df.unionByName(df)
        return groups.cogroup(side_df.groupBy("address")).applyInArrow(
            process_group, schema
        )


@dataclass(frozen=True)
class Blocks(Parcels):
    """A corpus split into blocks of whole documents, materialized once and never shuffled.

    ``documents`` is the document count, and ``fill`` is their total size in units of full blocks.
    """

    documents: int
    fill: float

    @classmethod
    def of(
        cls, texts: DataFrame, build_record: Callable = Texts.of, kind: type = Texts
    ) -> "Blocks":
        """Batch documents into blocks, applying ``build_record`` to the columns of each block."""
        block_bytes = get_block_bytes(texts.sparkSession)

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, fill in _rebatch_by_size(batches, block_bytes):
                columns = dict(zip(block.column_names, block.sort_by("doc_id").columns))
                parcel = _serialize_record(
                    build_record(columns.pop("doc_id").to_numpy(), **columns)
                )
                yield pa.record_batch(
                    {"items": [len(block)], "parcel": [parcel], "fill": [fill]}
                )

        serialized = texts.mapInArrow(
            serialize_blocks, "items bigint, parcel binary, fill double"
        )
        table = _store(
            serialized.withColumn("address", F.monotonically_increasing_id()), kind
        ).rows
        rows = table.select(
            "address", F.col("address").alias("sender"), "items", "parcel"
        )
        num_documents, fill = table.groupBy().sum("items", "fill").fillna(0).first()
        fanout = ceil(sqrt(fill)) if fill > _MOST_BLOCKS_WITHOUT_RELAYS else 1
        return cls(rows, kind, num_documents, fill, fanout=fanout)

    @classmethod
    def dealt(cls, texts: DataFrame, joined: int = 1) -> "Blocks":
        """Build deterministic blocks of ``Texts``, independent of input partitioning and order.

        One shuffle hash-partitions documents by ID into zero-based addresses, each holding up to
        roughly ``joined`` blocks of data. Each address stores its documents in small parcels with
        sorted, non-overlapping ID ranges, to be read by ``send_gradually``. ``sender`` is the
        parcel's zero-based index within its address.
        """

        def serialize_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, block in groupby(
                _chunk_by_address(batches), lambda rows: rows["address"][0]
            ):
                for chunk_index, chunk in enumerate(block):
                    columns = dict(zip(chunk.column_names, chunk.columns))
                    current_address = columns.pop("address")[:1]
                    doc_id = columns.pop("doc_id").to_numpy()
                    parcel = _serialize_record(Texts.of(doc_id, **columns))
                    yield pa.record_batch(
                        dict(
                            address=current_address,
                            sender=[chunk_index],
                            items=[len(chunk)],
                            parcel=[parcel],
                        )
                    )

        total_bytes = F.zeroifnull(F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES))
        num_documents, fill = texts.agg(
            F.count("*"), total_bytes / get_block_bytes(texts.sparkSession)
        ).first()
        address = F.pmod(F.xxhash64("doc_id"), F.lit(max(ceil(fill / joined), 1)))
        partitioned = texts.withColumn("address", address).repartition("address")
        serialized = partitioned.sortWithinPartitions("address", "doc_id").mapInArrow(
            serialize_chunks, _PARCELS_SCHEMA
        )
        with small_batches(texts.sparkSession):
            stored = _store(serialized, Texts)
        return cls(stored.rows, Texts, num_documents, fill, table=stored.table)

    def buckets(self, per_block: float = 1.0) -> int:
        """Return a bucket count that scales with the corpus size.

        A small corpus gets extra buckets for parallelism, capped to avoid tiny parcels.
        """
        min_buckets = self.fill * per_block
        tasks = get_shuffle_partitions(self.rows.sparkSession)
        return ceil(max(min_buckets, min(_MAX_SPLITS * min_buckets, tasks), 1))


def _with_destination(kind: type) -> type:
    return NamedTuple(
        "Relayed", [*kind.__annotations__.items(), ("destination", np.int64)]
    )


def _route_to_destinations(kind: type, held: tuple) -> tuple[np.ndarray, tuple]:
    """Stable-sort a relay's items by destination, preserving sender grouping and item order."""
    order = np.argsort(held.destination, kind="stable")
    return held.destination[order], take(kind(*held[:-1]), order)


def _restore_arrival_order(held: tuple, answers: tuple) -> tuple:
    return take(answers, np.argsort(np.argsort(held.destination, kind="stable")))


def _join_shared_parcels(
    main_df: DataFrame, shared_df: DataFrame, readings: int
) -> DataFrame:
    """Return each address's own parcels as pass (``turn``) 0 and all shared ones in later passes.

    Each later pass is one row joined to all shared rows; pass 0 rows join to one placeholder row.
    The right side is a single partition, so the join keeps all rows of an address in one task.
    """
    last_pass = F.when(F.col("sender") == 0, readings).otherwise(0)
    passes = main_df.withColumn("turn", F.explode(F.sequence(F.lit(0), last_pass)))
    placeholder = main_df.sparkSession.range(1, numPartitions=1).selectExpr(
        "false", "binary(NULL)"
    )
    right_df = (
        shared_df.selectExpr("true AS is_shared", "parcel AS other")
        .union(placeholder)
        .coalesce(1)
    )
    join_condition = F.expr("if(is_shared, turn > 0, turn = 0)")
    joined = passes.join(right_df.hint("shuffle_replicate_nl"), join_condition)
    rows = joined.select(
        "address", "turn", F.coalesce("other", "parcel").alias("parcel")
    )
    return rows.sortWithinPartitions("address", "turn")


def _allocate_table(spark: SparkSession) -> tuple[str, StoragePath]:
    path = new_scratch_dir(spark, "parcels")
    table = StoragePath(spark, path)
    _created_tables.get([]).append(table)
    return path, table


def _store(rows: DataFrame, kind: type) -> Parcels:
    stored_df, table = _create_bucketed_table(rows, "address")
    return Parcels(stored_df, kind, table=table)


def _create_bucketed_table(rows: DataFrame, key: str) -> tuple[DataFrame, StoragePath]:
    """Write rows to the shared scratch directory, bucketed by ``key``, and read them back."""
    spark = rows.sparkSession
    (path, table), num_buckets = _allocate_table(spark), get_shuffle_partitions(spark)
    write_bucketed(rows, path, key, num_buckets, compression="none")
    return (
        read_bucketed(spark, path, rows.schema.toNullable().toDDL(), key, num_buckets),
        table,
    )


def _cumulative_text_sizes(texts: pa.Array) -> np.ndarray:
    """Return cumulative text sizes in bytes, with per-row overhead so empty texts count too."""
    return get_string_buffers(texts)[1] + _ROW_OVERHEAD_BYTES * np.arange(
        len(texts) + 1
    )


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[tuple[pa.RecordBatch, float]]:
    """Regroup rows into batches of about ``size`` bytes of text, each with its fill ratio."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        cumulative_sizes = _cumulative_text_sizes(batch["text"])
        for rows in iter_chunk_slices(cumulative_sizes, size // 16):
            buffer.append(batch[rows])
            buffered_bytes += int(
                cumulative_sizes[rows.stop] - cumulative_sizes[rows.start]
            )
            if buffered_bytes >= size:
                yield pa.concat_batches(buffer), buffered_bytes / size
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer), buffered_bytes / size


def _chunk_by_address(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split sorted rows into chunks by text size, each with a single ``address``."""
    for batch in batches:
        starts = find_run_starts(batch["address"].to_numpy())
        for rows in map(slice, starts, [*starts[1:], len(batch)]):
            group = batch[rows]
            yield from (
                group[chunk]
                for chunk in iter_chunk_slices(
                    _cumulative_text_sizes(group["text"]), CHUNK_BYTES
                )
            )


def _assign_tile_ids(batch: pa.RecordBatch) -> np.ndarray:
    key_fields = np.stack(
        [key_field.to_numpy() for key_field in batch["tile"].flatten()]
    )
    return lengths_to_offsets((key_fields[:, 1:] != key_fields[:, :-1]).any(axis=0))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into batches that end on tile boundaries."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        last_tile_start = find_run_starts(_assign_tile_ids(batch))[-1]
        remainder = [batch[last_tile_start:]]
        if last_tile_start:
            yield batch[:last_tile_start]
    yield from remainder


def _build_parcel_columns(
    sender: int, addresses: Sequence, offsets: Sequence, record: tuple
) -> Columns:
    """Build one parcel per address from the items between consecutive ``offsets``."""
    parts = (
        type(record)(*(c[start:end] for c in record))
        for start, end in zip(offsets, offsets[1:])
    )
    return {
        "address": addresses,
        "sender": [sender] * len(addresses),
        "items": np.diff(offsets),
        "parcel": [_serialize_record(part) for part in parts],
    }


def _serialize_record(record: tuple) -> bytes:
    parts = []
    for column, dtype in zip(record, type(record).__annotations__.values()):
        if dtype is bytes:
            data, offsets = get_string_buffers(column)
            parts += [*_to_byte_planes(np.diff(offsets), np.uint32), data.tobytes()]
        else:
            parts += _to_byte_planes(column, dtype)
    return zstandard.compress(b"".join(parts), 1)


def _to_byte_planes(values: np.ndarray, dtype: type) -> list[np.ndarray]:
    """Return a shape header and byte planes, lowest first, omitting all-zero high planes."""
    unsigned = np.ascontiguousarray(values, dtype).view(f"<u{np.dtype(dtype).itemsize}")
    num_planes = ceil(int(unsigned.max(initial=0)).bit_length() / 8)
    header = np.array(
        [len(values), values.shape[1] if values.ndim > 1 else 0, num_planes], np.uint32
    )
    return [header, unsigned.reshape(-1, 1).view(np.uint8).T[:num_planes].ravel()]


def _deserialize_parcels(parcels: Iterable[pa.BinaryScalar], kind: type) -> tuple:
    """Deserialize parcels and concatenate their items into one record."""
    streams = [
        pa.BufferReader(zstandard.decompress(parcel.as_buffer())) for parcel in parcels
    ]

    def read_numeric_array(stream: pa.BufferReader, dtype: type) -> np.ndarray:
        num_rows, width, num_planes = np.frombuffer(stream.read(12), np.uint32).tolist()
        values = np.zeros((num_rows, width) if width else num_rows, dtype)
        for plane in values.reshape(-1, 1).view(np.uint8).T[:num_planes]:
            plane[:] = np.frombuffer(stream.read(values.size), np.uint8)
        return values

    def read_column(dtype: type) -> np.ndarray | pa.Array:
        if dtype is not bytes:
            return np.concatenate(
                [read_numeric_array(s, dtype) for s in streams] or [np.empty(0, dtype)]
            )
        lengths = [read_numeric_array(stream, np.uint32) for stream in streams]
        data = b"".join(
            stream.read(int(n.sum())) for stream, n in zip(streams, lengths)
        )
        offsets = lengths_to_offsets(np.concatenate([np.empty(0, np.uint32), *lengths]))
        return to_binary_array(np.frombuffer(data, np.uint8), offsets)

    return kind(*map(read_column, kind.__annotations__.values()))
