"""Test helpers for writing small tables, reading them back, and comparing results."""

import uuid
from collections import Counter, namedtuple
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from chatsieve.sources.schemas import SCHEMAS

START = datetime(2025, 3, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(**elapsed) -> datetime:
    return START + timedelta(**elapsed)


def make_message(
    seq, sender, receiver, content="hello", key=..., ts=START, blocked=False
):
    """Build a ``messages`` row. The key defaults to the receiver."""
    return (
        seq,
        ts,
        receiver if key is ... else key,
        content,
        receiver,
        sender,
        blocked,
    )


def make_block_update(seq, owner, *blocked_users, ts=START):
    return (seq, ts, owner, owner, list(blocked_users))


def make_word_update(seq, word, banned=True, ts=START):
    return (seq, ts, word, banned)


def make_arrow_table(table_name, rows) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in fields
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir, **tables) -> str:
    """Write each input table as a single Parquet file. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def append_input_files(data_dir, **tables) -> str:
    """Append one Parquet file to each given table, simulating a streaming producer."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        staging_path = table_dir / f".{uuid.uuid4().hex}.parquet"
        pq.write_table(make_arrow_table(name, rows), staging_path)
        staging_path.rename(table_dir / staging_path.name[1:])
    return str(data_dir)


def load(data_dir, table_name) -> list:
    """Read the rows of a Parquet table without Spark."""
    return _table_to_rows(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def collect_rows(df) -> list:
    """Collect the rows of a DataFrame, with timestamps in UTC."""
    return _table_to_rows(df.toArrow())


def run_sql(sql, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Compare two collections of rows as multisets."""
    actual, expected = (
        Counter(map(_round_if_float, rows)) for rows in (actual, expected)
    )
    surplus = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not surplus and not missing
    ), f"surplus: {surplus[:3]}\nmissing: {missing[:3]}"


def assert_matches_sql(result_df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_rows(result_df), _table_to_rows(expected))


def get_file_mtimes(root_dir) -> dict:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _table_to_rows(table: pa.Table) -> list:
    row_type = namedtuple("Row", table.column_names)
    utc_type = _ARROW_TYPES["timestamp"]
    columns = (
        c.cast(utc_type) if pa.types.is_timestamp(c.type) else c for c in table.columns
    )
    return [
        row_type(*values) for values in zip(*(column.to_pylist() for column in columns))
    ]


def _round_if_float(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_round_if_float, value))
    return float(f"{value:.9g}") if isinstance(value, float) else value
