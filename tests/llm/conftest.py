import pyarrow.parquet as pq
import pytest

from chatsieve.llm.parcels import BLOCK_BYTES_SETTING
from tests.llm.corpora import generate_edge_case_texts
from tests.support import settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def small_blocks(spark):
    """Reduce the block size so that a small corpus spans many blocks, buckets and tiles."""
    with settings(spark, {BLOCK_BYTES_SETTING: "40000"}):
        yield


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return generate_edge_case_texts(seed=1)


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str | None]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
