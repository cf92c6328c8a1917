"""Small test corpora that cover edge cases. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

CLASHING_COLUMNS = (
    "address count content digest home ids kept label length level n_words offset parcel piece"
    " position root row score shard size slot stratum tile turn weight with.dot"
).split()

_SYLLABLES = "ka lo mi tu re sa no vi é ß ж 語".split()


def random_text(rng: random.Random, num_words: int) -> str:
    word_syllables = (
        rng.choices(_SYLLABLES, k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, alphabet: str = "xyé語"
) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def generate_edge_case_texts(seed: int) -> dict[int, str | None]:
    """Generate null, blank, huge, periodic, duplicate, near-duplicate and overlapping texts by ID."""
    rng = random.Random(seed)
    passage = random_text(rng, 60)
    line = random_text(rng, 8)
    original = random_text(rng, 120)
    texts = [
        None,
        "",
        None,
        " \t\r\n\x0b\x0c",
        "\n\n",
        "one",
        "ONE",
        "o n e",
        "one two",
    ]
    texts += ["\x00", "\x00" * 70]
    texts += [
        "a" * 3000,
        "a" * 49,
        "a" * 50,
        "ab " * 900,
        "x" * 70_000,
        random_text(rng, 30_000),
    ]
    texts += [
        "it's 12,5 € and I'LL\x1c\x85 pay  \n 😀 é ΟΔΟΣ <|endoftext|> #*$%&|<>  "
    ]
    texts += [original] * 20 + [
        original.upper(),
        original.replace(" ", " \n"),
        original + " ",
    ]
    texts += [apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(40)]
    for _ in range(120):
        parts = [random_text(rng, rng.randint(1, 60)) for _ in range(rng.randint(1, 4))]
        suffix = passage[rng.randint(1, 400) :]
        parts += rng.choices([passage, suffix, line, parts[0], ""], k=2)
        parts.append(apply_random_edits(rng, line, rng.randint(0, 4)))
        rng.shuffle(parts)
        texts.append(rng.choice([" ", "\n", "\n"]).join(parts))
    ids = [*rng.sample(range(-500, 500), len(texts) - 2), 2**62, -(2**62)]
    return dict(zip(ids, texts))


def make_documents_df(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    """Build a documents DataFrame with duplicate IDs, a null ID and conflicting column names."""
    rows = list(texts.items())
    if rows:
        rows += [*rows[::9], (rows[-1][0], None), (None, rows[-1][1])]
    ids = [row[0] for row in rows]
    values = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(values, pa.string())}
    )
    extra_columns = {name: F.lit("extra") for name in CLASHING_COLUMNS}
    extra_columns |= {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.lit(None).cast("bigint"),
    }
    return spark.createDataFrame(table).coalesce(2).withColumns(extra_columns)


def packed(ids: list[int]) -> bytes:
    return b"".join(token_id.to_bytes(4, "little") for token_id in ids)


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
