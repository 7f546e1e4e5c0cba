"""Helpers for building small synthetic test corpora."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

# Column names chosen to collide with the operators' internal helper columns.
CLASHING_COLUMNS = [
    "row",
    "doc",
    "variant",
    "start",
    "size",
    "label",
    "rank",
    "digest",
    "others",
    "payload",
    "dims",
    "a.b",
]

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, rows: Rows, num_partitions: int = 3) -> DataFrame:
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_clashing_columns(
        spark.createDataFrame(table).repartition(num_partitions)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def random_text(rng: random.Random, num_words: int, alphabet: str = "abcdefghé") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` after ``num_edits`` random word substitutions, deletions or insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[random_text(rng, 1)], [], [words[position], random_text(rng, 1)]]
        )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER_TABLE))


def edge_case_rows(first_id: int) -> Rows:
    """Return rows covering null, empty and blank text, unusual characters, a long word, a null ID and a duplicate."""
    texts = [None, "", " \t\r\n", "x", "\x00 \x1c É é 漢字 🙂", "w" * 3000]
    duplicate_row = (first_id + len(texts), "this row\ncomes twice\nwith all its lines")
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (None, "a text without any id at all"),
    ]
