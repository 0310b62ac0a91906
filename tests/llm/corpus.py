"""Small test corpora and helpers. All texts defined here are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key_id key_text count size score kept token content bucket node task copies label length "
    "salt source_key held_out rank col"
).split()

# Nulls in every column, empty and blank texts, a tie, a duplicate row and an id with two texts.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n", "a"),
    (None, "a text without an id", "b"),
    (5, "One two THREE four five six seven", "b"),
    (4, "one two three four five six seven", "b"),
    (6, "étoile 星 🌟 no break \x00 nul", "a"),
    (6, "étoile 星 🌟 no break \x00 nul", "a"),
    (7, "the first text of this id", None),
    (7, "another one under the same id", "a"),
]


def make_documents_df(spark, rows, n_partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (id, text[, source]) rows, adding columns to test name collisions."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(table)
        .repartition(n_partitions)
        .withColumns(extra_columns)
    )


def read_document_rows(data_dir: str) -> list[tuple]:
    return to_sorted_rows(
        pq.read_table(f"{data_dir}/documents.parquet", columns=SCHEMA.names)
    )


def to_sorted_rows(table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(zip(*table.to_pydict().values()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
