"""Column expressions and joins shared by the document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY = ["key_id", "key_text"]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the text as a UTF-8 binary column named ``text``, as the kernels expect."""
    return text_or_empty().cast("binary").alias("text")


def row_key() -> list[Column]:
    """Build the ``ROW_KEY`` join key, which identifies rows even with null or duplicate ids."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias("key_id"),
        F.xxhash64("text").alias("key_text"),
    ]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add the row key, nesting the original columns in a ``row`` struct to avoid name clashes."""
    return docs.select(F.struct("*").alias("row"), *row_key())


def filter_kept_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``decisions_df``, deduplicated by row key."""
    kept_keys_df = decisions_df.filter("kept").select(*ROW_KEY)
    return (
        with_row_key(docs)
        .join(kept_keys_df, ROW_KEY, "left_semi")
        .dropDuplicates(ROW_KEY)
        .select("row.*")
    )
