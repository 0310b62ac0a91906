"""Predefined full-table corpus queries with the signature ``query(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.errors import InputError
from ridetide.llm import neighbours, warc
from ridetide.llm.exact_dedup import exact_duplicates
from ridetide.llm.language_model import score_with_markov_model
from ridetide.llm.mixing import plan_mix
from ridetide.llm.near_dedup import NearDedupSettings, near_duplicates
from ridetide.llm.packing import pack_by_powers_of_two
from ridetide.llm.quality import QualityModel, fit_quality_model, quality_scores
from ridetide.llm.substring_dedup import remove_repeated_substrings
from ridetide.llm.token_counts import token_counts
from ridetide.runtime import create_work_folder
from ridetide.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1
SEQUENCE_LENGTH = 2048
TOKEN_LIMIT = 512
REPEAT_BYTES = 200
STANDARD_MIX = {"weights": (5, 2, 1), "budget": 1.5, "max_repeats": 2}


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood under a hidden Markov model trained on six of seven folds."""
    return score_with_markov_model(
        _read_table(spark, data_dir, "documents"), _fold_id(7) == 2
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences and return the manifest of token positions."""
    return sequence_manifest(pack_documents(_read_table(spark, data_dir, "documents")))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group texts that are identical ignoring whitespace, marking the longest in each as kept."""
    return exact_duplicates(
        _read_table(spark, data_dir, "documents"), prefer_longest=True
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those with more than 512 tokens."""
    counts = token_counts(_read_table(spark, data_dir, "documents"), tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each text is high quality, holding out a third for testing."""
    scores = quality_scores(
        _read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", (_fold_id(3) == 1).alias("held_out"), "score", predicted
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings, returning removal counts and a hash of each result."""
    return remove_repeated_substrings(
        _read_table(spark, data_dir, "documents"), REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each id divisible by 100."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 100 == 0)
    return neighbours.search_index(neighbours.build_index(embeddings), queries)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per text for a 150% budget, with source weights cycling 5, 2, 1."""
    plan = plan_mix(_read_table(spark, data_dir, "documents"), **STANDARD_MIX)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back via the index and return their metadata."""
    pages = _read_table(spark, data_dir, "pages")
    folder = f"{create_work_folder(spark, 'warc')}/archives"
    warc.write_archives(pages, folder)
    return warc.fetch_pages(pages, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates using three-word shingles and a Jaccard threshold of 0.85."""
    settings = NearDedupSettings(shingle_words=3, threshold=0.85)
    return near_duplicates(_read_table(spark, data_dir, "documents"), settings)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the texts in ``data_dir`` and two thirds of the labels."""
    labels = _read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    return fit_quality_model(
        _read_table(spark, data_dir, "documents"), labels.filter(_fold_id(3) != 1)
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of up to 2,048 token ids using the standard tokenizer."""
    return pack_by_powers_of_two(docs, tokenizer_path(), END_ID, SEQUENCE_LENGTH)


def sequence_manifest(sequences: DataFrame, *extra_cols: str) -> DataFrame:
    """Return sequence metadata and token id checksums. Each sequence has one chunk, at offset 0."""
    return sequences.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("bigint").alias("offset"),
        "batch_id",
        *extra_cols,
    )


def tokenizer_path(folder: str | None = None) -> str:
    """Return the standard tokenizer's path in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return f"{folder}/{TOKENIZER_FILE}"


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
