"""Corpus pipeline: filter, deduplicate, mix and pack raw documents into training sequences.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return rows of ``docs`` unchanged,
including any extra columns. In every stage, null text is treated as empty, long text is not
truncated, null ids sort last, a null source forms its own group, and empty input gives empty
output. Ties are broken by the smallest id. The dedup stages keep one copy of a duplicate row; the
other stages treat all copies identically.
"""

from pyspark.sql import DataFrame, SparkSession

from ridetide.llm import queries
from ridetide.llm.exact_dedup import drop_exact_duplicates
from ridetide.llm.mixing import mix_sources
from ridetide.llm.near_dedup import NearDedupSettings, drop_near_duplicates
from ridetide.llm.quality import drop_low_quality
from ridetide.llm.staging import checkpoint, scratch_tables
from ridetide.sources.tables import table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``."""
    return drop_low_quality(docs, queries.quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return drop_exact_duplicates(docs, prefer_longest=True)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, similarity cutoff 0.8)."""
    return drop_near_duplicates(docs, NearDedupSettings(shingle_words=5, threshold=0.8))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents appear as duplicate rows."""
    return mix_sources(docs, **queries.STANDARD_MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into token id sequences with power-of-two lengths."""
    return queries.sequence_manifest(queries.pack_documents(docs), "ids")


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents in ``sf_dir``, materializing each stage's output."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    *upstream_stages, (final_name, final_transform) = STAGES
    with scratch_tables() as materialize:
        for name, transform in upstream_stages:
            docs = materialize(transform(spark, docs, sf_dir), name)
        return checkpoint(final_transform(spark, docs, sf_dir), final_name)
