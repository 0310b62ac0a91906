"""Corpus preparation CLI. Each subcommand runs an operator on Parquet and writes a new directory."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.errors import InputError
from ridetide.llm import neighbours, packing, quality, queries, warc
from ridetide.llm.exact_dedup import drop_exact_duplicates
from ridetide.llm.language_model import score_with_markov_model
from ridetide.llm.mixing import mix_sources
from ridetide.llm.near_dedup import NearDedupSettings, drop_near_duplicates
from ridetide.llm.substring_dedup import remove_repeated_substrings
from ridetide.llm.token_counts import token_counts
from ridetide.sources.files import require_path
from ridetide.sources.storage import Location

Arguments = argparse.Namespace
# A job returns the DataFrame to write, or None if it writes its own output.
Job = Callable[[DataFrame, Arguments], DataFrame | None]

OPTIONS = {
    "--input": {"required": True, "help": "the Parquet table to work on"},
    "--output": {
        "required": True,
        "help": "the folder for the result; it must not exist",
    },
    "--labels": {
        "required": True,
        "help": "a Parquet table of doc_id and quality, 0 or 1",
    },
    "--min-score": {
        "type": float,
        "default": 0.5,
        "help": "the least score that stays",
    },
    "--shingle-words": {"type": int, "default": NearDedupSettings.shingle_words},
    "--similarity": {"type": float, "default": NearDedupSettings.threshold},
    "--repeat-bytes": {"type": int, "default": queries.REPEAT_BYTES},
    "--held-out": {
        "default": "false",
        "help": "a SQL condition for rows not to train on",
    },
    "--tokenizer": {
        "help": "a byte-level BPE file; by default the one in TOKENIZER_DIR"
    },
    "--end-id": {"type": int, "required": True, "help": "the id that ends a document"},
    "--max-length": {"type": int, "default": queries.SEQUENCE_LENGTH},
    "--weights": {
        "type": json.loads,
        "required": True,
        "help": 'like {"books": 3, "web": 1}',
    },
    "--budget": {
        "type": float,
        "default": 1.0,
        "help": "the mix's words per word of the input",
    },
    "--max-repeats": {"type": int, "default": 2},
    "--seed": {"type": int, "default": 0},
    "--index": {"required": True, "help": "the output of index-vectors"},
    "--count": {"type": int, "default": 10, "help": "the neighbours of each query"},
    "--archives": {"required": True, "help": "the output of archive"},
}

COMMANDS: dict[str, tuple[Job, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("ridetide-corpus").getOrCreate()
    try:
        if Location(spark, args.output).exists():
            raise InputError(f"The output exists already: {args.output}")
        if (result_df := args.job(_read_parquet(args.input), args)) is not None:
            result_df.write.parquet(args.output)
    except InputError as error:
        logging.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m ridetide.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in ("--input", "--output", *options):
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def _register_command(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        COMMANDS[name] = (job, options)
        return job

    return register


def _read_parquet(path: str) -> DataFrame:
    require_path(SparkSession.active(), path)
    return SparkSession.active().read.parquet(path)


@_register_command("filter-quality", "--labels", "--min-score")
def _run_filter_quality(docs: DataFrame, args: Arguments) -> DataFrame:
    """Train a quality classifier on labelled data and drop documents below the minimum score."""
    labels_df = _read_parquet(args.labels).select(
        "doc_id", F.col("quality").alias("label")
    )
    return quality.drop_low_quality(
        docs, quality.fit_quality_model(docs, labels_df), args.min_score
    )


@_register_command("dedup-exact")
def _run_dedup_exact(docs: DataFrame, args: Arguments) -> DataFrame:
    """Deduplicate documents that differ only in whitespace."""
    return drop_exact_duplicates(docs)


@_register_command("dedup-near", "--shingle-words", "--similarity")
def _run_dedup_near(docs: DataFrame, args: Arguments) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return drop_near_duplicates(
        docs, NearDedupSettings(args.shingle_words, args.similarity)
    )


@_register_command("dedup-substrings", "--repeat-bytes")
def _run_dedup_substrings(docs: DataFrame, args: Arguments) -> DataFrame:
    """Remove long repeated substrings from the documents."""
    return remove_repeated_substrings(docs, args.repeat_bytes)


@_register_command("score", "--held-out")
def _run_score(docs: DataFrame, args: Arguments) -> DataFrame:
    """Compute each document's likelihood and perplexity under a Markov model of the corpus."""
    return score_with_markov_model(docs, F.expr(args.held_out))


@_register_command("count-tokens", "--tokenizer")
def _run_count_tokens(docs: DataFrame, args: Arguments) -> DataFrame:
    """Count the tokens in each document."""
    return token_counts(docs, args.tokenizer or queries.tokenizer_path())


@_register_command("mix", "--weights", "--budget", "--max-repeats", "--seed")
def _run_mix(docs: DataFrame, args: Arguments) -> DataFrame:
    """Upsample or downsample documents to match the target source weights."""
    return mix_sources(docs, args.weights, args.budget, args.max_repeats, args.seed)


@_register_command("pack", "--tokenizer", "--end-id", "--max-length")
def _run_pack(docs: DataFrame, args: Arguments) -> None:
    """Split documents into training sequences, writing one directory per sequence length."""
    tokenizer_path = args.tokenizer or queries.tokenizer_path()
    sequences_df = packing.pack_by_powers_of_two(
        docs, tokenizer_path, args.end_id, args.max_length
    )
    packing.write_buckets(sequences_df, args.output)


@_register_command("index-vectors")
def _run_index_vectors(embeddings: DataFrame, args: Arguments) -> DataFrame:
    """Build a nearest-neighbour index of embeddings."""
    return neighbours.build_index(embeddings)


@_register_command("search", "--index", "--count")
def _run_search(embeddings: DataFrame, args: Arguments) -> DataFrame:
    """Search the index for the nearest neighbours of each query embedding."""
    return neighbours.search_index(_read_parquet(args.index), embeddings, args.count)


@_register_command("archive")
def _run_archive(pages: DataFrame, args: Arguments) -> None:
    """Write web pages as indexed WARC files."""
    warc.write_archives(pages, args.output)


@_register_command("fetch", "--archives")
def _run_fetch(urls: DataFrame, args: Arguments) -> DataFrame:
    """Fetch the archived records for the given URLs."""
    return warc.fetch_pages(urls, args.archives)
