"""Test token counts and sequence packing against the tokenizers library run on full texts."""

import json
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ridetide.errors import InputError
from ridetide.llm import queries
from ridetide.llm.kernels import byte_bpe
from ridetide.llm.kernels.blocks import flatten_binary_array, iter_text_blocks
from ridetide.llm.packing import pack_by_powers_of_two, write_buckets
from ridetide.llm.token_counts import token_counts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    random_text,
    to_sorted_rows,
    read_document_rows,
)

# Synthetic fragments that exercise edge cases in the pre-tokenizer's split pattern.
FRAGMENTS = [
    *"'''   stmdrevlSa1²٣!.\t\n\r\x0b\x1c\x00\x85\xa0  ​́é星🌟\U000e0001",
    *("'re", "'ll", "<|endoftext|>", "<|endof", "text|>"),
]


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(count)]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def rows():
    long_texts = [(8, random_text(0, 60_000)), (9, "ab" * 20_000), (10, " the" * 2047)]
    return [*EDGE_CASE_ROWS, *long_texts, *enumerate(make_edge_case_texts(200), 100)]


def test_pretokenizer_and_bpe_match_reference_token_ids(encode):
    tokenizer_json = Path(queries.tokenizer_path()).read_text()
    added_tokens = byte_bpe.added_tokens(tokenizer_json)
    texts = make_edge_case_texts(30_000)
    (block,) = iter_text_blocks(
        [pa.record_batch({"text": pa.array(texts, pa.binary())})]
    )
    tokens = byte_bpe.PreTokenizer(added_tokens)(block)
    ids = byte_bpe.BpeEncoder(tokenizer_json, added_tokens).ids(
        *flatten_binary_array(tokens.strings())
    )
    for text, start, end in zip(texts, tokens.bounds, tokens.bounds[1:]):
        assert ids[start:end].flatten().to_pylist() == encode(text), repr(text)


@pytest.mark.parametrize("common_tokens", [0, 40])
def test_edge_case_token_counts_are_exact_regardless_of_broadcast_size(
    spark, rows, encode, common_tokens
):
    result_df = token_counts(
        make_documents_df(spark, rows), queries.tokenizer_path(), common_tokens
    )
    expected = [
        (row[0], len((row[1] or "").encode()), len(encode(row[1]))) for row in rows
    ]
    assert to_sorted_rows(result_df) == sort_rows(expected)


def test_sample_document_token_counts_are_exact(spark, sample_dir, encode):
    expected = [
        (doc_id, len(text.encode()), len(encode(text)), len(encode(text)) > 512)
        for doc_id, text, _ in read_document_rows(sample_dir)
    ]
    assert to_sorted_rows(queries.document_token_counts(spark, sample_dir)) == expected


def test_documents_are_split_into_power_of_two_sequences(spark, rows, encode):
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array([*encode(text), 1], "<u4")
        start = 0
        while start < len(ids):
            length = min(2048, 2 ** ((len(ids) - start).bit_length() - 1))
            chunk = ids[start : start + length].tobytes()
            expected.append(
                (doc_id, start, length, zlib.crc32(chunk), len(ids), 0, chunk)
            )
            start += length
    manifest_df = queries.sequence_manifest(
        queries.pack_documents(make_documents_df(spark, rows)), "ids"
    )
    assert to_sorted_rows(manifest_df.drop("sequence_id", "batch_id")) == sort_rows(
        expected
    )


def test_buckets_have_contiguous_sequence_ids_and_full_batches(
    spark, sample_dir, tmp_path
):
    docs_df = make_documents_df(spark, read_document_rows(sample_dir))
    sequences_df = pack_by_powers_of_two(
        docs_df, queries.tokenizer_path(), 1, 64, batch_tokens=256
    )
    write_buckets(sequences_df, str(tmp_path / "buckets"))
    stored_df = spark.read.parquet(str(tmp_path / "buckets"))
    sequence_ids, lengths, batch_ids = zip(
        *to_sorted_rows(stored_df.select("sequence_id", "length", "batch_id"))
    )
    assert list(sequence_ids) == list(range(len(sequence_ids)))
    assert list(lengths) == sorted(lengths, reverse=True)
    assert list(batch_ids) == [
        pos * length // 256
        for length, n in Counter(lengths).items()
        for pos in range(n)
    ]
    assert len(list((tmp_path / "buckets").glob("length=*"))) == 7


@pytest.mark.parametrize("empty", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, empty):
    docs_df = make_documents_df(spark, empty)
    assert to_sorted_rows(token_counts(docs_df, queries.tokenizer_path())) == [
        (1, 0, 0)
    ] * len(empty)
    assert to_sorted_rows(queries.pack_documents(docs_df)) == [
        (1, 0, 1, 1, 0, 0, b"\1\0\0\0")
    ] * len(empty)


def test_rejects_unsupported_tokenizer_and_invalid_max_length(spark, tmp_path):
    config = json.loads(Path(queries.tokenizer_path()).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFC"}})
    )
    with pytest.raises(InputError, match="normalizer"):
        token_counts(make_documents_df(spark, []), str(tmp_path / "other.json"))
    with pytest.raises(InputError, match="power of two"):
        pack_by_powers_of_two(
            make_documents_df(spark, []), queries.tokenizer_path(), 1, max_length=1000
        )
