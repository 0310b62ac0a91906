"""Per-document token counts, computed without materialising token ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetide.llm import vocabulary as vocab
from ridetide.llm.kernels.blocks import Batches, flatten_binary_array, iter_text_blocks
from ridetide.llm.staging import checkpoint
from ridetide.llm.tokenizer import (
    SharedTokenizer,
    load_shared_tokenizer,
    tokenizer_input,
)


def token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    max_common_tokens: int = vocab.MAX_COMMON_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row using a byte-level BPE tokenizer.

    BPE runs once per distinct pre-token in the corpus. The subword counts are then joined to each
    document's pre-token frequencies and summed. ``max_common_tokens`` only controls how much of
    that join is broadcast. Special tokens in a text count as one token each, and none are added.

    Null and empty texts have zero bytes and tokens. Long texts are not truncated. Rows with null
    or duplicate ids are counted independently. Empty input returns no rows.
    """
    tokenizer = load_shared_tokenizer(docs.sparkSession, tokenizer_path)
    texts = tokenizer_input(docs)
    pieces = checkpoint(count_pre_token_pieces(texts, tokenizer), "pre-tokens")
    common_bc = docs.sparkSession.sparkContext.broadcast(
        vocab.most_common_tokens(pieces, max_common_tokens)
    )

    def join_common_tokens(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            tokens = tokenizer.split(block)
            distinct_tokens, codes = tokens.encoded()
            indices = vocab.lookup_common_tokens(distinct_tokens, common_bc.value)
            frequencies = vocab.Frequencies.of(codes, tokens.bounds)
            yield block.with_columns(
                n_bytes=np.diff(block.bounds),
                n_tokens=frequencies.total(
                    np.append(common_bc.value["pieces"].to_numpy(), 0)[indices]
                ),
                rare=frequencies.listed(distinct_tokens, indices < 0),
            )

    schema = (
        f"doc_id bigint, n_bytes bigint, n_tokens bigint, {vocab.RARE_COLUMN_SCHEMA}"
    )
    subtotals = texts.mapInArrow(join_common_tokens, schema)
    subtotals = checkpoint(
        subtotals.withColumn("row", F.monotonically_increasing_id()), "frequencies"
    )
    return vocab.add_rare_token_sums(subtotals, pieces, n_tokens=F.col("pieces")).drop(
        "row"
    )


def count_pre_token_pieces(texts: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Return each distinct pre-token as ``token``, with its ``count`` and BPE ``pieces`` count."""

    def count_pieces(batches: Batches) -> Batches:
        encoder = tokenizer.merger()
        for batch in batches:
            piece_counts = encoder.counts(*flatten_binary_array(batch["token"]))
            yield batch.append_column("pieces", pa.array(piece_counts))

    pre_token_counts = vocab.count_tokens(texts.select("text"), tokenizer.split)
    return pre_token_counts.mapInArrow(
        count_pieces, "token binary, count bigint, pieces bigint"
    )
