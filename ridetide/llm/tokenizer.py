"""Load a tokenizer file on the driver and broadcast it, so executors need no access to the file."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.errors import InputError
from ridetide.llm.documents import text_or_empty
from ridetide.llm.kernels import byte_bpe
from ridetide.sources.storage import Location


class SharedTokenizer:
    """A serialisable byte-level BPE tokenizer with separate pre-tokenization and encoding steps."""

    def __init__(self, definition_bc, added_tokens: dict[bytes, int]):
        self._definition = definition_bc
        self._added = added_tokens
        self.split = byte_bpe.PreTokenizer(added_tokens)

    def merger(self) -> byte_bpe.BpeEncoder:
        """Create the encoder that maps pre-tokens to token ids. Call once per task."""
        return byte_bpe.BpeEncoder(self._definition.value, self._added)


def load_shared_tokenizer(spark: SparkSession, path: str) -> SharedTokenizer:
    """Load a ``tokenizers`` JSON file from a local path or a URI accessible to Spark."""
    is_uri = "://" in path
    definition = (
        Location(spark, path).read_text() if is_uri else Path(path).read_text("utf-8")
    )
    if unsupported := byte_bpe.unsupported_features(definition):
        raise InputError(
            f"{path} is not plain byte-level BPE: it has {', '.join(unsupported)}"
        )
    definition_bc = spark.sparkContext.broadcast(definition)
    return SharedTokenizer(definition_bc, byte_bpe.added_tokens(definition))


def tokenizer_input(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and binary ``text``, replacing invalid UTF-8 sequences with U+FFFD."""
    text = F.make_valid_utf8(text_or_empty()).cast("binary")
    return docs.select(F.col("doc_id").cast("bigint"), text.alias("text"))
