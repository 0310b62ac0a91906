"""Byte-level BPE with separate pre-tokenization and merge steps, so merges run once per word.

Pre-tokenization applies the byte-level pattern to a whole block at a time. Character classification
(letter, number or whitespace) and all merging are delegated to the ``tokenizers`` library.
"""

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from ridetide.llm.kernels.blocks import TextBlock, Tokens, uint64_windows, list_array

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# Contraction suffixes that the byte-level pattern attaches to a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Bytes that map to their own code point in a byte-level vocabulary; the rest map to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_CODE_POINTS = {
    byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
_BYTE_TO_CODE_POINT = np.array(
    [_NON_PRINTABLE_CODE_POINTS.get(byte, byte) for byte in range(256)], "<u2"
)


def unsupported_features(definition: str) -> list[str]:
    """List the features of a tokenizer's JSON definition that are not plain byte-level BPE."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added = config.get("added_tokens", [])
    checks = {
        "a model other than BPE": model.get("type") != "BPE",
        "dropout": model.get("dropout"),
        "a normalizer": config.get("normalizer"),
        "another split pattern": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", 1),
        "a prefix space": pre_tokenizer.get("add_prefix_space"),
        "added tokens that depend on their neighbours": any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        ),
    }
    return [feature for feature, present in checks.items() if present]


def added_tokens(definition: str) -> dict[bytes, int]:
    """Map each added token, which is encoded as a single token in any context, to its id."""
    added = json.loads(definition).get("added_tokens", [])
    return {token["content"].encode(): token["id"] for token in added}


class PreTokenizer:
    """Splits valid UTF-8 into pre-tokens, the units within which BPE merges are applied."""

    def __init__(self, added_vocab: dict[bytes, int]):
        longest_first = sorted(added_vocab, key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._known_kinds: dict[str, int] = {}

    def __call__(self, block: TextBlock) -> Tokens:
        data = block.data
        added_spans = self._added_spans(block)
        hard_boundaries = np.zeros(len(data) + 3, bool)
        hard_boundaries[block.bounds] = hard_boundaries[added_spans] = True
        byte_classes = self._kinds(data)
        split_mask = hard_boundaries.copy()
        split_mask[1 : len(data)] |= byte_classes[1:] != byte_classes[:-1]
        _split_whitespace(split_mask, hard_boundaries, data, byte_classes == _SPACE)
        _split_contractions(split_mask, hard_boundaries, data)
        for start, end in added_spans:
            split_mask[start + 1 : end] = False
        offsets = np.flatnonzero(split_mask)
        return Tokens(
            data, offsets[:-1], offsets[1:], np.searchsorted(offsets, block.bounds)
        )

    def _added_spans(self, block: TextBlock) -> np.ndarray:
        spans, bounds = [], block.bounds.tolist()
        if self._added.search(block.data):
            for start, end in zip(bounds, bounds[1:]):
                spans += [
                    match.span()
                    for match in self._added.finditer(block.data, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Label each byte with the class of the character it belongs to."""
        ascii_classes = bytes(self._kind(chr(byte)) for byte in range(128)).ljust(256)
        byte_classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
        lead_offsets = np.flatnonzero(data >= 0xC0)
        sizes = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
        encodings = uint64_windows(data)[lead_offsets].view(np.int64) & (
            (1 << 8 * sizes) - 1
        )
        distinct = np.unique(encodings)
        characters = (
            int(code).to_bytes(4, "little").rstrip(b"\0").decode() for code in distinct
        )
        char_classes = np.array(
            [self._kind(character) for character in characters], np.uint8
        )
        byte_classes[data >= 0x80] = np.repeat(
            char_classes[np.searchsorted(distinct, encodings)], sizes
        )
        return byte_classes

    def _kind(self, character: str) -> int:
        """Classify a character by probing the library, whose Unicode tables are authoritative."""
        if character not in self._known_kinds:
            split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
            samples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
            matches = (
                char_class
                for char_class, text in samples.items()
                if len(split(text + character)) == 1
            )
            self._known_kinds[character] = next(matches, _SPACE)
        return self._known_kinds[character]


def _split_whitespace(split_mask, hard_boundaries, data, whitespace_mask) -> None:
    """Split off the last whitespace character before a word, attaching it if it is a space."""
    word_starts = (
        np.flatnonzero(
            whitespace_mask[:-1]
            & ~whitespace_mask[1:]
            & ~hard_boundaries[1 : len(data)]
        )
        + 1
    )
    prev_offsets = word_starts - 1
    split_mask[word_starts] = data[prev_offsets] != ord(" ")
    while (continuations := np.flatnonzero(data[prev_offsets] & 0xC0 == 0x80)).size:
        prev_offsets[continuations] -= 1
    split_mask[prev_offsets] = True


def _split_contractions(split_mask, hard_boundaries, data) -> None:
    """Attach a contraction suffix to an apostrophe that starts a pre-token, then split after it."""
    apostrophes = np.flatnonzero(data == ord("'"))
    apostrophes = apostrophes[
        split_mask[apostrophes] & ~hard_boundaries[apostrophes + 1]
    ]
    lookahead = uint64_windows(data)[apostrophes + 1]
    for suffix in _CONTRACTIONS:
        has_suffix = lookahead % 256 ** len(suffix) == int.from_bytes(suffix, "little")
        matches = apostrophes[has_suffix & ~hard_boundaries[apostrophes + len(suffix)]]
        split_mask[matches + 1] = False
        split_mask[matches + 1 + len(suffix)] = True


class BpeEncoder:
    """Encodes pre-tokens as token ids. The tokenizer is loaded lazily by tasks that need it."""

    def __init__(self, definition: str, added_vocab: dict[bytes, int]):
        self._definition = definition
        self._added = {
            _bytes_to_unicode(np.frombuffer(text, np.uint8)): id
            for text, id in added_vocab.items()
        }

    @cached_property
    def _tokenize(self):
        return Tokenizer.from_str(self._definition).model.tokenize

    def counts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the number of BPE tokens in each pre-token."""
        words = _to_byte_level_strings(data, bounds)
        token_counts = (
            1 if word in self._added else len(self._tokenize(word)) for word in words
        )
        return np.fromiter(token_counts, np.int64, len(words))

    def ids(self, data: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Return the list of token ids for each pre-token."""
        ids, offsets = [], [0]
        for word in _to_byte_level_strings(data, bounds):
            if word in self._added:
                ids.append(self._added[word])
            else:
                ids += [token.id for token in self._tokenize(word)]
            offsets.append(len(ids))
        return list_array(pa.array(ids, pa.uint32()), offsets)


def _to_byte_level_strings(data: np.ndarray, bounds: np.ndarray) -> list[str]:
    text = _bytes_to_unicode(data)
    offsets = bounds.tolist()
    return [text[start:end] for start, end in zip(offsets, offsets[1:])]


def _bytes_to_unicode(data: np.ndarray) -> str:
    """Map each byte to its character in the byte-level vocabulary."""
    return _BYTE_TO_CODE_POINT[data].tobytes().decode("utf-16-le")
