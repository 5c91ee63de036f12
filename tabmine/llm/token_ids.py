"""Encode Arrow batches of text as token ids with the ``tokenizers`` library."""

import json
import re
from array import array
from collections.abc import Callable
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tabmine.llm.tasks import broadcast_per_worker, read_vocabulary_file
from tabmine.llm.words import WordCache, Words, as_strings, unpack_binary

_WORDWISE_NORMALIZERS = {"NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents"}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_SPACING_PROBE = " It's  12\t3 ,\n.\v\fa é\r\n'd b "
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,;:!?#$%&*"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]{{0,4}})")


class TokenEncoder:
    """Produces the same ids as the underlying tokenizer, without adding special tokens.

    If the tokenizer discards whitespace and encodes each word independently, word encodings are cached. Otherwise
    each text is encoded in full.
    """

    def __init__(self, tokenizer_json: bytes):
        library = self._library = Tokenizer.from_buffer(tokenizer_json)
        library.no_truncation()
        library.no_padding()
        self._word_ids = None
        if _is_wordwise(library, json.loads(tokenizer_json)):
            self._word_ids = WordCache(
                partial(_encode_all, _build_word_encoder(library))
            )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the number of ids per text."""
        if self._word_ids:
            words = Words(texts)
            ids, word_offsets = unpack_binary(self._word_ids(words), "u4")
            offsets = word_offsets[words.bounds]
        else:
            ids, offsets = unpack_binary(
                _encode_all(
                    partial(_encode_with_tokenizer, self._library), as_strings(texts)
                ),
                "u4",
            )
        return (
            np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False),
            np.diff(offsets) + 1,
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], TokenEncoder]:
    """Broadcast the tokenizer and return a function that tasks call to get their worker's encoder."""
    return broadcast_per_worker(
        spark, read_vocabulary_file(tokenizer_file), TokenEncoder
    )


def _encode_all(
    encode: Callable[[str], bytes], texts: list[str]
) -> pa.LargeBinaryArray:
    return pa.array(list(map(encode, texts)), pa.large_binary())


def _encode_with_tokenizer(library: Tokenizer, text: str) -> bytes:
    return array("I", library.encode(text, add_special_tokens=False).ids).tobytes()


def _is_wordwise(library: Tokenizer, config: dict) -> bool:
    normalizer = config["normalizer"] or {"normalizers": []}
    steps = normalizer.get("normalizers", [normalizer])
    text_ids, *word_ids = (
        _encode_with_tokenizer(library, text)
        for text in [_SPACING_PROBE, *_SPACING_PROBE.split()]
    )
    return (
        all(
            step["type"] in _WORDWISE_NORMALIZERS or step == _COLLAPSE_WHITESPACE
            for step in steps
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
        and library.pre_tokenizer is not None
        and text_ids == b"".join(word_ids)
    )


def _build_word_encoder(library: Tokenizer) -> Callable[[str], bytes]:
    """Build a word encoder with a fast path for words made of Latin letters.

    Normalization and pre-tokenization dominate encoding time but do little for these words. The fast path normalizes
    them with a per-character translation table and calls the tokenizer's model directly. It is used only if it
    matches the full pipeline on probes covering every letter and no added token could occur inside such a word.
    """
    encode_full = partial(_encode_with_tokenizer, library)
    encode_punctuation = cache(encode_full)
    tokenize = library.model.tokenize
    normalize = library.normalizer.normalize_str if library.normalizer else str
    pre_tokenize = library.pre_tokenizer.pre_tokenize_str
    translation_table = [
        "".join(part for part, _ in pre_tokenize(normalize(chr(code))))
        for code in range(256)
    ]

    def encode_fast(word: str) -> bytes:
        if not (word_match := _PLAIN_WORD.fullmatch(word)):
            return encode_full(word)
        ids = [
            token.id for token in tokenize(word_match[1].translate(translation_table))
        ]
        return array("I", ids).tobytes() + encode_punctuation(word_match[2])

    probes = [
        _LETTERS,
        *(f"{letter}ea{letter}{mark}" for letter in _LETTERS for mark in _PUNCTUATION),
    ]
    added_token_chars = (
        set(token.content) for token in library.get_added_tokens_decoder().values()
    )
    ids_match = all(encode_fast(probe) == encode_full(probe) for probe in probes)
    return (
        encode_fast
        if ids_match
        and not any(chars <= {*_LETTERS, *_PUNCTUATION} for chars in added_token_chars)
        else encode_full
    )
