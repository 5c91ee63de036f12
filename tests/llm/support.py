"""Synthetic documents and brute-force reference implementations of the corpus operators."""

import os
import re
import string
import zlib
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import combinations
from pathlib import Path

import numpy as np
import sentencepiece
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tabmine.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from tests.support import create_df_from_rows

# Synthetic edge cases: null and blank texts, unusual whitespace and scripts, and special token literals.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "  leading   and trailing  ",
    "It's 12,345 o'clock...\r\nNEXT line\n\n",
    "non\u00a0breaking\u2003spaces\x85and\x1cseparators\u2028too",
    "e\u0301 \u0301 ΟΔΟΣ İstanbul straße ǅ",
    "漢字かな 😀👩‍👩‍👧 \U0010ffff \ufffd \x00",
    "▁marks ▁▁ in▁side ▁",
    "<s> </s> <unk> <0x41> <|endoftext|> a<|startoftext|>b",
    "123 456 !!! ---",
    " " * 70 + "x" * 3_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "count",
    "rank",
    "end_rank",
    "start",
    "shard",
    "node",
    "digest",
    "others",
    "a.b",
    "_",
]


def create_documents_df(spark, texts, ids=None):
    return create_df_from_rows(
        spark,
        "doc_id long, text string",
        *zip(range(len(texts)) if ids is None else ids, texts),
    )


def with_conflicting_columns(df, *extra_names):
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMN_NAMES, *extra_names]}
    )


def assert_conflicting_columns_preserved(df):
    rows = df.toArrow().select(CONFLICTING_COLUMN_NAMES).to_pylist()
    assert rows and all(
        row == dict(zip(CONFLICTING_COLUMN_NAMES, CONFLICTING_COLUMN_NAMES))
        for row in rows
    )


def collect_sorted_by_id(df):
    """Collect the rows as dictionaries, sorted by ``doc_id`` with nulls first."""
    return df.toArrow().sort_by("doc_id", null_placement="at_start").to_pylist()


def random_words(rng, count, alphabet=string.ascii_lowercase, max_length=7):
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for _ in range(count)
    ]


def mutate_words(rng, words, n_mutations):
    mutated = list(words)
    for index in rng.sample(range(len(words)), min(n_mutations, len(words))):
        mutated[index] += str(rng.randrange(10**6))
    return mutated


def words_in(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def get_test_data_dir(scale):
    return Path(os.environ["TEST_DATA_DIR"]) / scale


@cache
def piece_library():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"]) / PIECE_MODEL)
    )


@cache
def token_library(name):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / name))


def reference_token_ids(text, end_id, name=WORD_TOKENIZER):
    return [
        *token_library(name).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def shingle_sets(texts, shingle_words):
    word_lists = [words_in((text or "").encode().lower().decode()) for text in texts]
    return [
        set(word_ngrams(words, min(shingle_words, len(words)))) if words else set()
        for words in word_lists
    ]


def jaccard_groups(texts, shingle_words, threshold):
    """Return each text's shingle count and the lowest text index in its connected component."""
    shingles = shingle_sets(texts, shingle_words)
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        intersection_size = len(shingles[a] & shingles[b])
        if intersection_size and intersection_size >= Fraction(threshold) * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return list(zip(map(len, shingles), groups))


def duplicate_word_positions(texts, size):
    """Return the word positions in each text that are covered by a previously seen n-gram."""
    seen = set()
    duplicate_positions = [set() for _ in texts]
    for positions, text in zip(duplicate_positions, texts):
        for start, ngram in enumerate(word_ngrams(words_in(text), size)):
            if ngram in seen:
                positions.update(range(start, start + size))
            seen.add(ngram)
    return duplicate_positions


def quality_counts(text):
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    ngrams = word_ngrams(words, 3)
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def count_best_fit_sequences(lengths, capacity):
    """Count the sequences needed by best-fit decreasing bin packing, placing one piece at a time."""
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        remaining = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if remaining < capacity:
            remaining_capacities.remove(remaining)
        remaining_capacities.append(remaining - length)
    return len(remaining_capacities)


def assert_contiguous_packing(pieces, capacity):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert sorted(sequence_lengths) == list(
        range(count_best_fit_sequences([piece["length"] for piece in pieces], capacity))
    )
    assert max(sequence_lengths.values(), default=0) <= capacity
