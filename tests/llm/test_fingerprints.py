import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from tabmine.llm.fingerprints import (
    affix_similarity,
    with_common_extensions,
    with_exact_affix_similarity,
    with_fingerprint,
)
from tabmine.llm.prefix_hashes import PrefixHashes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    create_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import create_df_from_rows

# The Thue-Morse sequence, whose halves collide under every polynomial hash modulo a power of two.
THUE_MORSE = "".join("\U0010ffff\U0010fffe"[i.bit_count() % 2] for i in range(2**14))


def test_spans_and_extensions_match_direct_string_comparison():
    texts = [*EDGE_CASE_TEXTS, THUE_MORSE]
    hashes = PrefixHashes(pa.array(texts))
    joined = "".join(filter(None, texts))
    rng = np.random.default_rng(0)
    left_starts = rng.integers(0, len(joined) // 2, 2_000)
    right_starts = left_starts + 3 * 2 ** rng.integers(0, 12, 2_000)
    expected = np.array(
        [
            len(commonprefix([joined[a:], joined[b:]]))
            for a, b in zip(left_starts, right_starts)
        ]
    )
    assert np.array_equal(
        hashes.common_extensions(left_starts, right_starts, len(joined) - right_starts),
        expected,
    )
    assert np.array_equal(
        hashes.spans_equal(left_starts, right_starts, np.full(2_000, 40)),
        expected >= 40,
    )
    assert not hashes.spans_equal(
        hashes.bounds[-2:-1], hashes.bounds[-2:-1] + 2**13, np.array([2**13])
    ).any()


def test_fingerprints_match_only_for_identical_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "\x00",
        "\x00\x00",
        THUE_MORSE * 20,
        THUE_MORSE * 10 + "x" + (THUE_MORSE * 10)[1:],
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts + texts[::-1], [None, 1] * len(texts)),
        "fingerprint",
    )
    rows = collect_sorted_by_id(with_fingerprint(docs))
    pairs = {(row["text"] or "", row["fingerprint"]) for row in rows}
    assert len(rows) == 2 * len(texts)
    assert (
        len(pairs)
        == len(dict(pairs))
        == len(set(dict(pairs).values()))
        == len(texts) - 1
    )
    assert max(len(fingerprint) for _, fingerprint in pairs) < 1_400
    assert_conflicting_columns_preserved(with_fingerprint(docs))
    assert not collect_sorted_by_id(with_fingerprint(create_documents_df(spark, [])))


def test_affix_similarity_is_close_lower_bound_on_exact_value(spark):
    text = " ".join(random_words(random.Random(0), 3_000))[:10_000]
    expected = {
        text: 1,
        "": 0,
        "?" * 9: 0,
        text[:5_000] + "?" * 5_000: 0.5,
        text[2_000:]: 0.8,
        text + "?" * 10_000: 0.5,
    }
    expected[text[:3_000] + "?" + text[3_001:]] = 0.9999
    pairs_df = create_df_from_rows(
        spark, "text string, other string", *((text, other) for other in expected)
    )
    fingerprints_df = with_fingerprint(
        with_fingerprint(pairs_df), "other", "other_fingerprint"
    )
    for other, actual in fingerprints_df.select(
        "other", affix_similarity(col("fingerprint"), col("other_fingerprint"))
    ).collect():
        assert expected[other] * 6 / 7 <= actual <= expected[other]
        assert (actual == 1) == (other == text)


def test_exact_affix_similarity_equals_common_prefix_and_suffix_ratio(spark):
    long_text = THUE_MORSE[:5_000]
    texts = [
        None,
        "",
        "aa",
        "aaa",
        "bañaña",
        "añaña",
        long_text,
        long_text[:1_234] + "?" + long_text[1_235:],
        long_text[777:],
    ]
    pairs_df = create_df_from_rows(
        spark, "a string, b string", *((a, b) for a in texts for b in texts)
    )
    for *pair, actual in with_exact_affix_similarity(pairs_df, "a", "b").collect():
        a, b = sorted((text or "" for text in pair), key=len)
        affix_length = len(commonprefix([a, b])) + len(commonprefix([a[::-1], b[::-1]]))
        assert actual == (min(affix_length, len(a)) / len(b) if b else 1)


def test_common_extensions_stop_at_end_of_either_text(spark):
    starts = [(1, 0), (3, 0), (0, 0), (5, 4), (6, 0), (-1, 0), (None, 0), (1, 99)]
    schema = "doc_id long, a string, b string, starts array<struct<i: int, j: int>>"
    pairs_df = create_df_from_rows(
        spark,
        schema,
        (0, "bañaña", "añañas", starts),
        (1, None, "x", [(0, 0)]),
        (2, "x", "x", None),
    )
    rows = collect_sorted_by_id(
        with_common_extensions(pairs_df.coalesce(1), "a", "b", "starts")
    )
    assert [row["extensions"] for row in rows] == [[5, 3, 0, 1, 0, 0, 0, 0], [0], []]
