import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabmine.llm.direct_codes import DirectCodes
from tabmine.llm.queries import WORD_TOKENIZER
from tabmine.llm.tasks import read_vocabulary_file
from tabmine.llm.token_files import read_tokens, lookup_tokens, write_tokens
from tabmine.llm.token_ids import TokenEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_token_ids,
    random_words,
    with_conflicting_columns,
)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def named_encoder(request):
    return request.param, TokenEncoder(read_vocabulary_file(request.param))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text()
        | st.text(" \n'sΣ1.!ÉßµT\u0301\u00a0e")
        | st.sampled_from(EDGE_CASE_TEXTS),
        max_size=4,
    )
)
def test_encode_matches_reference_tokenizer(named_encoder, texts):
    tokenizer_name, encoder = named_encoder
    ids, lengths = encoder.encode(pa.array(texts, pa.string()), end_id=2)
    assert [tokens.tolist() for tokens in np.split(ids, lengths.cumsum())[:-1]] == [
        reference_token_ids(text, 2, tokenizer_name) for text in texts
    ]


@pytest.mark.parametrize(
    ("vocabulary", "levels"), [(1, 1), (256, 1), (257, 2), (70_000, 3)]
)
def test_direct_codes_support_random_access(vocabulary, levels):
    rng = np.random.default_rng(0)
    ids = rng.permutation(
        np.append(np.arange(vocabulary), rng.zipf(1.3, 5_000) % vocabulary)
    )
    codes = DirectCodes.of(ids)
    positions = rng.permutation(len(ids))
    assert len(codes.levels) == levels
    assert np.array_equal(codes.at(positions), ids[positions])
    assert np.array_equal(codes.decoded(), ids)


def test_frequent_tokens_take_less_than_two_bytes():
    ids = 49_000 - np.random.default_rng(0).zipf(1.3, 100_000) % 49_000
    assert sum(
        array.nbytes for level in DirectCodes.of(ids).levels for array in level
    ) < 1.5 * len(ids)


def test_store_returns_edge_case_long_and_duplicate_rows_in_order(
    spark, at_scale, tmp_path
):
    long_text = " ".join(random_words(random.Random(0), 20_000))
    texts = [
        "without an id",
        *EDGE_CASE_TEXTS,
        long_text,
        "again",
        "again",
        "another text",
    ]
    doc_ids = [None, *range(-3, len(texts) - 7), 99, 99, 99]
    store_dir = str(tmp_path / "token store")
    write_tokens(
        with_conflicting_columns(
            create_documents_df(spark, texts[::-1], doc_ids[::-1])
        ),
        store_dir,
        WORD_TOKENIZER,
        end_id=2,
    )
    # Simulate a partial shard left by a task that failed mid-write.
    (tmp_path / "token store" / "shard-00000000-000000-lost.dac").write_bytes(b"TOKEN")

    expected = [reference_token_ids(text, 2) for text in texts]
    rows = sorted(read_tokens(spark, store_dir).collect(), key=lambda row: row.start)
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ] == list(zip(doc_ids, expected))
    assert [row.start + row.n_tokens for row in rows] == np.cumsum(
        list(map(len, expected))
    ).tolist()
    corpus = np.concatenate(expected).tolist()
    tokens_df = lookup_tokens(
        spark.range(-7, len(corpus) + 50, 7).toDF("position"), store_dir, stride=5_000
    )
    assert sorted(tokens_df.collect()) == list(enumerate(corpus))[::7]
    with pytest.raises(FileExistsError):
        write_tokens(
            create_documents_df(spark, ["more"]), store_dir, WORD_TOKENIZER, end_id=2
        )


def test_writer_rolls_over_when_shard_is_full(spark, tmp_path):
    docs_df = create_documents_df(spark, ["word " * 450_000] * 3, ids=[1, 1, 1])
    write_tokens(docs_df, str(tmp_path), WORD_TOKENIZER, end_id=2, shard_tokens=1_000)
    assert len(list(tmp_path.glob("*.dac"))) == 3
    assert sorted(
        row.start for row in read_tokens(spark, str(tmp_path)).drop("ids").collect()
    ) == [0, 450_001, 900_002]


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_tokens(
        create_documents_df(spark, []), str(tmp_path), WORD_TOKENIZER, end_id=2
    )
    assert read_tokens(spark, str(tmp_path)).isEmpty()
