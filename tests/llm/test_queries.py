import hashlib
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pandas as pd
import pytest

from tabmine.llm import queries, queries_sql
from tests.llm.support import (
    assert_contiguous_packing,
    collect_sorted_by_id,
    checksum,
    reference_token_ids,
    piece_library,
    get_test_data_dir,
)
from tests.support import assert_same_rows, to_pandas

SCALE_FACTOR = "sf0.01"
SQL_BY_QUERY = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.quality_verdicts: queries_sql.QUALITY_COUNTS,
    queries.texts_without_repeats: queries_sql.TEXTS_WITHOUT_REPEATS,
}


@pytest.fixture(scope="module")
def folder(request):
    return get_test_data_dir(request.config.getoption("--tables") or SCALE_FACTOR)


@pytest.fixture(scope="module")
def docs(folder):
    return pd.read_parquet(folder / "documents.parquet").sort_values(
        "doc_id", ignore_index=True
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, folder, query):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
        expected = conn.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_same_rows(
        query(spark, str(folder)).select(expected.column_names).toArrow(), expected
    )


def test_round_trip_digests_match_sentencepiece(spark, folder, docs):
    for text, row in zip(
        docs.text,
        collect_sorted_by_id(queries.piece_round_trips(spark, str(folder))),
        strict=True,
    ):
        ids = piece_library().encode(text or "", add_eos=True)
        assert row["n_tokens"] == len(ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        )
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(piece_library().decode(ids).encode()).hexdigest()
        )


def test_packed_pieces_cover_all_token_ids(spark, folder, docs):
    chunks = collect_sorted_by_id(queries.packed_pieces(spark, str(folder)))
    assert_contiguous_packing(chunks, 2048)
    assert sorted(
        (row["doc_id"], row["start"], row["ids_crc32"]) for row in chunks
    ) == [
        (doc_id, start, checksum(ids[start : start + 2048]))
        for doc_id, ids in zip(
            docs.doc_id, (reference_token_ids(text, 0) for text in docs.text)
        )
        for start in range(0, len(ids), 2048)
    ]


def test_stored_tokens_are_contiguous(spark, folder, docs):
    encoded = [reference_token_ids(text, 2) for text in docs.text]
    expected = zip(
        docs.doc_id,
        accumulate(map(len, encoded), initial=0),
        map(len, encoded),
        map(checksum, encoded),
    )
    assert sorted(queries.stored_tokens(spark, str(folder)).collect()) == list(expected)


def test_language_accuracy_on_held_out_documents(spark, folder, docs):
    predictions = to_pandas(queries.document_languages(spark, str(folder)), "doc_id")
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs.doc_id
    ]
    assert (predictions.lang_pred == docs.lang)[
        predictions.held_out & docs.lang.notna() & docs.text.notna()
    ].mean() > 0.97
    assert predictions.score.between(0, 1).all()


def test_quality_recall_per_class_on_held_out_documents(spark, folder, docs):
    predictions = to_pandas(queries.quality_scores(spark, str(folder)), "doc_id")
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in docs.doc_id
    ]
    assert np.array_equal(predictions.predicted, predictions.score >= 0.3)
    labels = pd.read_parquet(folder / "labels.parquet").dropna(subset="quality")
    held_out = predictions[predictions.held_out & docs.text.notna()].merge(labels)
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9
