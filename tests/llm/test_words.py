import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tabmine.llm import words
from tabmine.llm.words import WordCache, Words
from tests.llm.support import words_in

TEXTS_STRATEGY = st.lists(
    st.none()
    | st.text()
    | st.text("a\x00 \t\r\x1c")
    | st.text("ab", min_size=14, max_size=18)
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_hashes_are_equal_iff_words_are_equal(texts):
    actual = Words(pa.array(texts, pa.string()))
    expected = [word.encode() for text in texts for word in words_in(text)]
    assert actual.values().to_pylist() == expected
    assert actual.counts.tolist() == [len(words_in(text)) for text in texts]
    assert (
        len(set(expected))
        == len(set(actual.hashes()))
        == len(set(zip(expected, actual.hashes())))
    )


def test_word_cache_handles_slot_collisions_and_full_capacity(monkeypatch):
    monkeypatch.setattr(words, "_MEMO_SLOT_BITS", 2)
    monkeypatch.setattr(words, "_MEMO_BYTES", 500)
    cache = WordCache(
        lambda batch: pa.array([word[1:] for word in batch], pa.large_binary())
    )

    @settings(deadline=None)
    @given(TEXTS_STRATEGY)
    def check_cached_results(texts):
        actual = cache(Words(pa.array(texts, pa.string())))
        assert actual.to_pylist() == [
            word[1:].encode() for text in texts for word in words_in(text)
        ]

    check_cached_results()
