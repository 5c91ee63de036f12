"""Word-level language identification for texts that may switch languages.

A conditional random field labels the words of a text from their prefixes, suffixes, character n-grams and lexicon
entries, and from learned transitions between languages. Labels are only available at the document level, so the
training sequences are spliced from runs of words taken from different documents.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct

from tabmine.kernels.arrow import to_ragged_array
from tabmine.llm import crf
from tabmine.llm.tasks import broadcast_per_worker, with_kernel_columns
from tabmine.llm.words import (
    WordCache,
    Words,
    sizes_to_offsets,
    distinct,
    mix64,
    pack_binary,
    ranges,
    unpack_binary,
    window_hashes,
)
from tabmine.operators.summaries import collect_bounded

UNDETERMINED = "und"

_HASH_BITS = 18
_AFFIX_SIZES = (1, 2, 3, 4)
_NGRAM_SIZES = (1, 2, 3)
_MIN_LEXICON_COUNT = 3
_MEAN_RUN_WORDS = 24
_SEQUENCE_WORDS = 48
_BATCH_SEQUENCES = 64
_MIN_UPDATES = 100
_LATTICE_CELLS = 2**22
_LETTER_RUNS = regex.compile(r"\p{L}[\p{L}\p{M}]*")


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. The lexicon maps each known word to the index of the language in which it is most frequent."""

    languages: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``language_runs``, using only each row's full text.

        The score is the predicted language's expected share of the words that contain a letter; ties go to the first
        language in sorted order. A run is an end-exclusive span of words with the same most probable language. Null
        texts and texts without letters are labelled ``und`` with a score of 0 and no runs, as is every text if the
        model has no languages.
        """
        get_tagger = broadcast_per_worker(
            docs.sparkSession,
            vars(self),
            lambda fields: _Tagger(LanguageModel(**fields)),
        )
        schema = "lang_pred string, score double, language_runs array<struct<start: int, end: int, lang: string>>"
        slice_bytes = _LATTICE_CELLS // max(len(self.languages), 4)
        return with_kernel_columns(
            docs,
            lambda texts: get_tagger()(texts),
            schema,
            "text",
            slice_bytes=slice_bytes,
        )

    def keep(
        self,
        docs: DataFrame,
        min_score: float = 0.4,
        wanted: Sequence[str] | None = None,
    ) -> DataFrame:
        """Keep rows whose predicted language is in ``wanted`` (default: all known) and scores at least ``min_score``."""
        rows = docs.select("text", struct("*").alias("row"))
        is_wanted = col("lang_pred").isin(
            list(self.languages if wanted is None else wanted)
        )
        return (
            self.identify(rows)
            .filter(is_wanted & (col("score") >= min_score))
            .select("row.*")
        )


def fit_languages(
    docs: DataFrame,
    max_documents: int = 6_000,
    excerpt_chars: int = 600,
    max_languages: int = 250,
    seed: int = 0,
) -> LanguageModel:
    """Fit a language identification model on ``text`` and ``lang``, skipping rows where either is null.

    The model is fitted on a bounded sample: ``excerpt_chars`` characters at a random offset from each of at most
    ``max_documents`` documents, balanced across languages. Sampling uses a hash of the text, so it is independent of
    partitioning and duplicates count once. If there are no usable rows, the model has no languages.
    """
    sample = _sample_excerpts(
        docs.select("text", "lang").dropna(),
        max_documents,
        excerpt_chars,
        max_languages,
        seed,
    )
    words = Words(sample["excerpt"].combine_chunks())
    unique_words, word_ids = distinct(words.values())
    normalized = np.array(
        [_normalize_word(word.decode(errors="replace")) for word in unique_words],
        object,
    )
    forms, form_ids = np.unique(normalized, return_inverse=True)
    has_letter = (forms != "")[form_ids][word_ids]
    tokens = form_ids[word_ids][has_letter]
    languages, language_ids = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    observed_ids, labels = np.unique(
        np.repeat(language_ids, words.counts)[has_letter], return_inverse=True
    )
    if not len(tokens):
        return LanguageModel(
            [], {}, np.zeros((2**_HASH_BITS + 1, 1), np.float32), np.zeros((1, 1))
        )

    lexicon = _build_lexicon(forms, tokens, labels)
    features, counts = _extract_features(forms.tolist(), lexicon)
    starts = sizes_to_offsets(counts)[:-1]
    batches = (
        (
            features[ranges(starts[tokens[indices]], counts[tokens[indices]])],
            counts[tokens[indices]],
            labels[indices],
            lengths,
        )
        for indices, lengths in _generate_training_batches(
            labels, np.random.default_rng(seed)
        )
    )
    # Initialize the transitions from the language switch rate of the spliced sequences.
    transition_prior = np.eye(len(observed_ids)) * (_MEAN_RUN_WORDS - 1) + 1 / len(
        observed_ids
    )
    weights, transitions = crf.train(
        batches, 2**_HASH_BITS + 1 + len(observed_ids), np.log(transition_prior)
    )
    return LanguageModel(
        languages[observed_ids].tolist(), lexicon, weights, transitions
    )


class _Tagger:
    """Applies a model to batches of texts, caching word scores per worker."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._names = pa.array([*model.languages, UNDETERMINED], pa.string())
        self._word_scores = WordCache(self._scores)

    def __call__(self, texts: pa.Array) -> dict:
        words = Words(texts)
        scores, score_offsets = unpack_binary(self._word_scores(words), "f4")
        positions = np.flatnonzero(np.diff(score_offsets))
        lengths = np.diff(np.searchsorted(positions, words.bounds))
        transitions = self._model.transitions
        marginals = crf.Lattice(
            scores.reshape(-1, len(transitions)), lengths, transitions
        ).marginals()
        rows = np.repeat(np.arange(len(texts)), lengths)
        shares = np.array(
            [np.bincount(rows, column, len(texts)) for column in marginals.T]
        ) / np.maximum(lengths, 1)

        labels = marginals.argmax(axis=1)
        run_keys = rows * len(transitions) + labels
        run_starts = np.flatnonzero(np.diff(run_keys, prepend=-1))
        run_ends = np.flatnonzero(np.diff(run_keys, append=-1))
        word_offsets = (positions - words.bounds[rows]).astype(np.int32)
        runs = pa.StructArray.from_arrays(
            [
                word_offsets[run_starts],
                word_offsets[run_ends] + 1,
                self._names.take(labels[run_starts]),
            ],
            ["start", "end", "lang"],
        )
        return {
            "lang_pred": self._names.take(
                np.where(lengths > 0, shares.argmax(axis=0), len(self._names) - 1)
            ),
            "score": np.minimum(shares.max(axis=0), 1),
            "language_runs": to_ragged_array(
                runs, np.bincount(rows[run_starts], minlength=len(texts))
            ),
        }

    def _scores(self, words: list[str]) -> pa.LargeBinaryArray:
        """Compute emission scores per word. Words without letters get none and are excluded from the CRF chain."""
        forms = [
            _normalize_word(word) if self._model.languages else "" for word in words
        ]
        scores = crf.emission_scores(
            self._model.weights, *_extract_features(forms, self._model.lexicon)
        )
        has_letter = np.fromiter(map(bool, forms), bool)
        return pack_binary(
            scores[has_letter].ravel(), sizes_to_offsets(has_letter) * scores.shape[1]
        )


def _normalize_word(word: str) -> str:
    return (word if word.isalpha() else "".join(_LETTER_RUNS.findall(word))).lower()


def _extract_features(
    forms: list[str], lexicon: dict[str, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated feature indices of all word forms and the feature count of each form."""
    sizes = np.fromiter(map(len, forms), np.int64, len(forms))
    offsets = sizes_to_offsets(sizes)
    char_hashes = mix64(np.frombuffer("".join(forms).encode("utf-32-le"), "<u4"))
    templates = [(size, offsets[:-1], sizes >= size) for size in _AFFIX_SIZES]
    templates += [(size, offsets[1:] - size, sizes >= size) for size in _AFFIX_SIZES]
    templates += [
        (size, offsets[:-1], np.maximum(sizes - size + 1, 0)) for size in _NGRAM_SIZES
    ]
    counts = 1 + sum(occurrences for _, _, occurrences in templates)
    features = np.empty(counts.sum(), np.int32)
    write_offsets = sizes_to_offsets(counts)[:-1]
    features[write_offsets] = [
        2**_HASH_BITS + 1 + lexicon.get(form, -1) for form in forms
    ]
    ngrams = {
        size: window_hashes(char_hashes, size)
        for size in {*_AFFIX_SIZES, *_NGRAM_SIZES}
    }
    for template_id, (size, starts, occurrences) in enumerate(templates):
        hashes = mix64(
            ngrams[size][ranges(starts, occurrences)] + np.uint64(template_id)
        )
        features[ranges(write_offsets + 1, occurrences)] = hashes >> 64 - _HASH_BITS
        write_offsets += occurrences
    return features, counts


def _build_lexicon(
    forms: np.ndarray, tokens: np.ndarray, labels: np.ndarray
) -> dict[str, int]:
    totals = np.bincount(labels)
    pairs, counts = np.unique(tokens * len(totals) + labels, return_counts=True)
    form_ids, languages = np.divmod(pairs[counts >= _MIN_LEXICON_COUNT], len(totals))
    frequency_order = np.argsort(
        counts[counts >= _MIN_LEXICON_COUNT] / totals[languages], kind="stable"
    )
    return dict(
        zip(
            forms[form_ids[frequency_order]].tolist(),
            languages[frequency_order].tolist(),
        )
    )


def _generate_training_batches(
    labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of sequences built from shuffled runs of words, as word indices and sequence lengths."""
    batch_words = _SEQUENCE_WORDS * _BATCH_SEQUENCES
    updates = 0
    while updates < _MIN_UPDATES:
        starts = np.flatnonzero(
            (rng.random(len(labels)) < 1 / _MEAN_RUN_WORDS)
            | (np.diff(labels, prepend=-1) != 0)
        )
        order = rng.permutation(len(starts))
        shuffled = ranges(starts[order], np.diff(starts, append=len(labels))[order])
        for indices in np.split(
            shuffled, range(batch_words, len(shuffled), batch_words)
        ):
            yield indices, np.bincount(np.arange(len(indices)) // _SEQUENCE_WORDS)
            updates += 1


def _sample_excerpts(
    labelled: DataFrame,
    max_documents: int,
    excerpt_chars: int,
    max_languages: int,
    seed: int,
) -> pa.Table:
    language_counts = collect_bounded(
        labelled.groupBy("lang").count(), max_languages, "languages"
    )
    quota = max_documents / max(language_counts.num_rows, 1)
    with_sample_key = labelled.join(
        broadcast(labelled.sparkSession.createDataFrame(language_counts)), "lang"
    ).selectExpr(
        "lang",
        "text",
        f"pmod(xxhash64({seed}, text), {2**53}) / {2**53} * count AS place",
    )
    start = f"1 + INT(pmod(xxhash64({seed + 1}, text), greatest(length(text) - {excerpt_chars}, 0) + 1))"
    # Sample twice the quota to make up for duplicates and for languages with too few documents.
    excerpts = with_sample_key.filter(f"place < {2 * quota}").selectExpr(
        "place", "lang", f"substring(text, {start}, {excerpt_chars}) AS excerpt"
    )
    return excerpts.distinct().orderBy(*excerpts.columns).limit(max_documents).toArrow()
