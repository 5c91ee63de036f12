"""Text statistics (counts and ratios) as native Spark column expressions, with no UDFs or shuffles."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    ltrim,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tabmine.llm.documents import bind_once

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# The most common function words of English, French, German and Spanish.
STOP_WORDS = (
    *(
        "the",
        "of",
        "and",
        "to",
        "a",
        "in",
        "is",
        "that",
        "it",
        "for",
        "was",
        "with",
        "as",
        "be",
        "on",
        "have",
    ),
    *(
        "le",
        "la",
        "les",
        "de",
        "des",
        "du",
        "et",
        "un",
        "une",
        "en",
        "est",
        "que",
        "qui",
        "dans",
        "pour",
        "pas",
    ),
    *(
        "der",
        "die",
        "das",
        "und",
        "den",
        "von",
        "zu",
        "mit",
        "ist",
        "nicht",
        "ein",
        "eine",
        "auf",
        "für",
        "im",
        "sich",
    ),
    *(
        "el",
        "los",
        "las",
        "y",
        "del",
        "se",
        "por",
        "con",
        "una",
        "para",
        "es",
        "no",
        "al",
        "su",
        "lo",
        "como",
    ),
)
_REPEAT_WINDOW = 3

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "periods_per_word": ("n_periods", "n_words"),
    "commas_per_word": ("n_commas", "n_words"),
    "capitals_share": ("n_capital_words", "n_words"),
    "numbers_per_word": ("n_numbers", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


def split_words(text: Column) -> Column:
    """Split text into an array of words. Null yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def compute_text_counts(
    text: Column, measures: Iterable[str], stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Return a struct of the counts needed to compute ``measures``. Null text is treated as empty.

    Lines are split on line feeds, and blank lines are ignored. A duplicate line equals an earlier one, and a
    repeated word is part of a word trigram that occurs more than once in the text.
    """
    count_names = dict.fromkeys(
        count for name in measures for count in RATIOS.get(name, [name])
    )
    text = coalesce(text, lit(""))
    text_parts = struct(
        text.alias("text"),
        split_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )

    def build_counts(parts: Column) -> Column:
        definitions = _count_definitions(
            parts["text"], parts["words"], parts["lines"], stop_words
        )
        if unknown := count_names.keys() - definitions.keys():
            raise ValueError(
                f"Unknown measures {sorted(unknown)}; choose from {[*definitions, *RATIOS]}."
            )
        return struct(
            *(definitions[name]().cast("long").alias(name) for name in count_names)
        )

    return bind_once(text_parts, build_counts)


def measure(counts: Column, name: str) -> Column:
    """Return the named count or ratio. A ratio is 0 when its denominator is 0."""
    if name not in RATIOS:
        return counts[name]
    numerator, denominator = RATIOS[name]
    return counts[numerator] / greatest(counts[denominator], lit(1))


def _count_definitions(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> dict[str, Callable]:
    case_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )
    return {
        "n_words": lambda: size(words),
        "word_chars": lambda: F.length(concat_ws("", words)),
        "n_distinct_words": lambda: size(array_distinct(words)),
        "n_stop_words": lambda: size(
            F.filter(words, lambda word: word.isin(case_variants))
        ),
        "n_repeat_words": lambda: _count_repeated_words(words),
        "n_symbols": lambda: regexp_count(text, lit(f"[{SYMBOLS}]")),
        "n_exclamations": lambda: _count_occurrences(text, "!"),
        "n_periods": lambda: _count_occurrences(text, "."),
        "n_commas": lambda: _count_occurrences(text, ","),
        "n_capital_words": lambda: regexp_count(text, lit(r"\p{Lu}\p{Lu}+")),
        "n_numbers": lambda: regexp_count(text, lit("[0-9]+")),
        "n_lines": lambda: size(lines),
        "n_dup_lines": lambda: size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": lambda: size(
            F.filter(lines, lambda line: substring(ltrim(line), 1, 1).isin(*"-*•"))
        ),
        "n_ellipsis_lines": lambda: size(F.filter(lines, _ends_in_ellipsis)),
    }


def _count_occurrences(text: Column, character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(character)))


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A cheap sort on a 32-bit hash narrows the n-grams to a few candidates, which are then sorted and compared by text.
    """
    position_mask = 2**32 - 1

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW)]

    def pack_sort_key(start: Column) -> Column:
        return shiftleft(F.hash(*ngram_at(start)).cast("long"), 32) + start

    def resolve_ngram(sort_key: Column) -> Column:
        start = sort_key.bitwiseAND(position_mask).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("window"), start.alias("start")
        )

    def count_covered(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(_REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    sort_keys = transform(sequence(lit(0), size(words) - _REPEAT_WINDOW), pack_sort_key)
    candidates = _find_duplicates(sort_keys, lambda sort_key: shiftright(sort_key, 32))
    repeats = _find_duplicates(
        transform(candidates, resolve_ngram), lambda ngram: ngram["window"]
    )
    return when(
        size(words) > _REPEAT_WINDOW,
        bind_once(sort_array(repeats["start"]), count_covered),
    ).otherwise(0)


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. Values with equal keys must be adjacent when sorted."""

    def keep_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: key(x).isin(
                *(key(get(ordered, i + offset)) for offset in (-1, 1))
            ),
        )

    return bind_once(sort_array(values), keep_duplicates)
