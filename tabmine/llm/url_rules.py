"""Allow or block URLs by host and path, using Bloom filter cascades to avoid a join with the rules.

A rule's key is its host followed by its path, and its *shape* is its host label count and path length. A URL has one
candidate key per shape, built from its host suffix and path prefix. The first cascade, whose universe is the
candidate keys of all pages, tests whether a key is a rule. The second, over the rules, tests whether a rule blocks.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    make_valid_utf8,
    raise_error,
    regexp_count,
    regexp_extract,
    struct,
    to_json,
    translate,
    when,
)

from tabmine.llm.bloom_cascade import Cascade, build_cascade, contains
from tabmine.llm.tasks import flat_map_batches, with_kernel_columns
from tabmine.llm.words import as_bytes, distinct
from tabmine.operators.summaries import collect_bounded

VERDICTS = ("allow", "block")
_URL_PARTS = r"://([^/?#]*)([^?#]*)"
# Host names have at most 127 labels, so this leaves room for paths of every length up to 8,192 characters.
_MAX_SHAPES = 2**20


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` based on each row's ``url``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. The longest rule takes precedence, with ties broken by the longer host, and
    ``block`` overrides ``allow`` for the same rule. Unmatched URLs get the ``default`` verdict.

    A URL that is null or has no ``://`` gets an empty host and path and matches no rule. A null rule path is treated
    as empty and matches every path. A rule with a missing host, an unknown verdict, or a non-empty path that does not
    start with ``/`` raises an error.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    rule_keys_df = _build_rule_keys(rules)
    shapes = collect_bounded(
        rule_keys_df.select("labels", "characters").distinct(),
        _MAX_SHAPES,
        "shapes of rules",
    )
    url = make_valid_utf8(coalesce("url", lit("")))
    host, path = (regexp_extract(url, _URL_PARTS, group) for group in (1, 2))
    parsed_df = pages.withColumns({"host": _ascii_lower(host), "path": path})

    def generate_candidates(hosts: pa.Array, paths: pa.Array) -> dict:
        return {
            "key": pa.concat_arrays(
                [
                    hosts[:0],
                    *(
                        keys.unique()
                        for keys, _ in _candidate_keys(hosts, paths, shapes)
                    ),
                ]
            )
        }

    universe_df = flat_map_batches(
        parsed_df, generate_candidates, "key string", "host", "path"
    )
    cascades = [
        build_cascade(rule_keys_df, universe_df),
        build_cascade(rule_keys_df.filter("verdict = 'block'"), rule_keys_df),
    ]
    broadcast_cascades = pages.sparkSession.sparkContext.broadcast(cascades)

    def match_rules(hosts: pa.Array, paths: pa.Array) -> dict:
        rule_cascade, block_cascade = broadcast_cascades.value
        best_priority = np.full(len(hosts), -1)
        best_keys = pa.nulls(len(hosts), hosts.type)
        for keys, priority in _candidate_keys(hosts, paths, shapes):
            is_better = _cascade_contains(rule_cascade, keys) & (
                priority > best_priority
            )
            best_keys = pc.if_else(is_better, keys, best_keys)
            best_priority = np.where(is_better, priority, best_priority)
        is_blocked = np.where(
            best_priority >= 0,
            _cascade_contains(block_cascade, best_keys),
            default == "block",
        )
        return {"rule": best_keys, "verdict": pc.if_else(is_blocked, "block", "allow")}

    return with_kernel_columns(
        parsed_df, match_rules, "rule string, verdict string", "host", "path"
    )


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid = (
        host.rlike(r"\A[^/?#]+\z")
        & ((path == "") | path.startswith("/"))
        & col("verdict").isin(*VERDICTS)
    )
    error = raise_error(
        concat(lit("Invalid URL rule "), to_json(struct("host", "path", "verdict")))
    )
    return rules.select(
        when(is_valid, concat(host, path)).otherwise(error).alias("key"),
        coalesce(regexp_count(host, lit(r"\.")) + 1, lit(1)).alias("labels"),
        length(path).alias("characters"),
        "verdict",
    )


def _candidate_keys(
    hosts: pa.Array, paths: pa.Array, shapes: pa.Table
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the URLs' candidate keys and priorities for each rule shape. Higher priorities take precedence."""
    dot = pa.scalar(".", hosts.type)
    empty = pa.scalar("", hosts.type)
    reversed_labels = pc.split_pattern(pc.utf8_reverse(hosts), ".")
    for shape in shapes.to_pylist():
        suffixes = pc.utf8_reverse(
            pc.binary_join(pc.list_slice(reversed_labels, 0, shape["labels"]), dot)
        )
        keys = pc.binary_join_element_wise(
            suffixes, pc.utf8_slice_codeunits(paths, 0, shape["characters"]), empty
        )
        key_lengths, host_lengths = (
            pc.utf8_length(part).to_numpy().astype(np.int64)
            for part in (keys, suffixes)
        )
        yield keys, key_lengths << 32 | host_lengths


def _cascade_contains(cascade: Cascade, keys: pa.Array) -> np.ndarray:
    unique_keys, inverse = distinct(as_bytes(keys))
    return contains(cascade, unique_keys)[inverse]


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
