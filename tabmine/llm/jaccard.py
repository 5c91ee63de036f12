"""Near-duplicate document clustering with an exact Jaccard similarity join on word shingles.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Within each size band, group sets that share a parity sketch segment into a *bucket*. Prefix filtering keeps each
   set only in the buckets of its rarest segments, just enough to share a bucket with every match.
3. Verify each bucket's members against its pivot (the most typical member), which connects most near-duplicates.
4. If a bucket still spans several components, compare the members outside its largest component with the others by
   Hamming distance, in tiles of bounded size, and verify the remaining candidate pairs.

No match between components is missed, and pairs already in the same component are never enumerated. When all matching
pairs are requested, step 4 compares all members of a bucket. The joins on set digests, buckets and pivots are salted
to handle skew, since one cluster of duplicates may make up a large share of the corpus.
"""

import sys
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc,
    every,
    expr,
    lit,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from tabmine.kernels.arrow import to_ragged_array
from tabmine.llm.documents import deduplicate_by_id, filter_by_ids
from tabmine.llm.parity_sketches import (
    SEGMENT,
    ShingleSets,
    SizeBands,
    fold_to_common_width,
)
from tabmine.llm.repeated_keys import (
    SHARDED_SCHEMA,
    find_duplicate_records,
    shard_records,
    shard_count,
)
from tabmine.llm.tasks import flat_map_batches
from tabmine.operators.components import connected_components
from tabmine.operators.joins import lookup_join, salted_join
from tabmine.session import materialize_checkpoint, materialize_parquet

_TILE_ROWS = 1024
_TILE_SEGMENTS = 2**20
_PROPOSAL_GROWTH = 32


class SimilarPairs(NamedTuple):
    """Result of a similarity join. Documents with identical shingle sets are represented by their smallest id.

    ``pairs`` has the columns ``a``, ``b`` and ``similarity`` for each matching pair of representatives, with ``a < b``.
    ``membership`` maps each ``doc_id`` to its ``n_shingles`` and its ``representative``.
    """

    pairs: DataFrame
    membership: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id, n_links)``, counting duplicate pairs without enumerating them."""
        copy_counts = self.membership.groupBy(col("representative").alias("b")).agg(
            count("doc_id").alias("copies")
        )
        symmetric_edges = self.pairs.select("a", "b").union(self.pairs.select("b", "a"))
        neighbors = lookup_join(symmetric_edges, copy_counts, ["b"]).select(
            "a", "copies"
        )
        neighbors = neighbors.union(
            copy_counts.selectExpr("b", "greatest(copies - 1, 0)")
        ).toDF("node", "copies")
        degrees = neighbors.groupBy("node").agg(F.sum("copies").alias("n_links"))
        node_stats = degrees.join(
            connected_components(self.pairs.select("a", "b")), "node", "left"
        )
        return lookup_join(
            self.membership.withColumnRenamed("representative", "node"),
            node_stats,
            ["node"],
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, node) AS component_id",
            "n_links",
        )


class _Buckets(NamedTuple):
    """Per-document set sizes and digests, set representatives, bucket members, their shingles, and the size bands."""

    sizes: DataFrame
    firsts: DataFrame
    members: DataFrame
    sets: DataFrame
    bands: SizeBands


def similar_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)``, labelling each connected component with its smallest id.

    Two documents match if their shingle sets, after ASCII lowercasing, have a Jaccard similarity of at least
    ``threshold``. A text shorter than a shingle yields one shingle. Null texts and texts without words match nothing.
    Rows are deduplicated by id, keeping the greatest text. Rows with a null id match nothing and have a null
    component. Other columns are dropped. Shingles are compared by their 64-bit hashes.
    """
    sizes, representatives, members, sets, bands = _build_buckets(
        docs, shingle_words, threshold
    )
    components = materialize_checkpoint(
        representatives.join(_find_components(members, sets, bands), "node", "left")
    )
    return salted_join(sizes, components, ["digest"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "IF(doc_id IS NOT NULL, coalesce(component, node, doc_id), NULL) AS component_id",
    )


def similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> SimilarPairs:
    """Return all pairs of distinct shingle sets that match, as defined in ``similar_groups``, with their similarity.

    A document without words is its own representative, and a row with a null id has none; neither has matches.
    Exact duplicates add no pairs, but the output is quadratic in the number of distinct, mutually similar texts. If
    only the clusters are needed, ``similar_groups`` is therefore far cheaper.
    """
    sizes, representatives, members, sets, bands = _build_buckets(
        docs, shingle_words, threshold
    )
    empty_components = representatives.selectExpr("node", "node AS component").filter(
        lit(False)
    )
    candidates = _candidate_pairs(
        _build_tiles(members, empty_components), sets, bands, proposals=sys.maxsize
    ).select("a", "b")
    with_pivots = candidates.union(
        members.selectExpr("least(doc_id, pivot)", "greatest(doc_id, pivot)")
    )
    membership = lookup_join(sizes, representatives, ["digest"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "IF(doc_id IS NOT NULL, coalesce(node, doc_id), NULL) AS representative",
    )
    return SimilarPairs(
        materialize_parquet(_verify_pairs(with_pivots, sets, bands.threshold)),
        membership,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per ``similar_groups`` cluster, the one with the smallest id, plus all rows with a null id."""
    docs = deduplicate_by_id(docs)
    return filter_by_ids(
        docs,
        similar_groups(docs, shingle_words, threshold).filter("component_id != doc_id"),
        "anti",
    )


def _build_buckets(docs: DataFrame, shingle_words: int, threshold: float) -> _Buckets:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word."
        )
    texts = deduplicate_by_id(docs.selectExpr("BIGINT(doc_id) AS doc_id", "text"))

    def summarize_batch(batch: pa.Array, doc_ids: pa.Array) -> dict:
        sets = ShingleSets(batch, shingle_words)
        return {"doc_id": doc_ids, "n_shingles": sets.sizes, "digest": sets.digests()}

    sizes = materialize_checkpoint(
        flat_map_batches(
            texts,
            summarize_batch,
            "doc_id long, n_shingles long, digest binary",
            "text",
            "doc_id",
        )
    )
    representatives = (
        sizes.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"))
    )
    representatives = materialize_checkpoint(representatives.filter("node IS NOT NULL"))
    bands = SizeBands(Fraction(threshold).limit_denominator(10**6))
    segments = _shared_segments(
        texts, shingle_words, bands, sizes.agg(F.sum("n_shingles")).first()[0] or 0
    )
    members = _bucket_members(
        segments.join(representatives.selectExpr("node AS doc_id"), "doc_id", "semi")
    )
    return _Buckets(
        sizes,
        representatives,
        members,
        _checkpoint_shingle_sets(texts, members, shingle_words),
        bands,
    )


def _shared_segments(
    texts: DataFrame, shingle_words: int, bands: SizeBands, shingles: int
) -> DataFrame:
    num_shards = shard_count(
        texts.sparkSession, 2 * shingles * (bands.segments[-1] / bands.tops[-1])
    )

    def sketch_batch(batch: pa.Array, doc_ids: pa.Array) -> dict:
        return shard_records(
            bands.segment_records(
                ShingleSets(batch, shingle_words), doc_ids.to_numpy()
            ),
            num_shards,
        )

    sharded = flat_map_batches(
        texts.filter("doc_id IS NOT NULL"),
        sketch_batch,
        SHARDED_SCHEMA,
        "text",
        "doc_id",
    )
    return find_duplicate_records(sharded, SEGMENT, num_shards).select(*SEGMENT.names)


def _bucket_members(segments: DataFrame) -> DataFrame:
    """Return ``(key, doc_id, needed, pivot)`` for each non-pivot bucket member. Any two matching sets share a bucket.

    Uses prefix filtering: a set shares at least ``needed`` keys with any match. With keys ordered globally by
    ascending frequency, it can drop the last ``needed - 1`` and still retain the first shared key.
    """
    sketch_window = Window.partitionBy("doc_id", "is_guest")
    candidates = materialize_checkpoint(
        segments.withColumn("held", count("*").over(sketch_window))
        .filter("held >= needed")
        .drop("held")
    )
    # Skip buckets containing only guests (sets from the band below); those are compared in their own band.
    has_candidate_pair = (count("*") > 1) & ~every("is_guest")
    key_counts = (
        candidates.groupBy("key")
        .agg(when(has_candidate_pair, count("*")).alias("holders"))
        .dropna()
    )
    frequency_window = sketch_window.orderBy(desc("holders"), "key")
    unbounded_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = salted_join(
        candidates, materialize_checkpoint(key_counts), ["key"]
    ).withColumns(
        {
            "place": row_number().over(frequency_window),
            "typicality": F.sum("holders").over(unbounded_window),
        }
    )
    prefix_segments = materialize_checkpoint(
        ranked.filter("place >= needed").drop("holders", "place")
    )
    pivot_id = min_by("doc_id", struct(-col("typicality"), "doc_id"))
    pivots = (
        prefix_segments.groupBy("key")
        .agg(when(has_candidate_pair, pivot_id).alias("pivot"), *_membership_hash())
        .dropna()
    )
    distinct_buckets = pivots.groupBy("pivot", "one_half", "other_half").agg(
        F.min("key").alias("key")
    )
    members = salted_join(
        prefix_segments,
        materialize_checkpoint(distinct_buckets.select("key", "pivot")),
        ["key"],
    ).filter("doc_id != pivot")
    return materialize_checkpoint(members.select("key", "doc_id", "needed", "pivot"))


def _membership_hash() -> list[Column]:
    """Return a 128-bit hash of a bucket's members as two columns, used to deduplicate identical buckets."""
    return [
        bit_xor(xxhash64(lit(name), "doc_id")).alias(name)
        for name in ("one_half", "other_half")
    ]


def _checkpoint_shingle_sets(
    texts: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    def shingle_batch(batch: pa.Array, doc_ids: pa.Array) -> dict:
        sets = ShingleSets(batch, shingle_words)
        return {
            "doc_id": doc_ids,
            "shingles": to_ragged_array(sets.hashes.view(np.int64), sets.sizes),
            "bitmap": sets.bitmaps(),
        }

    member_texts = filter_by_ids(
        texts, members.selectExpr("explode(array(doc_id, pivot)) AS doc_id").distinct()
    )
    schema = "doc_id long, shingles array<long>, bitmap binary"
    return materialize_checkpoint(
        flat_map_batches(member_texts, shingle_batch, schema, "text", "doc_id")
    )


def _find_components(
    members: DataFrame, sets: DataFrame, bands: SizeBands
) -> DataFrame:
    """Return ``(node, component)`` for the sets that have a match.

    Each iteration takes only a member's nearest few candidates per tile, since one edge is enough to merge components.
    The candidate limit grows with each iteration until no candidate list is truncated.
    """
    edges = materialize_parquet(
        _verified(
            members.selectExpr("doc_id AS a", "pivot AS b"), sets, bands.threshold
        )
    )
    max_candidates = 1
    truncated = True
    while truncated:
        max_candidates *= _PROPOSAL_GROWTH
        components = materialize_checkpoint(connected_components(edges))
        candidates = materialize_checkpoint(
            _candidate_pairs(
                _build_tiles(members, components), sets, bands, max_candidates
            )
        )
        [truncated] = candidates.agg(F.max("held_back")).first()
        if truncated is None:
            return components
        known_edges = components.filter("node != component").toDF("a", "b")
        edges = materialize_parquet(
            known_edges.union(
                _verified(candidates.select("a", "b"), sets, bands.threshold)
            )
        )
    return connected_components(edges)


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    return _verify_pairs(pairs, sets, threshold).select("a", "b")


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(a, b, similarity)`` for the pairs that meet the threshold, checked with integer arithmetic."""
    numerator, denominator = threshold.as_integer_ratio()
    pairs = materialize_checkpoint(pairs.distinct())
    joined = salted_join(
        pairs, sets.selectExpr("doc_id AS a", "shingles AS one"), ["a"]
    )
    joined = salted_join(
        joined,
        sets.selectExpr("doc_id AS b", "shingles AS other"),
        ["b"],
        row_keys=pairs,
    )
    intersection_size = "size(array_intersect(one, other))"
    total_size = "(size(one) + size(other))"
    matches = joined.filter(
        f"{numerator + denominator}L * {intersection_size} >= {numerator}L * {total_size}"
    )
    return matches.selectExpr(
        "a",
        "b",
        f"{intersection_size} / ({total_size} - {intersection_size}) AS similarity",
    )


def _build_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Replicate members into tiles, pairing each probe (outside its bucket's largest component) with all others."""
    labelled = members.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = materialize_checkpoint(
        labelled.selectExpr(
            "key", "doc_id", "needed", "coalesce(component, doc_id) AS component"
        )
    )
    component_sizes = labelled.groupBy("key", "component").agg(
        count("*").alias("size"), F.max("needed").alias("needed")
    )
    # Longer documents have wider bitmaps, so fewer of them fit into a tile.
    tile_size = f"least({_TILE_ROWS}, ceil({_TILE_SEGMENTS} / max(needed)))"
    layouts = component_sizes.groupBy("key").agg(
        expr("max_by(component, size) AS largest"),
        expr(f"ceil((sum(size) - max(size)) / {tile_size}) AS asking_shards"),
        expr(f"ceil(sum(size) / {tile_size}) AS answering_shards"),
    )
    replicated = (
        salted_join(
            labelled,
            materialize_checkpoint(layouts.filter("asking_shards > 0")),
            ["key"],
        )
        .selectExpr(
            "*",
            "explode(IF(component = largest, array(FALSE), array(FALSE, TRUE))) AS asks",
        )
        .selectExpr(
            "*",
            "pmod(xxhash64(doc_id), IF(asks, asking_shards, answering_shards)) AS own",
            "explode(sequence(0, IF(asks, answering_shards, asking_shards) - 1)) AS other",
        )
    )
    tile_expr = "IF(asks, own, other) * answering_shards + IF(asks, other, own) AS tile"
    return replicated.selectExpr("key", tile_expr, "doc_id", "component", "asks")


def _candidate_pairs(
    tiles: DataFrame, sets: DataFrame, bands: SizeBands, proposals: int
) -> DataFrame:
    """Return ``(a, b, held_back)`` for cross-component pairs within the Hamming distance bound.

    Each probe keeps its nearest ``proposals`` candidates per tile; ``held_back`` flags tiles where any were dropped.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        ids, components, sizes, is_probe = (
            tile[name].to_numpy() for name in ("doc_id", "component", "size", "asks")
        )
        bitmaps = fold_to_common_width(tile["bitmap"].to_numpy().tolist())
        target_rows = np.flatnonzero(~is_probe)
        pairs = set()
        truncated = False
        for row in np.flatnonzero(is_probe):
            other_rows = target_rows[components[target_rows] != components[row]]
            distances = np.bitwise_count(bitmaps[other_rows] ^ bitmaps[row]).sum(
                axis=1, dtype=np.int64
            )
            distances = np.maximum(distances, np.abs(sizes[other_rows] - sizes[row]))
            excess = distances - bands.most_different(sizes[other_rows] + sizes[row])
            candidates = other_rows[excess <= 0][np.argsort(excess[excess <= 0])]
            truncated |= len(candidates) > proposals
            pairs.update(
                (min(ids[row], other_id), max(ids[row], other_id))
                for other_id in ids[candidates[:proposals]]
            )
        a, b = np.array(list(pairs), np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b, "held_back": np.full(len(a), truncated)})

    with_bitmaps = tiles.join(
        sets.selectExpr("doc_id", "BIGINT(size(shingles)) AS size", "bitmap"), "doc_id"
    )
    return with_bitmaps.groupBy("key", "tile").applyInArrow(
        compare_tile, "a long, b long, held_back boolean"
    )
