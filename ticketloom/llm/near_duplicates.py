"""Detect exact and near-duplicate documents with DartMinHash and LSH banding.

Each document is represented as a multiset of shingles (word n-grams), ignoring ASCII case and
punctuation. Two documents match if they share an LSH bucket and their exact weighted Jaccard
similarity meets the threshold. Duplicate groups are the connected components of the match graph.

Buckets are never expanded into all candidate pairs. Exact duplicates are removed first. Each bucket
member is then compared with the bucket's most central document, which connects most of a true
group. In buckets that still contain several groups, members with too much unique text to match any
other are pruned. Only the remaining candidates are compared exhaustively, in tiles, and each tile
emits a spanning forest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnull,
    lit,
    sha2,
    struct,
    unhex,
)

from ticketloom.errors import InvalidInput
from ticketloom.kernels.batches import matrix_to_lists, run_starts
from ticketloom.kernels.forest import union_components
from ticketloom.llm import dart_minhash
from ticketloom.llm import symbols as sym
from ticketloom.llm.corpus import (
    Corpus,
    self_cleaning,
    store,
    text_udf,
    with_struct_fields,
)
from ticketloom.runtime import lookup
from ticketloom.similarity.components import connected_components

# Packed keys store the shingle hash in the low bits and the text index in the remaining high bits.
_HASH_BITS = 48


@dataclass(frozen=True)
class SimilarityConfig:
    """When two documents count as near duplicates, and how they are found.

    A pair at similarity s is missed with probability (1 - s ** band_size) ** bands. By default that
    is 6 in 100,000 at the threshold, and 3 in 10 million at 0.85.

    Attributes:
        threshold: The least weighted Jaccard similarity of a link.
        shingle_words: The words of a shingle. A shorter text is one shingle.
        bands: How many bands a signature has.
        band_size: The coordinates of a band.
        tile_shingles: The shingles on one side of a tile, where a text counts as at least 512.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    tile_shingles: int = 2**18

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise InvalidInput(
                f"need a threshold in (0, 1] and positive sizes, not {self}"
            )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, hash and count of each distinct shingle, sorted in that order."""
        words = sym.Words(texts, sym.LOWERCASE_ALNUM_TABLE)
        text_idx = words.owners()
        word_counts = words.counts()
        in_text = sym.within_text_mask(words.bounds, self.shingle_words)
        idx_parts = [text_idx[: len(in_text)][in_text]]
        hash_parts = [words.grams(self.shingle_words)[in_text]]
        for length in np.unique(
            word_counts[(word_counts > 0) & (word_counts < self.shingle_words)]
        ):
            idx_parts.append(np.flatnonzero(word_counts == length))
            hash_parts.append(words.grams(length)[words.bounds[idx_parts[-1]]])
        keys = np.concatenate(idx_parts).view(np.uint64) << _HASH_BITS
        keys = np.sort(keys | sym.mix(np.concatenate(hash_parts)) >> (64 - _HASH_BITS))
        starts = run_starts((keys >> 1).view(np.int64))
        text_idx, hashes = np.divmod(keys[starts], np.uint64(2**_HASH_BITS))
        return text_idx.view(np.int64), hashes >> 1, np.diff(starts, append=len(keys))

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count (``weight``) and LSH ``buckets`` (null if no words)."""
        text_idx, hashes, counts = self.shingles(texts)
        signature_size = self.bands * self.band_size
        signatures = dart_minhash.minhash_signatures(
            text_idx, sym.mix(hashes), counts, len(texts), signature_size
        )
        salted = sym.salt_hashes(signatures, np.arange(signature_size)).reshape(
            -1, self.bands, self.band_size
        )
        weights = np.bincount(text_idx, counts, len(texts)).astype(np.int64)
        buckets = matrix_to_lists(salted.sum(axis=2).view(np.int64))
        buckets = buckets.take(pa.array(np.arange(len(texts)), mask=weights == 0))
        return sym.struct_array(weight=weights, buckets=buckets)

    def listed(self, texts: pa.Array) -> pa.Array:
        """Return a list of distinct shingles and their counts for each text."""
        text_idx, hashes, counts = self.shingles(texts)
        entries = sym.struct_array(shingle=hashes.view(np.int64), count=counts)
        return sym.list_array(
            entries, np.searchsorted(text_idx, np.arange(len(texts) + 1))
        )

    def linked(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Return whether each pair ``(left[i], right[i])`` meets the similarity threshold."""
        text_idx, hashes, counts = self.shingles(pa.concat_arrays([left, right]))
        pair_idx = text_idx % len(left)
        keys = pair_idx.view(np.uint64) << _HASH_BITS | hashes
        right_start = np.searchsorted(text_idx, len(left))
        right_idx = sym.find(keys[right_start:], keys[:right_start])
        matched_idx = np.flatnonzero(right_idx >= 0)
        min_counts = np.minimum(
            counts[matched_idx], counts[right_start + right_idx[matched_idx]]
        )
        intersection = np.bincount(pair_idx[matched_idx], min_counts, len(left))
        return pa.array(
            self._enough(intersection, np.bincount(pair_idx, counts, len(left)))
        )

    def forest(self, tile: pa.Table) -> pa.Table:
        """Return the edges of a spanning forest over the groups that match within a tile.

        Every ``left`` row is compared with every ``right`` row. The n-th occurrence of a shingle is
        encoded as a separate binary feature, so a matrix product gives multiset intersection sizes.
        """
        texts = tile["text"].combine_chunks()
        group_ids = tile["group"].to_numpy()
        left, right = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right")
        )
        idx_parts, feature_parts = [], []
        for chunk in sym.chunks(texts):
            text_idx, hashes, counts = self.shingles(texts[chunk])
            shingle_idx, occurrence = sym.unroll(counts)
            idx_parts.append(text_idx[shingle_idx] + chunk.start)
            feature_parts.append(sym.salt_hashes(hashes[shingle_idx], occurrence))
        text_idx = np.concatenate(idx_parts)
        intersection = _count_overlaps(
            text_idx,
            sym.factorize(np.concatenate(feature_parts))[0],
            len(texts),
            left,
            right,
        )
        sizes = np.bincount(text_idx, minlength=len(texts))
        i, j = np.nonzero(self._enough(intersection, sizes[left, None] + sizes[right]))
        unique_groups, node_idx = np.unique(group_ids, return_inverse=True)
        roots = unique_groups[
            union_components(
                np.arange(len(unique_groups)), node_idx[left[i]], node_idx[right[j]]
            )
        ]
        return pa.table({"a": roots, "b": unique_groups}).filter(roots != unique_groups)

    def _enough(self, intersection: np.ndarray, total_weight: np.ndarray) -> np.ndarray:
        return (
            intersection / np.maximum(total_weight - intersection, 1) >= self.threshold
        )


def with_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Give each document the ``group_id`` of its near duplicates, and mark the one ``kept``.

    A group goes by the ``doc_id`` of its first document, the kept one, which is its smallest. Texts
    without words are grouped only with equal texts, null with empty. A repeated row is a copy like
    any other. Rows with a null or repeated id each get a result, no rows give no rows, and a result
    column replaces one of its name.
    """
    corpus = Corpus.of(docs)
    doc_ids = corpus.select("doc_id")
    duplicates = _find_duplicate_docs(corpus, similarity).join(
        doc_ids.toDF("group", "first_id"), "group"
    )
    groups = doc_ids.join(store(duplicates).frame, "doc", "left").withColumn(
        "kept", isnull("group")
    )
    return corpus.attach(
        groups.selectExpr("doc", "if(kept, doc_id, first_id) AS group_id", "kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``with_duplicate_groups`` flags as ``kept``, unchanged."""
    corpus = Corpus.of(docs)
    return corpus.without(_find_duplicate_docs(corpus, similarity))


@self_cleaning
def _find_duplicate_docs(corpus: Corpus, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(doc, group)`` for every document except the first in each group."""
    digest = unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")
    sketch = text_udf(similarity.sketch, "weight long, buckets array<long>")("text")
    sketches = store(
        with_struct_fields(corpus.select(digest, "text"), sketch).drop("text")
    ).frame

    digest_groups = sketches.groupBy("digest").agg(
        F.min("doc").alias("original"), count("*").alias("n")
    )
    exact_duplicates = sketches.join(
        lookup(digest_groups.where("n > 1")), "digest"
    ).where("doc != original")
    exact_duplicates = store(exact_duplicates.select("doc", "original"))

    distinct_sketches = sketches.join(exact_duplicates.lookup(), "doc", "left_anti")
    members = distinct_sketches.select(
        "doc", "weight", explode("buckets").alias("bucket")
    )
    groups = store(
        _connect_bucket_members(corpus, members, similarity)
        .toDF("doc", "group")
        .where("doc != group")
    )
    groups_by_original = groups.lookup().withColumnRenamed("doc", "original")
    exact_duplicate_groups = exact_duplicates.frame.join(
        groups_by_original, "original", "left"
    )
    return groups.frame.union(
        exact_duplicate_groups.select("doc", coalesce("group", "original"))
    )


def _connect_bucket_members(
    corpus: Corpus, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Match ``(doc, weight, bucket)`` rows within each bucket and return connected components."""
    bucket_sizes = lookup(
        members.groupBy("bucket").agg(count("*").alias("n")).where("n > 1")
    )
    candidates = store(members.join(bucket_sizes, "bucket")).frame
    # A group's source text has more bucket collisions with the other members than any copy does.
    collision_counts = lookup(candidates.groupBy("doc").agg(F.sum("n").alias("met")))
    leader_expr = expr("min_by(doc, (-met, doc)) AS leader")
    leaders = (
        candidates.join(collision_counts, "doc").groupBy("bucket").agg(leader_expr)
    )
    texts = store(
        corpus.select("text").join(collision_counts, "doc", "left_semi")
    ).frame

    def alias_texts(join_key: str) -> DataFrame:
        return texts.toDF(join_key, f"text_{join_key}").hint("merge")

    pairs = candidates.join(lookup(leaders), "bucket").where("doc != leader")
    pairs = pairs.selectExpr("leader AS a", "doc AS b").distinct()
    is_match = text_udf(similarity.linked, "boolean")("text_a", "text_b")
    edges = (
        pairs.join(alias_texts("b"), "b").join(alias_texts("a"), "a").where(is_match)
    )
    edges = store(edges.select("a", "b")).frame
    groups = connected_components(edges)

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        return similarity.forest(tile)

    # Skip two-member buckets, since their only pair has already been compared.
    remaining = candidates.where("n > 2").join(
        groups.toDF("doc", "group"), "doc", "left"
    )
    remaining = store(
        remaining.withColumn("group", coalesce("group", "doc")).drop("n")
    ).frame
    tiles = _assign_tiles(
        _prune_candidates(remaining, texts, similarity), similarity.tile_shingles
    )
    tile_edges = store(
        tiles.join(texts.hint("merge"), "doc")
        .select("group", "text", inline("tiles"))
        .groupBy("bucket", "row", "column")
        .applyInArrow(build_spanning_forest, "a long, b long")
    )
    return (
        connected_components(edges.union(tile_edges.frame))
        if tile_edges.rows
        else groups
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return members of multi-group buckets whose similarity upper bound meets the threshold.

    A shingle unique to one candidate lowers its similarity to every other candidate. This prunes
    the many texts that share only boilerplate, without any pairwise comparison.
    """
    bucket_stats = members.groupBy("bucket").agg(
        expr("min(group) != max(group) AS mixed"), F.min("weight").alias("lightest")
    )
    members = members.join(lookup(bucket_stats.where("mixed")), "bucket")
    shingle_counts = text_udf(
        similarity.listed, "array<struct<shingle: long, count: long>>"
    )("text")
    unique_shingle_weights = (
        texts.join(lookup(members.select("doc").distinct()), "doc", "left_semi")
        .select("doc", inline(shingle_counts))
        .groupBy("shingle")
        .agg(
            F.min("doc").alias("doc"),
            count("*").alias("texts"),
            F.sum("count").alias("count"),
        )
        .groupBy("doc")
        .agg(expr("sum(if(texts = 1, count, 0)) AS own"))
    )
    upper_bound = expr("(weight - own) / (own + greatest(weight - own, lightest))")
    member_stats = members.join(unique_shingle_weights, "doc", "left").fillna(
        {"own": 0}
    )
    candidates = member_stats.where(upper_bound >= similarity.threshold)
    return store(candidates.select("bucket", "doc", "group", "weight")).frame


def _assign_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Return each ``doc`` with its ``group`` and the ``tiles`` for its cross-group comparisons.

    The largest group in a bucket is already connected, so only the remaining documents need to be
    compared, with each other and with that group. Both sets are hash-partitioned into blocks, and
    each tile is a pair of blocks.
    """
    load = F.sum(greatest("weight", lit(512))).alias("load")
    block_counts = (
        members.groupBy("bucket", "group")
        .agg(load)
        .groupBy("bucket")
        .agg(F.max(struct("load", "group")).alias("main"), F.sum("load").alias("load"))
        .where("load > main.load")
        .select(
            "bucket",
            col("main.group").alias("main_group"),
            ceil((col("load") - col("main.load")) / tile_shingles).alias(
                "stray_blocks"
            ),
            ceil(col("main.load") / tile_shingles).alias("main_blocks"),
        )
    )
    block_sql = """if(group = main_group,
        stray_blocks + pmod(xxhash64(doc), main_blocks), pmod(xxhash64(doc), stray_blocks))"""
    tiles_sql = """transform(
        sequence(0, stray_blocks - 1 + if(group = main_group, 0, main_blocks)),
        other -> struct(bucket, least(block, other) AS row, greatest(block, other) AS column,
            block <= other AS left, block >= other AS right))"""
    return (
        members.join(lookup(block_counts), "bucket")
        .withColumn("block", expr(block_sql))
        .groupBy("doc")
        .agg(
            F.min("group").alias("group"),
            flatten(collect_list(expr(tiles_sql))).alias("tiles"),
        )
    )


def _count_overlaps(
    text_idx: np.ndarray,
    feature_idx: np.ndarray,
    num_texts: int,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Count the features shared by each pair of left and right texts."""
    is_shared = np.bincount(feature_idx) > 1
    is_shared &= (
        np.bincount(feature_idx[np.isin(text_idx, left)], minlength=len(is_shared)) > 0
    )
    mask = is_shared[feature_idx]
    compact_idx = (np.cumsum(is_shared) - 1)[feature_idx[mask]]
    feature_idx, text_idx = np.divmod(
        np.sort(compact_idx << 32 | text_idx[mask]), 2**32
    )
    overlaps = np.zeros((len(left), len(right)))
    block_width = 2048
    block_bounds = np.append(run_starts(feature_idx // block_width), len(feature_idx))
    for start, stop in zip(block_bounds[:-1], block_bounds[1:], strict=True):
        block = np.zeros(
            (num_texts, feature_idx[stop - 1] % block_width + 1), np.float32
        )
        block[text_idx[start:stop], feature_idx[start:stop] % block_width] = 1
        overlaps += block[left] @ block[right].T
    return overlaps
