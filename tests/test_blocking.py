"""Tests that blocking strategies meet their recall guarantees and emit each pair once."""

import numpy as np

from tests.brute_force import linkage
from tests.support import collect_rows
from ticketloom.similarity.blocking import RANDOM_CELLS, RARE_WORDS
from ticketloom.similarity.pairs import (
    build_blocked_tiling,
    find_components_in_tiling,
    find_similar_pairs,
)
from ticketloom.similarity.tiles import build_all_pairs_tiling


def make_items_df(spark, features, element_type):
    rows = [(item_id, "g", list(values)) for item_id, values in enumerate(features)]
    return spark.createDataFrame(
        rows, f"id bigint, g string, features array<{element_type}>"
    ).checkpoint()


def collect_blocks(items_df, strategy):
    blocks_df = strategy.assign(items_df, ["g"], 0.85).select("id", "blocks")
    return {item_id: set(blocks) for item_id, blocks in collect_rows(blocks_df)}


def test_random_cells_retain_pairs_at_threshold_and_prune_most_others(spark):
    axes = np.linalg.qr(np.random.default_rng(1).normal(size=(4000, 64, 2))).Q
    similar_vectors = axes @ [0.85, np.sqrt(1 - 0.85**2)]
    vectors = [*axes[:, :, 0].tolist(), *similar_vectors.tolist()]
    blocks = collect_blocks(make_items_df(spark, vectors, "float"), RANDOM_CELLS)
    assert np.mean([bool(blocks[i] & blocks[i + 4000]) for i in range(4000)]) > 0.98
    assert np.mean([bool(blocks[i] & blocks[i + 1]) for i in range(3999)]) < 0.2


def test_rare_words_retain_all_pairs_above_threshold(spark):
    rng = np.random.default_rng(2)
    templates = rng.zipf(1.2, (100, 8)) % 300
    word_ids = np.column_stack(
        [templates[rng.integers(0, 100, 500)], rng.integers(0, 300, (500, 2))]
    )
    texts = [sorted(map(str, row)) for row in word_ids]
    blocks = collect_blocks(make_items_df(spark, texts, "string"), RARE_WORDS)
    is_similar = (
        linkage.cosine_similarities(
            [np.bincount(row, minlength=300) for row in word_ids]
        )
        > 0.85
    )
    assert is_similar.sum() > 1000
    assert all(blocks[a] & blocks[b] for a, b in np.argwhere(is_similar))


def test_near_duplicates_sharing_many_blocks_are_paired_once(spark):
    items_df = make_items_df(
        spark, np.random.default_rng(3).normal(1, 0.01, (300, 64)).tolist(), "float"
    )
    pairs = collect_rows(
        find_similar_pairs(items_df, ["g"], 0.85, RANDOM_CELLS).select("id_a", "id_b")
    )
    assert len(pairs) == len(set(pairs)) == 300 * 299 // 2


def test_templated_texts_are_scored_in_only_one_shared_block(spark, limits):
    texts = [[*"abcdefghijklmnopqrst", str(code)] for code in range(90)]
    items_df = make_items_df(spark, texts, "string").selectExpr("*", "1L AS weight")
    assert len(set.intersection(*collect_blocks(items_df, RARE_WORDS).values())) == 5
    with limits(task_rows=40):
        components_df = find_components_in_tiling(
            build_blocked_tiling(items_df, ["g"], 0.85, RARE_WORDS), 0.85
        )
    assert sorted(collect_rows(components_df)) == [
        (item_id, 0, 89) for item_id in range(90)
    ]


def test_text_tiles_are_sized_by_word_memory_usage(spark, limits):
    items_df = make_items_df(
        spark, [map(str, range(start, start + 60)) for start in range(600)], "string"
    )
    with limits(task_values=64 * 800):
        tiling = build_all_pairs_tiling(items_df, ["g"])
    assert (
        max(collect_rows(tiling.rows.groupBy(*tiling.keys).count().select("count")))[0]
        < 150
    )
