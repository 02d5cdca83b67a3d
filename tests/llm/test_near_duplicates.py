"""DartMinHash signatures, and the groups of near duplicates that they find."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.support import collect_by_id, documents, prose, read_texts_by_id
from ticketloom.llm import queries
from ticketloom.llm.dart_minhash import minhash_signatures
from ticketloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    with_duplicate_groups,
)
from ticketloom.llm.symbols import mix


def compute_signatures(weights, n_hashes):
    set_ids, element_ids = np.nonzero(weights)
    return minhash_signatures(
        set_ids,
        mix(element_ids.astype(np.uint64)),
        weights[set_ids, element_ids],
        len(weights),
        n_hashes,
    )


@pytest.mark.parametrize(
    "elements, scale", [(1, 3.0), (5, 0.1), (40, 30.0), (3000, 1.0)]
)
def test_signatures_estimate_weighted_jaccard_similarity(elements, scale):
    weights = np.random.default_rng(elements).exponential(scale, (6, elements))
    weights[1] = 0.9 * weights[0]
    signatures = compute_signatures(weights, 2000)
    for other in range(1, 6):
        pair = weights[[0, other]]
        similarity = pair.min(axis=0).sum() / pair.max(axis=0).sum()
        assert np.mean(signatures[0] == signatures[other]) == pytest.approx(
            similarity, abs=0.045
        )


def test_signature_is_independent_of_other_sets_in_batch():
    weights = np.random.default_rng(1).poisson(0.4, (30, 200))
    assert (
        compute_signatures(weights, 64)[7] == compute_signatures(weights[7:8], 64)[0]
    ).all()


def test_lsh_bands_collide_at_threshold_and_rarely_at_low_similarity():
    rng, config = random.Random(1), SimilarityConfig()
    word_lists = [prose(rng, 104).split() for _ in range(400)]
    full_bands, threshold_bands, dissimilar_bands = (
        config.sketch(pa.array([" ".join(words[:count]) for words in word_lists]))
        .field(1)
        .tolist()
        for count in (104, 84, 24)
    )
    assert all(set(a) & set(b) for a, b in zip(full_bands, threshold_bands))
    assert sum(bool(set(a) & set(b)) for a, b in zip(full_bands, dissimilar_bands)) <= 4


def edited(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = prose(rng, 1)
    return " ".join(words)


# A small tile size splits every large bucket into several blocks.
@pytest.mark.parametrize("tile_shingles", [2**18, 2500])
def test_duplicate_groups_match_brute_force(spark, tile_shingles):
    rng = random.Random(2)
    texts = [None, "", "!!", "!!", "??", "Two words", "two, WORDS!", "two"]
    for _ in range(4):
        base = prose(rng, 150)
        texts += [edited(rng, base, rng.randrange(1, 5)) for _ in range(25)]
    chain = [prose(rng, 100)]
    for _ in range(30):
        chain.append(edited(rng, chain[-1], 2))
    texts += chain + texts[10:14] * 5 + ["go on " * count for count in (40, 45, 90)]
    rng.shuffle(texts)
    expected = brute_force.duplicate_groups(dict(enumerate(texts)))
    result = with_duplicate_groups(
        documents(spark, texts), SimilarityConfig(tile_shingles=tile_shingles)
    )
    assert collect_by_id(result, "group_id", "kept") == {
        doc_id: (g, g == doc_id) for doc_id, g in expected.items()
    }


def test_threshold_is_inclusive_and_first_document_is_kept(spark):
    words = prose(random.Random(3), 208).split()
    texts = [
        " ".join(part)
        for part in (words[:104], words[:84], words[104:], words[104:187])
    ]
    deduplicated = drop_near_duplicates(documents(spark, texts))
    assert collect_by_id(deduplicated, "text") == {
        doc_id: texts[doc_id] for doc_id in (0, 2, 3)
    }


def test_group_id_is_min_doc_id_with_null_and_duplicate_ids(spark):
    rows = [
        (100, "a b"),
        (200, "a b"),
        (None, "a b"),
        (300, "c"),
        (300, "c"),
        (None, "d"),
    ]
    grouped = with_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    actual = {(row.text, row.group_id) for row in grouped.collect()}
    assert actual == {("a b", 100), ("c", 300), ("d", None)}


def test_shared_boilerplate_does_not_trigger_tile_comparison(spark):
    class FailOnTileSearchConfig(SimilarityConfig):
        def forest(self, tile):
            raise AssertionError("a tile was searched")

    rng = random.Random(4)
    boilerplate = prose(rng, 160)
    docs = documents(
        spark, [f"{boilerplate} {prose(rng, 24, 10**9)}" for _ in range(2000)]
    )
    assert drop_near_duplicates(docs, FailOnTileSearchConfig()).count() == 2000


def test_near_duplicates_report_matches_brute_force(spark, data_dir):
    actual = collect_by_id(queries.near_duplicate_groups(spark, data_dir), "group_id")
    assert actual == brute_force.duplicate_groups(read_texts_by_id(data_dir))
