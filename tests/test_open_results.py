"""Guarantees and error bounds for queries that have no exact expected output."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, crc32, expr, lit

from tests.brute_force import linkage
from tests.brute_force.expected import cluster_rows, scores, drop_singletons
from tests.brute_force.values import Row, group_by, program, strip, words
from tests.support import (
    assert_same_rows,
    assert_valid_embeddings,
    collect_rows,
    read_csv_output,
    read_part_files,
)
from ticketloom.errors import AuditFailed
from ticketloom.learning import duplicates, severity
from ticketloom.learning.centres import (
    VoronoiPartition,
    assign_themes,
    divide,
    df_to_matrix,
)
from ticketloom.learning.index import search_index
from ticketloom.learning.subwords import extract_subwords
from ticketloom.learning.text_encoder import SubwordEncoder, distil_encoder
from ticketloom.operators import embedding
from ticketloom.operators.verdicts import build_reviewed_pairs
from ticketloom.plans import analytics, cluster, embed, learn, search, streams, workflow
from ticketloom.plans.catalog import all_queries
from ticketloom.plans.common import read_aligned_issues
from ticketloom.similarity.pairs import estimate_similarity_quantiles
from ticketloom.sinks.editions import Table
from ticketloom.sources.tables import read_table


@pytest.fixture(params=["sample", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


def normalized_matrix(rows):
    matrix = np.array([row.embedding for row in rows])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def assert_quantile(population, estimate, quantile):
    assert np.mean(population < estimate - 1e-6) <= quantile + 0.005
    assert np.mean(population > estimate + 1e-6) <= 1 - quantile + 0.005


def test_embed_summaries(spark, tables, tmp_path):
    actual = sorted(collect_rows(embed.embed_summaries(spark, tables.folder, tmp_path)))
    assert_same_rows([row[:4] for row in actual], tables.sheet_summaries())
    assert_valid_embeddings([row[3] for row in actual], [row[4] for row in actual])
    assert {row[5] for row in actual} == {"HASHED-WORDS-64"}

    vectors = {row[3]: row[4] for row in actual if words(row[3])}
    tokens = [set(words(s)) for s in vectors]
    similarity = linkage.cosine_similarities([*vectors.values()])
    pairs = combinations(range(len(tokens)), 2)
    unrelated_scores = [similarity[i, j] for i, j in pairs if not tokens[i] & tokens[j]]
    assert np.mean(np.array(unrelated_scores) > 0.85) <= 0.01

    metadata = [(str(row[1]), row[2] or "", row[3]) for row in actual]
    assert read_csv_output(spark, tmp_path / "metadata_csv") == (
        "Source row,Key,Summary",
        metadata,
    )
    rejected = dict(
        collect_rows(Table(spark, tmp_path / "refused_sheets").read().drop("file_name"))
    )
    assert rejected == {
        file_id: "no_summary_column" if "Summary" in missing else "no_summary"
        for file_id, _, summaries, _, missing, *_ in tables.check_issue_csv()
        if not summaries
    }


def test_embeddings_are_independent_of_batch_size_and_streaming(spark, awkward):
    unbatched = sorted(
        collect_rows(embed.embed_summaries(spark, awkward.folder, batch_size=1))
    )
    assert (
        sorted(collect_rows(streams.stream_embed(spark, awkward.folder))) == unbatched
    )


def test_refresh_vectors(spark, tables, tmp_path):
    actual = sorted(collect_rows(embed.refresh_vectors(spark, tables.folder, tmp_path)))
    assert_same_rows([row[:4] for row in actual], tables.refresh_actions())
    refreshed = [row for row in actual if row[3] != "kept"]
    assert_valid_embeddings(
        [row[2] for row in refreshed], [row[4] for row in refreshed]
    )
    assert {row[5] for row in refreshed} == {"HASHED-WORDS-64"}
    for row in (row for row in actual if row[3] == "kept"):
        assert row[4:] == (tables.vectors_by_row[row[0]][0].embedding, "SEM-64")

    table = Table(spark, tmp_path / "issue_vectors")
    edition = table.current()
    rerun = sorted(collect_rows(embed.refresh_vectors(spark, tables.folder, tmp_path)))
    assert [row[4:] for row in rerun] == [row[4:] for row in actual]
    assert {row[3] for row in rerun if strip(row[1])} == {"kept"}
    assert table.current() == edition

    reencoded = sorted(
        collect_rows(embed.refresh_vectors(spark, tables.folder, one_encoder=True))
    )
    assert_valid_embeddings([row[2] for row in actual], [row[4] for row in reencoded])
    assert {row[5] for row in reencoded} == {"HASHED-WORDS-64"}


def test_pages_to_report(spark, tables, tmp_path):
    actual = sorted(
        collect_rows(workflow.pages_to_report(spark, tables.folder, tmp_path))
    )
    valid = [row for row in tables.ingest_multi() if strip(row[3]) and strip(row[4])]
    assert [row[:4] for row in actual] == [
        (r[0], strip(r[3]), program(r[11]), r[4]) for r in valid
    ]
    assert_valid_embeddings([row[3] for row in actual], [row[4] for row in actual])

    rows = [Row(id=r[0], key=r[1], program=r[2], embedding=r[4]) for r in actual]
    clusters = cluster_rows(rows, 0.85)
    listing = list(tables.listing(drop_singletons(clusters)))
    cluster_numbers = {cluster_id: number for _, number, cluster_id, *_ in listing}
    labels = [
        (r.id, c, cluster_numbers.get(c))
        for c, members in clusters.items()
        for r in members
    ]
    assert_same_rows([(row[0], *row[5:]) for row in actual], labels)
    report = "".join(read_part_files(spark, tmp_path / "report"))
    assert listing and report == tables.report(listing, "HASHED-WORDS-64")


def test_sheets_to_report(spark, tables, tmp_path):
    actual = collect_rows(workflow.sheets_to_report(spark, tables.folder, tmp_path))
    vectors = {
        row[:2]: row[4]
        for row in collect_rows(Table(spark, tmp_path / "issue_vectors").read())
    }
    valid_ids = {sheet[0] for sheet in tables.check_issue_csv() if not sheet[4]}
    rejected = Table(spark, tmp_path / "refused_sheets").read().collect()
    names = {file.file_id: file.file_name for file in tables.table("issue_csv_files")}
    assert {names[file_id] for file_id in names.keys() - valid_ids} <= {
        row.file_name for row in rejected
    }
    assert {file_id for file_id, _ in vectors} <= valid_ids
    rows = [
        Row(id=row_id, key=strip(r[2]), program=program(r[10]))
        | {"embedding": vectors[r[:2]]}
        for row_id, r in enumerate(
            sorted(r for r in tables.read_issue_csv() if r[0] in valid_ids)
        )
        if r[:2] in vectors and strip(r[2])
    ]
    listing = list(tables.listing(drop_singletons(cluster_rows(rows, 0.85))))
    assert_same_rows(actual, listing)
    report = "".join(read_part_files(spark, tmp_path / "report"))
    assert listing and report == tables.report(listing, "HASHED-WORDS-64")


def test_approx_similar_pairs(spark, tables, limits):
    with limits(task_rows=60):
        actual = collect_rows(search.approx_similar_pairs(spark, tables.folder))
    assert_same_rows(
        collect_rows(search.approx_similar_pairs(spark, tables.folder)), actual
    )
    exact_pairs = {pair[:2]: (*pair[:3], pair[5]) for pair in tables.similar_pairs()}
    actual_pairs = {pair[:2] for pair in actual}
    assert_same_rows(actual, [exact_pairs[pair] for pair in actual_pairs])
    assert len(actual) >= 0.95 * len(exact_pairs)
    assert actual_pairs >= {pair for pair, row in exact_pairs.items() if row[3] == 1}


def test_approx_clusters(spark, tables, limits):
    with limits(task_rows=60):
        actual = collect_rows(cluster.approx_clusters(spark, tables.folder))
    assert_same_rows(
        collect_rows(cluster.approx_clusters(spark, tables.folder)), actual
    )
    assert_same_rows(
        [row[:3] for row in actual], [(r.id, r.key, r.program) for r in tables.aligned]
    )
    labels = {row[0]: row[3] for row in actual}
    clusters = group_by(tables.aligned, lambda row: labels[row.id])
    for cluster_id, members in clusters.items():
        assert (
            cluster_id == members[0].id and len({row.program for row in members}) == 1
        )
        assert scores(members).min() > 0.85
    for duplicate_rows in group_by(
        tables.aligned, lambda row: (row.program, *row.embedding)
    ).values():
        assert len({labels[row.id] for row in duplicate_rows}) == 1
    assert len(actual) - len(clusters) >= 0.9 * (len(actual) - len(tables.defects))


def test_approx_complaint_search(spark, tables, tmp_path):
    actual = sorted(
        collect_rows(search.approx_complaint_search(spark, tables.folder, tmp_path))
    )
    hits = group_by(actual, lambda row: row[0])
    num_correct = 0
    assert len(hits) == len(tables.usable_complaints)
    similarity_matrix = scores(tables.usable_complaints, tables.aligned)
    for complaint, similarity in zip(tables.usable_complaints, similarity_matrix):
        exact_hits = {
            row.id: (-s, row.id, row.key) for row, s in zip(tables.aligned, similarity)
        }
        ranked = sorted({exact_hits[hit[2]] for hit in hits[complaint.id]})
        expected = [
            (complaint.id, n, *hit, -s) for n, (s, *hit) in enumerate(ranked, start=1)
        ]
        assert len(expected) == 5
        assert_same_rows(hits[complaint.id], expected)
        num_correct += sum(-s >= np.sort(similarity)[-5] for s, *_ in ranked)
    assert num_correct >= 0.9 * len(actual)

    worst_query = min(
        tables.usable_complaints, key=lambda complaint: hits[complaint.id][-1][-1]
    )
    query_df = spark.createDataFrame(
        [(worst_query.id, worst_query.embedding)], "id long, features array<float>"
    )
    assert_same_rows(
        collect_rows(search_index(query_df, tmp_path / "index", 5)),
        hits[worst_query.id],
    )


def test_approx_vehicle_counts(spark, tables):
    actual = sorted(collect_rows(analytics.approx_vehicle_counts(spark, tables.folder)))
    exact = sorted(tables.vehicle_counts())
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    for estimates, counts in zip(actual, exact):
        for estimate, count in zip(estimates[3:], counts[3:]):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def test_approx_similarity_quantiles(spark, tables):
    actual = collect_rows(search.approx_similarity_quantiles(spark, tables.folder))
    assert {row[0] for row in actual} == {
        p for p, rows in tables.by_program.items() if rows[1:]
    }
    for program_name, num_pairs, *estimates in actual:
        matrix = scores(tables.by_program[program_name])
        population = matrix[np.triu_indices(len(matrix), 1)]
        assert num_pairs == len(population)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            assert_quantile(population, estimate, quantile)


@pytest.mark.parametrize("task_rows", [10_000, 3_000])
def test_sampled_group_quantiles_are_within_tolerance(spark, limits, task_rows):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, 8))
    vectors = centroids[rng.zipf(1.5, 4200) % 30] + rng.normal(size=(4200, 8))
    rows = [(i, "g", vector) for i, vector in enumerate(vectors.tolist())]
    items = spark.createDataFrame(
        rows, "id bigint, program string, features array<float>"
    )
    with limits(task_rows=task_rows):
        actual = estimate_similarity_quantiles(
            items, ["program"], [0.1, 0.5, 0.9, 0.99]
        ).first()
    population = linkage.cosine_similarities(vectors)[np.triu_indices(4200, 1)]
    assert actual.pairs == len(population)
    for estimate, quantile in zip(actual.quantiles, [0.1, 0.5, 0.9, 0.99]):
        assert_quantile(population, estimate, quantile)


def test_search_by_text_approximates_held_out_vector_search(spark, sample, tmp_path):
    actual = collect_rows(
        search.search_by_text(spark, sample.folder, output_dir=tmp_path)
    )
    top_hits = {row[0]: row[2] for row in actual if row[1] == 1}
    assert set(top_hits) == {
        c.id
        for c in sample.complaints
        if strip(c.summary) and c.program in sample.by_program
    }
    issues = {row.id: row for row in sample.aligned}
    duplicate_ids = {
        alert[0] for alert in sample.stream_duplicate_alerts()
    }.intersection(top_hits)
    queries = [c for c in sample.usable_complaints if c.id in duplicate_ids]
    assert (
        np.mean([scores([c], [issues[top_hits[c.id]]])[0, 0] > 0.75 for c in queries])
        >= 0.9
    )
    exact_hits = {
        (hit[0], hit[2]) for hit in sample.complaint_search() if hit[0] in top_hits
    }
    assert len(exact_hits & {(hit[0], hit[2]) for hit in actual}) >= 0.63 * len(
        exact_hits
    )

    encoder = SubwordEncoder.of(Table(spark, tmp_path / "word_vectors").read())
    examples = {(row.summary or "", *row.embedding) for row in sample.aligned}
    counts = Counter(
        token
        for tokens in extract_subwords([text for text, *_ in examples])
        for token in tokens
    )
    assert set(encoder.parts.to_pylist()) == {
        token for token in counts if counts[token] > 1
    }
    queries_df = spark.createDataFrame(
        [(1, queries[0].summary), (2, "ประตู")], ["id", "summary"]
    )
    issues = read_aligned_issues(spark, sample.folder, "summary")
    results_df = search.run_text_search(queries_df, issues, encoder)
    assert set(collect_rows(results_df.select("id", "understood"))) == {
        (1, True),
        (2, False),
    }


def test_learned_encoder_predicts_held_out_vectors(spark, sample):
    issues = read_aligned_issues(spark, sample.folder, "summary")
    is_holdout = crc32("summary") % 5 == 0
    encoder = distil_encoder(issues.where(~is_holdout))
    holdout_df = (
        issues.where(is_holdout).selectExpr("summary", "embedding AS stored").distinct()
    )
    _, stored, predicted, _ = zip(*collect_rows(embedding.embed(holdout_df, encoder)))
    similarity = np.diag(linkage.cosine_similarities(predicted, stored))
    assert similarity.mean() > 0.7 and np.mean(similarity > 0.85) > 0.15


def test_embed_learned_model(spark, awkward):
    actual = collect_rows(embed.embed_learned_model(spark, awkward.folder))
    assert_same_rows([row[:4] for row in actual], awkward.sheet_summaries())
    assert_valid_embeddings([row[3] for row in actual], [row[4] for row in actual])
    (encoder_name,) = {row[5] for row in actual}
    untrained = distil_encoder(
        read_aligned_issues(spark, awkward.folder, "summary").limit(0)
    )
    assert (
        encoder_name.startswith("LEARNED-WORDS-64-") and encoder_name != untrained.name
    )


def test_learn_duplicates(spark, sample, tmp_path):
    actual = sorted(
        collect_rows(learn.learn_duplicates(spark, sample.folder, tmp_path))
    )
    reviewed_pairs = [(a.key, b.key, *rest) for a, b, *rest in sample.judged]
    assert_same_rows([row[:4] for row in actual], reviewed_pairs)
    label, fold, probability = (
        np.array([row[i] for row in actual], float) for i in (2, 4, 5)
    )
    assert (
        set(fold) == set(range(5)) and 0 <= probability.min() <= probability.max() <= 1
    )
    assert np.mean((probability - label) ** 2) <= 0.75 * label.var()
    assert_same_rows(collect_rows(learn.learn_duplicates(spark, sample.folder)), actual)

    model = Table(spark, tmp_path / "duplicate_model").read().first().asDict()
    issues = read_aligned_issues(spark, sample.folder, *duplicates.ISSUE_COLUMNS)
    pairs = build_reviewed_pairs(
        read_table(spark, sample.folder, "duplicate_reviews"), issues
    )
    squared_error = F.pow(
        duplicates.probability(model) - col("is_duplicate").cast("int"), 2
    )
    assert (
        duplicates.with_pair_features(pairs).agg(avg(squared_error)).first()[0]
        <= 0.75 * label.var()
    )


def test_duplicate_cross_validation_has_no_label_leakage(spark, awkward):
    issues = read_aligned_issues(spark, awkward.folder, *duplicates.ISSUE_COLUMNS)
    pairs = build_reviewed_pairs(
        read_table(spark, awkward.folder, "duplicate_reviews"), issues
    )
    before = duplicates.cross_validate(pairs)[0]
    flipped = pairs.join(before.select("key_a", "key_b", "fold"), ["key_a", "key_b"])
    flipped = flipped.withColumn(
        "is_duplicate", expr("is_duplicate != (fold = 0)")
    ).drop("fold")
    after = duplicates.cross_validate(flipped)[0]
    assert_same_rows(
        *(
            collect_rows(df.where("fold = 0").drop("is_duplicate"))
            for df in (before, after)
        )
    )


def test_five_single_class_pairs_fill_five_folds(spark, awkward):
    issues = read_aligned_issues(spark, awkward.folder, *duplicates.ISSUE_COLUMNS)
    pairs = build_reviewed_pairs(
        read_table(spark, awkward.folder, "duplicate_reviews"), issues
    )
    scored = duplicates.cross_validate(pairs.where("is_duplicate").limit(5))[
        0
    ].collect()
    assert sorted(row.fold for row in scored) == [0, 1, 2, 3, 4]
    assert all(0.5 < row.probability < 1 for row in scored)


def test_duplicate_training_raises_if_not_converged(spark, sample):
    issues = read_aligned_issues(spark, sample.folder, *duplicates.ISSUE_COLUMNS)
    pairs = build_reviewed_pairs(
        read_table(spark, sample.folder, "duplicate_reviews"), issues
    )
    with pytest.raises(AuditFailed, match="not settled"):
        duplicates.cross_validate(pairs, max_steps=1)


def test_learn_severity(spark, tables, tmp_path):
    actual = collect_rows(learn.learn_severity(spark, tables.folder, tmp_path))
    levels = ("Low", "Medium", "High", "Critical")
    with_summary = {row.source_row: row for row in tables.issues if strip(row.summary)}
    expected = [
        (row_id, r.severity if r.severity in levels else None)
        for row_id, r in with_summary.items()
    ]
    assert_same_rows([row[:2] for row in actual], expected)
    assert all(row[3] in levels and 0.25 <= row[4] <= 1 for row in actual)
    folds = {(strip(with_summary[row[0]].summary), row[2]) for row in actual}
    assert len(folds) == len({summary for summary, _ in folds})

    labelled = [row for row in actual if row[1]]
    if len(labelled) >= 1000:
        majority_baseline = max(Counter(row[1] for row in labelled).values()) / len(
            labelled
        )
        accuracy = np.mean([row[1] == row[3] for row in labelled])
        assert accuracy >= majority_baseline + 0.1
        assert abs(np.mean([row[4] for row in labelled]) - accuracy) < 0.15

    examples = severity.build_examples(read_table(spark, tables.folder, "issue_rows"))
    model = Table(spark, tmp_path / "severity_model").read()
    scored = severity.predict(examples.withColumn("fold", lit(severity.NO_FOLD)), model)
    assert scored.where("predicted = severity").count() >= sum(
        r[1] == r[3] for r in labelled
    )


def test_severity_cross_validation_has_no_label_leakage(spark, sample):
    examples = severity.build_examples(read_table(spark, sample.folder, "issue_rows"))
    relabelled = examples.withColumn("severity", expr("if(fold = 0, 'Low', severity)"))
    models = (severity.train(df).frame for df in (examples, relabelled))
    assert_same_rows(
        *(collect_rows(severity.predict(examples.where("fold = 0"), m)) for m in models)
    )


def test_learn_themes(spark, tables, limits, tmp_path):
    actual = sorted(collect_rows(learn.learn_themes(spark, tables.folder, tmp_path)))
    assert [row[:2] for row in actual] == [
        (row.id, row.program) for row in tables.aligned
    ]
    normalized = normalized_matrix(tables.aligned)
    theme = np.array([row[2] for row in actual]) - 1
    assert set(theme) == set(range(theme.max() + 1)) and 15 <= len(set(theme)) <= 20

    centroids = np.array(
        [normalized[theme == label].mean(axis=0) for label in sorted(set(theme))]
    )
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    assert np.allclose(
        [row[3] for row in actual],
        (normalized * centroids[theme]).sum(axis=1),
        atol=1e-9,
    )
    assert np.mean((normalized @ centroids.T).argmax(axis=1) == theme) >= 0.9
    assert len({(*vector, t) for vector, t in zip(normalized, theme)}) == len(
        np.unique(normalized, axis=0)
    )
    stored = VoronoiPartition.of(Table(spark, tmp_path / "theme_centres").read())
    assigned_df = assign_themes(read_aligned_issues(spark, tables.folder), stored)
    assert np.allclose(stored.centres, centroids)
    assert_same_rows(
        collect_rows(assigned_df.select("source_row", "theme_no")),
        [row[::2] for row in actual],
    )
    with limits(window_rows=1):
        assert sorted(collect_rows(learn.learn_themes(spark, tables.folder))) == actual


def test_theme_clustering_raises_if_not_converged(spark, sample):
    with pytest.raises(AuditFailed, match="not settled"):
        divide(read_aligned_issues(spark, sample.folder), 20, max_steps=1)


def test_compress_vectors(spark, tables, tmp_path):
    actual = sorted(
        collect_rows(learn.compress_vectors(spark, tables.folder, tmp_path))
    )
    assert [row[:2] for row in actual] == [(row.id, row.key) for row in tables.aligned]
    normalized = normalized_matrix(tables.aligned)
    components = df_to_matrix(Table(spark, tmp_path / "projection").read())
    reduced, retained = (np.array([row[i] for row in actual]) for i in (2, 3))
    assert np.allclose(components @ components.T, np.eye(32))
    assert np.allclose(reduced, normalized @ components.T, atol=1e-6)
    assert np.allclose(retained, np.square(reduced).sum(axis=1), atol=1e-6)
    optimal = np.square(np.linalg.svd(normalized, compute_uv=False)[:32]).sum() / len(
        normalized
    )
    assert retained.mean() == pytest.approx(optimal)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in all_queries()
        if name.startswith(("approx", "learn", "compress", "refresh"))
    ]
    + [
        "stream_embed",
        "search_by_text",
        "duplicates_by_text",
        "encoder_recall",
        "pages_to_report",
    ],
)
def test_empty_input_returns_no_rows(spark, empty, name):
    assert collect_rows(all_queries()[name](spark, empty.folder)) == []
