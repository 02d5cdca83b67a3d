"""Expected results for all deterministic queries, with one method per query."""

import math
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from functools import cached_property
from itertools import combinations

import numpy as np

from tests.brute_force import linkage
from tests.brute_force.tickets import Tickets
from tests.brute_force.values import (
    day,
    group_by,
    week_start,
    program,
    strip,
    usable,
    vin,
    words,
)


def scores(left, right=None):
    if not left or right == []:
        return np.empty((len(left), len(right or left)))
    return linkage.cosine_similarities(
        [r.embedding for r in left], right and [r.embedding for r in right]
    )


def cluster_rows(rows, threshold, similarity_fn=scores):
    """Map each cluster ID to its members, including singletons. ``rows`` must be sorted by ID."""
    clusters = {}
    for group in group_by(rows, lambda row: row.program).values():
        labels = linkage.labels(
            [row.id for row in group], similarity_fn(group), threshold
        )
        clusters |= group_by(group, lambda row, labels=labels: labels[row.id])
    return clusters


def drop_singletons(clusters):
    return {
        cluster: members for cluster, members in clusters.items() if len(members) > 1
    }


def rank_by_similarity(row, candidates):
    """Return ``(similarity, candidate)`` pairs in descending order of similarity."""
    if not candidates:
        return []
    return sorted(
        zip(scores([row], candidates)[0], candidates), key=lambda s: (-s[0], s[1].id)
    )


def vehicles(rows):
    return {vin(row.vin) for row in rows} - {""}


def is_open(row):
    return row.status not in ("Resolved", "Closed", "Rejected")


class ExpectedResults(Tickets):
    # Vectors

    @cached_property
    def vectors_by_row(self):
        return group_by(self.table("issue_vectors"), lambda vector: vector.source_row)

    def vector_faults(self):
        issues = {row.source_row: row for row in self.issues}
        for v in self.table("issue_vectors"):
            issue, values = issues.get(v.source_row), v.embedding or []
            n_vectors = (
                0 if v.source_row is None else len(self.vectors_by_row[v.source_row])
            )
            checks = {
                "bad_source_row": issue is None,
                "repeated_source_row": n_vectors > 1,
                "bad_shape": len(values) != 64,
                "not_finite": any(x is None or not math.isfinite(x) for x in values),
                "zero_vector": values and all(x == 0 for x in values),
                "stale_key": issue and (issue.issue_key or "") != (v.issue_key or ""),
                "empty_key": issue and not strip(issue.issue_key),
            }
            yield from (
                (v.vector_row, f, v.source_row)
                for f, failed in checks.items()
                if failed
            )

    @cached_property
    def aligned(self):
        invalid_ids = {fault[2] for fault in self.vector_faults()}
        return [
            row
            | {
                "id": row.source_row,
                "key": strip(row.issue_key),
                "program": program(row.program),
                "day": day(row.found_datetime),
                "embedding": self.vectors_by_row[row.source_row][0].embedding,
            }
            for row in self.issues
            if self.vectors_by_row[row.source_row] and row.source_row not in invalid_ids
        ]

    @cached_property
    def by_program(self):
        return dict(group_by(self.aligned, lambda row: row.program))

    def align_vectors(self):
        for row in self.aligned:
            norm = math.hypot(*row.embedding)
            yield row.id, row.key, row.program, [x / norm for x in row.embedding]

    colocate_vectors = align_vectors

    @cached_property
    def states(self):
        valid_ids = {row.id for row in self.aligned}

        def get_state(row):
            vectors = self.vectors_by_row[row.source_row]
            conditions = [
                not strip(row.summary),
                not vectors,
                row.source_row not in valid_ids,
            ]
            conditions += [
                bool(vectors) and strip(vectors[0].summary) != strip(row.summary),
                True,
            ]
            return conditions.index(True)

        return {row.source_row: get_state(row) for row in self.issues}

    def embedding_coverage(self):
        for name, rows in group_by(
            self.issues, lambda row: program(row.program)
        ).items():
            counts = Counter(self.states[row.source_row] for row in rows)
            embeddings = [
                v.embedding for row in rows for v in self.vectors_by_row[row.source_row]
            ]
            max_dim = max((len(e) for e in embeddings if e is not None), default=None)
            yield name, len(rows), *(counts[state] for state in range(5)), max_dim

    def refresh_actions(self):
        for row in self.issues:
            if state := self.states[row.source_row]:
                action = {1: "added", 4: "kept"}.get(state, "replaced")
                yield row.source_row, row.issue_key, strip(row.summary), action

    # Clusters

    @cached_property
    def defects(self):
        return cluster_rows(self.aligned, 0.85)

    @cached_property
    def clusters(self):
        return drop_singletons(self.defects)

    @staticmethod
    def listing(clusters):
        for name, program_clusters in sorted(
            group_by(clusters.values(), lambda c: c[0].program).items()
        ):
            ranked = sorted(
                (-len(c), [row.key for row in c], c[0].id) for c in program_clusters
            )
            for rank, (_, keys, cluster) in enumerate(ranked, start=1):
                yield name, rank, cluster, len(keys), ", ".join(keys)

    @staticmethod
    def report(listing, encoder):
        body = "".join(
            (f"\nProgram: {name}\n" if rank == 1 else "")
            + f"  Cluster {rank}: {keys}\n"
            for name, rank, _, _, keys in listing
        )
        title = f"{encoder} issue clusters by Program\nCosine similarity threshold: 0.8500\n"
        return title + (body or "\nNo multi-issue clusters found.\n")

    def cluster_issues(self):
        return self.listing(self.clusters)

    def cluster_report(self):
        return enumerate(
            self.report(self.cluster_issues(), "SEM-64").split("\n")[:-1], start=1
        )

    @staticmethod
    def _labels(clusters):
        return [
            (r.id, r.key, r.program, c, len(rows))
            for c, rows in clusters.items()
            for r in rows
        ]

    def cluster_labels(self):
        return self._labels(cluster_rows(self.aligned, 0.9))

    @staticmethod
    def _totals(rows, threshold):
        sizes = [
            len(members)
            for members in drop_singletons(cluster_rows(rows, threshold)).values()
        ]
        return len(sizes), sum(sizes), max(sizes, default=0)

    def cluster_totals(self):
        for name, rows in self.by_program.items():
            n_clusters, n_members, max_size = self._totals(rows, 0.85)
            yield name, len(rows), n_clusters, n_members, max_size, (
                n_members - n_clusters
            ) / len(rows)

    def threshold_sweep(self):
        for name, rows in self.by_program.items():
            yield from (
                (name, pct, *self._totals(rows, pct / 100)) for pct in (80, 85, 90, 95)
            )

    def merge_tree(self):
        for name, rows in self.by_program.items():
            for target_id, source_id, *rest in linkage.compute_merges(
                [r.id for r in rows], scores(rows), 0.8
            ):
                yield source_id, target_id, name, *rest

    def cluster_audit(self):
        for cluster, rows in self.clusters.items():
            matrix, index_pairs = scores(rows), combinations(range(len(rows)), 2)
            pairs = [(matrix[i, j], rows[i].id, rows[j].id) for i, j in index_pairs]
            min_score, a, b = min(pairs)
            mean_score = np.mean([pair[0] for pair in pairs])
            yield cluster, rows[0].program, len(
                pairs
            ), min_score, mean_score, a, b, True

    @cached_property
    def leaders(self):
        min_scores = {
            cluster: scores(rows).min(axis=1) for cluster, rows in self.clusters.items()
        }
        return {
            c: (self.clusters[c][s.argmax()], s.max()) for c, s in min_scores.items()
        }

    def cluster_representatives(self):
        for cluster, (row, min_score) in self.leaders.items():
            size = len(self.clusters[cluster])
            yield cluster, row.program, size, row.id, row.key, strip(
                row.summary
            ), min_score

    def cross_program_matches(self):
        representatives = [
            row | {"id": cluster} for cluster, (row, _) in self.leaders.items()
        ]
        for row in representatives:
            ranked = rank_by_similarity(
                row,
                [other for other in representatives if other.program != row.program],
            )
            if matched_programs := {
                other.program for score, other in ranked if score > 0.85
            }:
                score, best_match = ranked[0]
                yield row.id, row.program, len(
                    matched_programs
                ), best_match.id, best_match.program, score

    def misfiled_issues(self):
        for row, similarity in zip(self.aligned, scores(self.aligned)):
            matches = [
                (similarity[i], self.aligned[i])
                for i in np.flatnonzero(similarity > 0.85)
            ]
            matches = sorted(
                (-s, other.id, other) for s, other in matches if other is not row
            )
            programs = [other.program for *_, other in matches]
            if matches and row.program not in programs:
                neg_score, _, hit = matches[0]
                match_fields = (
                    hit.program,
                    hit.id,
                    hit.key,
                    -neg_score,
                    programs.count(hit.program),
                )
                yield row.id, row.key, row.program, *match_fields

    def similar_pairs(self):
        for name, rows in self.by_program.items():
            matrix = scores(rows)
            for i, j in zip(*np.nonzero(np.triu(matrix > 0.85, 1))):
                yield rows[i].id, rows[j].id, name, rows[i].key, rows[j].key, matrix[
                    i, j
                ]

    def related_groups(self):
        pairs = list(self.similar_pairs())
        degrees = Counter(node for pair in pairs for node in pair[:2])
        components = linkage.components(degrees, pairs)
        sizes = Counter(components.values())
        for r in (row for row in self.aligned if row.id in degrees):
            yield r.id, r.key, r.program, components[r.id], sizes[
                components[r.id]
            ], degrees[r.id]

    @cached_property
    def by_wording(self):
        def compute_lexical_similarity(rows):
            counts = [Counter(words(row.summary)) for row in rows]
            vocabulary = sorted(set().union(*counts))
            return linkage.cosine_similarities(
                [[count[word] for word in vocabulary] for count in counts]
            )

        rows = [
            r
            | {
                "id": r.source_row,
                "key": strip(r.issue_key),
                "program": program(r.program),
            }
            for r in self.issues
            if strip(r.issue_key) and words(r.summary)
        ]
        return cluster_rows(rows, 0.85, compute_lexical_similarity)

    def cluster_by_wording(self):
        return self._labels(drop_singletons(self.by_wording))

    def cluster_agreement(self):
        labels_a, labels_b = (
            {row.id: cluster for cluster, rows in clusters.items() for row in rows}
            for clusters in (self.defects, self.by_wording)
        )
        for name, rows in self.by_program.items():
            ids = [row.id for row in rows if row.id in labels_b]
            pairs = list(combinations(ids, 2))
            pairs_a, pairs_b = (
                {(i, j) for i, j in pairs if labels[i] == labels[j]}
                for labels in (labels_a, labels_b)
            )
            n_unchanged = len(
                set(ids) - {node for pair in pairs_a ^ pairs_b for node in pair}
            )
            expected_index = Fraction(len(pairs_a) * len(pairs_b), len(pairs) or 1)
            denominator = Fraction(len(pairs_a) + len(pairs_b), 2) - expected_index
            adjusted_rand = (
                float((len(pairs_a & pairs_b) - expected_index) / denominator)
                if denominator
                else 1.0
            )
            if ids:
                yield name, len(ids), len(pairs_a), len(pairs_b), len(
                    pairs_a & pairs_b
                ), n_unchanged, adjusted_rand

    def cluster_embeddings(self):
        rows = [
            r | {"id": r.vec_id, "program": r.label} for r in self.table("embeddings")
        ]
        rows = sorted(
            (row for row in rows if usable(row.embedding)), key=lambda row: row.id
        )
        for cluster, members in drop_singletons(cluster_rows(rows, 0.25)).items():
            yield cluster, members[0].label, len(members), ", ".join(
                str(m.id) for m in members
            )

    def update_clusters(self):
        old_rows = [
            row for row in self.aligned if row.day and row.day < date(2026, 4, 1)
        ]
        old_clusters = {
            c: {r.id for r in rows}
            for c, rows in drop_singletons(cluster_rows(old_rows, 0.85)).items()
        }
        for cluster, rows in self.clusters.items():
            current_ids = {row.id for row in rows}
            overlaps = sorted(
                (-len(current_ids & ids), c)
                for c, ids in old_clusters.items()
                if current_ids & ids
            )
            neg_overlap, previous = overlaps[0] if overlaps else (0, None)
            if previous is None:
                change = "new"
            elif len(overlaps) == 1 and old_clusters[previous] <= current_ids:
                change = "same" if old_clusters[previous] == current_ids else "grown"
            else:
                change = "regrouped"
            yield cluster, rows[0].program, len(rows), previous, -neg_overlap, change

    # Similarity search and complaints

    def nearest_issues(self):
        for row in self.aligned:
            candidates = [
                other for other in self.by_program[row.program] if other.key != row.key
            ]
            for rank, (score, hit) in enumerate(
                rank_by_similarity(row, candidates)[:5], start=1
            ):
                yield row.id, rank, hit.id, hit.key, score

    @cached_property
    def usable_complaints(self):
        return [
            complaint for complaint in self.complaints if usable(complaint.embedding)
        ]

    def complaint_search(self):
        for c in self.usable_complaints:
            hits = rank_by_similarity(c, self.by_program.get(c.program))[:5]
            yield from (
                (c.id, rank, hit.id, hit.key, s)
                for rank, (s, hit) in enumerate(hits, start=1)
            )

    def assign_complaints(self):
        defects = group_by(self.defects.values(), lambda members: members[0].program)
        for c in self.complaints:
            if not usable(c.embedding):
                yield c.id, "unusable", None, None
                continue
            score_by_id = {
                hit.id: s
                for s, hit in rank_by_similarity(c, self.by_program.get(c.program))
            }
            candidates = [
                (min(score_by_id[r.id] for r in rows), -rows[0].id)
                for rows in defects[c.program]
            ]
            score, neg_cluster_id = max(candidates, default=(0, 0))
            yield (
                (c.id, "assigned", -neg_cluster_id, score)
                if score > 0.85
                else (c.id, "new", None, None)
            )

    def complaint_clusters(self):
        for cluster, rows in drop_singletons(
            cluster_rows(self.usable_complaints, 0.85)
        ).items():
            timestamps = [row.reported_at for row in rows if row.reported_at]
            time_range = min(timestamps, default=None), max(timestamps, default=None)
            yield cluster, rows[0].program, rows[0].summary, len(rows), len(
                vehicles(rows)
            ), *time_range

    def escaped_defects(self):
        labels = {
            complaint_id: cluster
            for complaint_id, _, cluster, _ in self.assign_complaints()
        }
        by_cluster = group_by(
            self.usable_complaints, lambda complaint: labels[complaint.id]
        )
        by_origin = {
            "complaint": cluster_rows(by_cluster.pop(None, []), 0.85),
            "ticket": by_cluster,
        }
        ranked = sorted(
            (-len(vehicles(rows)), -len(rows), origin, defect, rows)
            for origin, defects in by_origin.items()
            for defect, rows in defects.items()
        )
        for name, entries in group_by(
            ranked, lambda entry: entry[-1][0].program
        ).items():
            for rank, (neg_vin_count, neg_count, origin, defect, rows) in enumerate(
                entries, start=1
            ):
                issues = self.defects[defect] if origin == "ticket" else []
                first_reported = min(
                    (row.reported_at for row in rows if row.reported_at), default=None
                )
                first_found = min((row.day for row in issues if row.day), default=None)
                lead_days = (
                    (first_reported.date() - first_found).days
                    if first_reported and first_found
                    else None
                )
                n_keys = len({row.key for row in issues})
                yield origin, defect, name, rank, n_keys, -neg_count, -neg_vin_count, first_reported, lead_days

    def stream_clusters(self):
        clusters = cluster_rows(self.usable_complaints, 0.85)
        return [
            (r.id, r.program, c, len(rows))
            for c, rows in clusters.items()
            for r in rows
        ]

    def stream_duplicate_alerts(self):
        for c in self.usable_complaints:
            if matches := [
                s
                for s in rank_by_similarity(c, self.by_program.get(c.program))
                if s[0] > 0.85
            ]:
                yield c.id, c.program, matches[0][1].id, matches[0][1].key, matches[0][
                    0
                ], len(matches)

    # Defects

    def recurring_defects(self):
        multi_vehicle_clusters = [
            rows for rows in self.clusters.values() if len(vehicles(rows)) > 1
        ]
        for name, clusters in group_by(
            multi_vehicle_clusters, lambda rows: rows[0].program
        ).items():
            ranked = sorted(
                (-len(vehicles(c)), -len({r.key for r in c}), c[0].id) for c in clusters
            )
            for rank, (neg_vin_count, neg_key_count, cluster) in enumerate(
                ranked, start=1
            ):
                dates = [row.day for row in self.clusters[cluster] if row.day]
                date_range = min(dates, default=None), max(dates, default=None)
                yield cluster, name, rank, -neg_vin_count, -neg_key_count, *date_range

    def rising_defects(self):
        for cluster, rows in self.clusters.items():
            week_keys = [(week_start(row.day), row.key) for row in rows if row.day]
            for week in {week for week, _ in week_keys}:
                n_current = len({key for w, key in week_keys if w == week})
                n_prior = len(
                    {
                        key
                        for w, key in week_keys
                        if week - timedelta(weeks=4) <= w < week
                    }
                )
                if n_current >= 3 and n_current > n_prior:
                    yield cluster, week, rows[
                        0
                    ].program, n_current, n_prior, week == min(week_keys)[0]

    def cluster_frs_lift(self):
        for cluster, rows in self.clusters.items():
            name = rows[0].program
            cluster_counts = Counter(row.frs for row in rows if strip(row.frs))
            program_counts = Counter(
                row.frs for row in self.by_program[name] if strip(row.frs)
            )
            for frs, n_members in cluster_counts.items():
                share = n_members / cluster_counts.total()
                baseline = program_counts[frs] / program_counts.total()
                yield cluster, frs, name, n_members, share, baseline, share / baseline

    def cluster_keywords(self):
        def count_doc_freqs(rows):
            return Counter(word for row in rows for word in set(words(row.summary)))

        freqs_by_program = {
            name: count_doc_freqs(rows) for name, rows in self.by_program.items()
        }
        for cluster, rows in self.clusters.items():
            n_docs, doc_freqs = (
                len(self.by_program[rows[0].program]),
                freqs_by_program[rows[0].program],
            )
            scored = [
                (-round(n * math.log(n_docs / doc_freqs[w]), 9), w, n)
                for w, n in count_doc_freqs(rows).items()
            ]
            for rank, (neg_score, word, n_members) in enumerate(
                sorted(scored)[:3], start=1
            ):
                yield cluster, rank, word, n_members, -neg_score

    def defect_cooccurrence(self):
        for name, clusters in group_by(
            self.clusters.values(), lambda rows: rows[0].program
        ).items():
            cluster_vins = {rows[0].id: vehicles(rows) for rows in clusters}
            for a, b in combinations(sorted(cluster_vins), 2):
                if (n_shared := len(cluster_vins[a] & cluster_vins[b])) > 1:
                    yield a, b, name, n_shared, n_shared / len(
                        cluster_vins[a] | cluster_vins[b]
                    )

    def vehicle_repeats(self):
        valid_rows = [row for row in self.aligned if row.day and vin(row.vin)]
        for (_, vehicle_id), rows in group_by(
            valid_rows, lambda row: (row.program, vin(row.vin))
        ).items():
            for row in rows:
                prior_issues = rank_by_similarity(
                    row, [r for r in rows if r.day < row.day and r.key != row.key]
                )
                if matches := [
                    (r.day, r.id, score, r.frs)
                    for score, r in prior_issues
                    if score > 0.85
                ]:
                    prior_date, prior_id, score, frs = max(matches)
                    same_frs = frs == row.frs if strip(frs) and strip(row.frs) else None
                    yield row.id, vehicle_id, prior_id, (
                        row.day - prior_date
                    ).days, score, same_frs

    def triage_queue(self):
        severity_rank = {"Critical": 0, "High": 1, "Medium": 2, "Low": 3}
        entries = []
        for cluster, rows in self.defects.items():
            if open_issues := [row for row in rows if is_open(row)]:
                most_severe = min(
                    open_issues, key=lambda row: severity_rank.get(row.severity, 4)
                )
                entries.append(
                    (
                        severity_rank.get(most_severe.severity, 4),
                        -len(open_issues),
                        cluster,
                        most_severe,
                    )
                )
        for name, queue in group_by(
            sorted(entries), lambda entry: entry[3].program
        ).items():
            for rank, (_, neg_count, cluster, most_severe) in enumerate(queue, start=1):
                yield cluster, name, rank, most_severe.key, most_severe.severity, -neg_count

    def returned_defects(self):
        for cluster, rows in self.clusters.items():
            resolved_issues = [
                row for row in rows if row.day and row.status in ("Resolved", "Closed")
            ]
            fixes = [(row.day, row.id, row.key) for row in resolved_issues]
            for row in (row for row in rows if row.day and is_open(row)):
                if prior_fixes := [
                    fix for fix in fixes if fix[0] < row.day and fix[2] != row.key
                ]:
                    prior_date, prior_id, prior_key = max(prior_fixes)
                    yield row.id, row.key, cluster, prior_id, prior_key, (
                        row.day - prior_date
                    ).days

    # Duplicate reviews

    @cached_property
    def judged(self):
        """Return ``(a, b, is_duplicate, similarity)`` per pair, using its latest non-null review."""
        first_by_key = {row.key: row for row in reversed(self.aligned)}
        latest_reviews = {}
        reviews = self.table("duplicate_reviews")
        for r in sorted(reviews, key=lambda r: (r.reviewed_at, r.review_id)):
            a, b = sorted((strip(r.key_a), strip(r.key_b)))
            if (
                r.is_duplicate is not None
                and a != b
                and a in first_by_key
                and b in first_by_key
            ):
                latest_reviews[a, b] = r.is_duplicate
        return [
            (
                first_by_key[a],
                first_by_key[b],
                is_duplicate,
                scores([first_by_key[a]], [first_by_key[b]])[0, 0],
            )
            for (a, b), is_duplicate in latest_reviews.items()
        ]

    def threshold_calibration(self):
        n_duplicates = sum(is_duplicate for _, _, is_duplicate, _ in self.judged)
        for percent in range(50, 100):
            flagged = [
                is_duplicate
                for _, _, is_duplicate, score in self.judged
                if score > percent / 100
            ]
            true_positives = sum(flagged)
            precision_recall = (
                true_positives / total if total else None
                for total in (len(flagged), n_duplicates)
            )
            yield percent, len(
                flagged
            ), true_positives, n_duplicates - true_positives, *precision_recall

    def confirmed_groups(self):
        pairs = [(a.id, b.id) for a, b, is_duplicate, _ in self.judged if is_duplicate]
        components = linkage.components(
            {node for pair in pairs for node in pair}, pairs
        )
        members = group_by(
            (r for r in self.aligned if r.id in components),
            lambda row: components[row.id],
        )
        for root_id, rows in members.items():
            n_programs = len({row.program for row in rows})
            min_score = scores(rows).min()
            is_valid_cluster = bool(n_programs == 1 and min_score + 1e-6 >= 0.85)
            yield root_id, rows[0].key, len(
                rows
            ), n_programs, min_score, is_valid_cluster

    def apply_reviews(self):
        reviews = [
            (a.id, b.id, is_duplicate)
            for a, b, is_duplicate, _ in self.judged
            if a.program == b.program
        ]
        components = linkage.components(
            [r.id for r in self.aligned], [review for review in reviews if review[2]]
        )

        def compute_constrained_similarity(rows):
            similarity = scores(rows)
            row_index = {row.id: i for i, row in enumerate(rows)}
            for a, b in (
                review[:2]
                for review in reviews
                if review[0] in row_index and not review[2]
            ):
                similarity[row_index[a], row_index[b]] = similarity[
                    row_index[b], row_index[a]
                ] = -1
            component_ids = np.array([components[row.id] for row in rows])
            return np.where(component_ids[:, None] == component_ids, 2, similarity)

        for cluster, rows in cluster_rows(
            self.aligned, 0.85, compute_constrained_similarity
        ).items():
            ids = {row.id for row in rows}
            n_conflicts = sum(
                a in ids and b in ids and not is_duplicate
                for a, b, is_duplicate in reviews
            )
            yield from (
                (r.id, r.key, r.program, cluster, len(rows), n_conflicts) for r in rows
            )

    def cluster_disagreements(self):
        labels = {
            row.id: cluster for cluster, rows in self.defects.items() for row in rows
        }
        for a, b, is_duplicate, score in self.judged:
            causes = {
                "wrongly_joined": not is_duplicate,
                "other_program": a.program != b.program,
                "not_similar": score <= 0.85,
                "split_by_linkage": True,
            }
            if is_duplicate != (labels[a.id] == labels[b.id]):
                yield a.key, b.key, labels[a.id], labels[b.id], score, max(
                    causes, key=causes.get
                )
