"""Tests for the pipeline stages that turn raw documents into a training mix."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.support import collect_by_id, run_duckdb_query, read_table_rows
from ticketloom.llm import queries, sql
from ticketloom.llm.corpus import store


@pytest.fixture(scope="module")
def stages(spark, data_dir):
    """Return each stage's input DataFrame keyed by stage name, plus the final output under ``mix``."""
    docs = queries.read(spark, data_dir, "documents")
    stage_inputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage_inputs[name], docs = docs, store(stage(spark, docs, data_dir)).frame
    return stage_inputs | {"mix": docs}


def test_filter_stages_drop_expected_documents_and_preserve_text(stages, data_dir):
    raw, non_toxic, deduplicated, decontaminated = (
        collect_by_id(df, "text") for df in list(stages.values())[:4]
    )
    assert (
        decontaminated.items() < deduplicated.items() < non_toxic.items() < raw.items()
    )
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        rows = [
            row for row in read_table_rows(data_dir, "labels") if row["toxic"] == label
        ]
        assert (
            np.mean([(row["doc_id"] in non_toxic) != label for row in rows])
            >= min_recall
        )
    assert deduplicated.keys() == set(brute_force.duplicate_groups(non_toxic).values())
    contaminated = {
        row[0]
        for row in run_duckdb_query(sql.BENCHMARK_CONTAMINATION, data_dir)
        if row[-1]
    }
    assert decontaminated.keys() == deduplicated.keys() - contaminated


def test_pii_stage_changes_only_texts_with_identifiers(stages):
    assert len({tuple(df.dtypes) for df in list(stages.values())[:-1]}) == 1
    before = collect_by_id(stages["pii"], "text")
    after = collect_by_id(stages["mixing"], "text", "n_chars")
    assert before.keys() == after.keys() and all(
        len(text) == n for text, n in after.values()
    )
    changed_ids = {doc_id for doc_id in before if before[doc_id] != after[doc_id][0]}
    assert {doc_id for doc_id in before if "@" in before[doc_id]} < changed_ids
    assert all(any(map(str.isdigit, before[doc_id])) for doc_id in changed_ids)


def test_run_returns_mix_of_filtered_documents(spark, data_dir, stages):
    texts = collect_by_id(stages["mixing"], "text")
    mix = corpus_pipeline.run(spark, data_dir).collect()
    assert Counter(mix) == Counter(stages["mix"].collect())
    assert all(texts[row.doc_id].startswith(row.text) for row in mix)
    assert all(row.n_chars == len(row.text) for row in mix)
    total_words = sum(
        len(brute_force.split_on_whitespace(text)) for text in texts.values()
    )
    assert sum(row.size for row in mix) == pytest.approx(total_words, rel=0.001)
    assert len({row.doc_id for row in mix}) < min(len(mix), len(texts))


@pytest.mark.parametrize(
    "report", [queries.license_findings, queries.pseudonymised_texts]
)
def test_scan_plans_have_no_python_udfs_or_shuffles(spark, data_dir, report, capsys):
    report(spark, data_dir).explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert not any(
        node in plan for node in ("Python", "Arrow", "Exchange", "from_json")
    )
