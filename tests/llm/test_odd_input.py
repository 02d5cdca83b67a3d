"""Tests for every operator and stage on nulls, duplicates, long texts, column collisions and empty input."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import DOCUMENTS_SCHEMA, sentencepiece_model_path, prose
from ticketloom.llm.decontamination import with_contamination
from ticketloom.llm.licenses import with_licenses
from ticketloom.llm.mixing import plan_mix
from ticketloom.llm.near_duplicates import with_duplicate_groups
from ticketloom.llm.outliers import with_outlier_verdicts
from ticketloom.llm.pseudonyms import pseudonymise
from ticketloom.llm.quality_ranking import fit_ranker, pairs_from_labels, with_quality
from ticketloom.llm.resampling import with_importance
from ticketloom.llm.sentence_pieces import SentencePieceModel, encode
from ticketloom.llm.suffix_arrays import remove_repeated_bytes
from ticketloom.llm.suffix_trees import remove_repeated_words
from ticketloom.llm.toxicity import fit_toxicity, with_toxicity

TEXT, OTHER, LONG = (
    prose(random.Random(n_words), n_words) for n_words in (80, 90, 300_000)
)
ROWS = {
    "first": (1, TEXT, "en", "web"),
    "same id": (1, OTHER, "en", "web"),
    "no id": (None, TEXT, None, None),
    "null": (-3, None, "en", None),
    "empty": (4, "", None, "web"),
    "long": (2**62, LONG, "en", "web"),
}
# Names that collide with the operators' intermediate columns or are awkward to reference.
EXTRA_COLUMNS = "doc _doc _DOC_ row group start name words _slice _place label draw a.b x0 value".split()


def make_labels_df(docs):
    return docs.sparkSession.createDataFrame(
        [(1, 0), (2**62, 1), (4, 1)], "doc_id long, label int"
    )


def rank(docs):
    return with_quality(
        docs, fit_ranker(docs, pairs_from_labels(make_labels_df(docs))), drop_share=0
    )


def contaminate(docs):
    items = docs.sparkSession.createDataFrame([(7, TEXT)], "item_id long, text string")
    return with_contamination(docs, items)


def weigh(docs):
    return with_importance(
        docs, docs.sparkSession.createDataFrame([(TEXT,)], "text string")
    )


# Each entry is (operator, output column to check, expected values keyed by case name in ROWS).
OPERATORS = {
    "quality": (rank, "kept", dict.fromkeys(ROWS, True)),
    "toxicity": (
        lambda docs: with_toxicity(docs, fit_toxicity(docs, make_labels_df(docs))),
        "toxic",
        {"same id": False, "null": False, "empty": False, "long": True},
    ),
    "near duplicates": (
        with_duplicate_groups,
        "kept",
        {"same id": True, "no id": False, "null": True, "empty": False, "long": True},
    ),
    "licenses": (
        with_licenses,
        "n_words",
        {"no id": 80, "null": 0, "empty": 0, "long": 300_000},
    ),
    "contamination": (
        contaminate,
        "n_hit",
        {"first": 80, "same id": 0, "no id": 80, "null": 0},
    ),
    "bytes": (
        remove_repeated_bytes,
        "text",
        {"same id": OTHER, "no id": "", "null": "", "long": LONG},
    ),
    "outliers": (
        with_outlier_verdicts,
        "kept",
        {"no id": True, "null": False, "long": True},
    ),
    "pseudonyms": (
        lambda docs: pseudonymise(docs, "key"),
        "text",
        {"null": None, "long": LONG},
    ),
    "mixing": (
        lambda docs: plan_mix(docs, (1,)),
        "taken",
        {"no id": 240, "null": 0, "empty": 0},
    ),
    "words": (
        remove_repeated_words,
        "text",
        {"same id": OTHER, "no id": "", "null": "", "long": LONG},
    ),
    "pieces": (
        lambda docs: encode(docs, SentencePieceModel.load(sentencepiece_model_path())),
        "ids",
        {"null": [], "empty": []},
    ),
    "importance": (
        weigh,
        "n_features",
        {"no id": 80, "null": 0, "empty": 0, "long": 300_000},
    ),
}


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(*ROWS[name], name) for name in ["first", *ROWS]]
    docs = spark.createDataFrame(rows, f"{DOCUMENTS_SCHEMA}, case string")
    return docs.select(
        "*", *(lit("extra").alias(name) for name in EXTRA_COLUMNS)
    ).checkpoint()


@pytest.fixture(scope="module")
def results(odd):
    """Run the operators concurrently on edge-case and empty input, yielding futures of (dtypes, rows)."""

    def run_operator(operator, column, df):
        input_df = (
            df if column == "text" else df.withColumn(column.upper(), lit("stale"))
        )
        result = operator(input_df)
        return result.dtypes, result.collect()

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: [
                pool.submit(run_operator, operator, column, df)
                for df in (odd, odd.limit(0))
            ]
            for name, (operator, column, _) in OPERATORS.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_computes_output_and_preserves_rows_and_other_columns(results, name):
    _, column, expected = OPERATORS[name]
    dtypes, rows = results[name][0].result()
    assert sorted(row.case for row in rows) == sorted(["first", *ROWS])
    assert [col_name for col_name, _ in dtypes if col_name.lower() == column] == [
        column
    ]
    for row in rows:
        assert (row.doc_id, row.lang, row.source) == (
            ROWS[row.case][0],
            *ROWS[row.case][2:],
        )
        assert all(row[col_name] == "extra" for col_name in EXTRA_COLUMNS)
        assert row.case not in expected or row[column] == expected[row.case], row.case


@pytest.mark.parametrize("name", ["near duplicates", "bytes", "words"])
def test_identical_rows_are_treated_as_duplicates(results, name):
    rows = results[name][0].result()[1]
    column = OPERATORS[name][1]
    assert sorted(bool(row[column]) for row in rows if row.case == "first") == [
        False,
        True,
    ]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result_with_same_schema(results, name):
    assert results[name][1].result() == (results[name][0].result()[0], [])


@pytest.mark.parametrize("rows", [7, 0])
def test_chained_stages_handle_edge_cases(spark, odd, data_dir, rows):
    docs = odd.withColumns({"n_chars": lit(None).cast("long"), "kept": lit(1)}).limit(
        rows
    )
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(spark, docs, data_dir).checkpoint()
    assert {row.case for row in docs.collect()} == (
        {"first", "same id", "long"} if rows else set()
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_in_isolation(spark, odd, data_dir, name, stage):
    input_df = odd.withColumns(
        dict.fromkeys(["epoch", "size", "n_chars"], lit("stale"))
    )
    rows = stage(spark, input_df, data_dir).collect()
    assert all(row[col_name] == "extra" for row in rows for col_name in EXTRA_COLUMNS)
    if name == "mixing":
        assert sorted(row.epoch for row in rows if row.case == "no id") == [0, 1, 2]
        assert all(
            (r.size, r.n_chars) == (len(r.text.split()), len(r.text)) for r in rows
        )
        assert sum(row.size for row in rows) == pytest.approx(300_330, abs=32)
    else:
        dropped = ["first", "no id", "empty"] if name == "near_duplicates" else []
        assert sorted([row.case for row in rows] + dropped) == sorted(["first", *ROWS])
