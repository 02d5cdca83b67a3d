"""End-to-end workflow tests covering restarts and the CLI on real files."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import regexp_replace

from tests.support import collect_rows, read_part_files
from ticketloom.__main__ import main
from ticketloom.encoders import hashed_words
from ticketloom.errors import InvalidInput
from ticketloom.plans.cluster import cluster_report
from ticketloom.plans.common import read_ingest_inputs
from ticketloom.plans.workflow import pages_to_report, run_workflow, sheets_to_report
from ticketloom.runtime import DIMENSION_SETTING
from ticketloom.sinks.editions import Table


def count_completed_writes(output_dir):
    """Count the completed writes of the issue, vector and report outputs."""
    outputs = ("issues_csv", "issue_vectors", "report")
    return [len(list(output_dir.glob(f"{name}/*/_FINISHED-*"))) for name in outputs]


def test_restart_reruns_only_incomplete_or_changed_stages(spark, awkward, tmp_path):
    def load_missing_model():
        raise OSError("the model is missing")

    with pytest.raises(Exception, match="the model is missing"):
        pages_to_report(
            spark,
            awkward.folder,
            tmp_path,
            replace(hashed_words(), load=load_missing_model),
        )
    assert count_completed_writes(tmp_path) == [1, 0, 0]

    resumed = sorted(collect_rows(pages_to_report(spark, awkward.folder, tmp_path)))
    assert (
        sorted(collect_rows(pages_to_report(spark, awkward.folder, tmp_path)))
        == resumed
    )
    assert count_completed_writes(tmp_path) == [1, 1, 1]

    fresh_dir = tmp_path / "fresh"
    assert (
        sorted(collect_rows(pages_to_report(spark, awkward.folder, fresh_dir)))
        == resumed
    )
    for name in ("issues_csv", "metadata_csv", "report"):
        assert read_part_files(spark, fresh_dir / name) == read_part_files(
            spark, tmp_path / name
        )

    pages_to_report(spark, awkward.folder, tmp_path, threshold=0.5)
    assert count_completed_writes(tmp_path) == [1, 1, 2]

    pages_df, allowlists_df = read_ingest_inputs(spark, awkward.folder)
    edited_df = allowlists_df.withColumn(
        "file_text", regexp_replace("file_text", "rig1", "rig2")
    )
    run_workflow(pages_df, edited_df, tmp_path, hashed_words(), threshold=0.5)
    assert count_completed_writes(tmp_path) == [2, 2, 3]


def test_invalid_sheets_are_rejected_and_reported_by_file_name(spark, tmp_path):
    def run(*sheets):
        files_df = spark.createDataFrame(
            sheets, "file_id long, file_name string, file_text string"
        )
        Table(spark, tmp_path / "issue_csv_files").replace(files_df)
        return collect_rows(sheets_to_report(spark, tmp_path, tmp_path))

    valid_sheet = (2**40, "good.csv", "Key,Summary,Program\nK-1,door,A\nK-2,door,A")
    invalid_sheet = (1, "bad.csv", "Key,Summary\nK-3,door\nK-4,door")
    assert run(valid_sheet, invalid_sheet) == [("A", 1, 0, 2, "K-1, K-2")]
    rejected = collect_rows(Table(spark, tmp_path / "refused_sheets").read())
    assert rejected == [(1, "bad.csv", "no_program_column")]
    assert Table(spark, tmp_path / "vector_faults").read().isEmpty()
    with pytest.raises(InvalidInput, match="bad.csv has no program column"):
        run(invalid_sheet)
    assert "K-1, K-2" in "".join(read_part_files(spark, tmp_path / "report"))


def test_stage_commands_produce_same_report_as_run_command(
    spark, awkward, tmp_path, capsys, request
):
    def run_cli(command):
        main(command.split())
        return json.loads(capsys.readouterr().out)

    allowlist_dir = tmp_path / "lists"
    stages_dir = tmp_path / "steps"
    run_dir = tmp_path / "whole"
    allowlist_dir.mkdir()
    for file in awkward.table("allowlist_files"):
        Path(allowlist_dir, f"{file.file_id}.txt").write_bytes(file.file_text.encode())
    input_args = (
        f"--pages {awkward.folder}/search_pages.parquet --allowlists {allowlist_dir}"
    )
    encoder_args = "--encoder hashed-words --dimension 96"
    sheet_args = f"--sheets {stages_dir}/issues_csv --output {stages_dir}"

    ingest_counts = run_cli(f"ingest {input_args} --output {stages_dir}")["counts"]
    assert ingest_counts["kept"] == len(awkward.ingest_multi())
    assert ingest_counts["allowlist_files"] - ingest_counts["refused_files"] == len(
        awkward.accepted
    )
    assert run_cli(f"embed {sheet_args} {encoder_args}")["counts"]["dimension"] == 96
    cluster_result = run_cli(
        f"cluster {sheet_args} --vectors {stages_dir}/issue_vectors --single-file"
    )
    assert cluster_result["counts"]["clusters"]
    run_cli(f"run {input_args} {encoder_args} --single-file --output {run_dir}")
    assert read_part_files(spark, stages_dir / "report") == read_part_files(
        spark, run_dir / "report"
    )

    with pytest.raises(InvalidInput, match="bad_shape"):
        cluster_report(spark, run_dir, run_dir)
    assert read_part_files(spark, stages_dir / "report") == read_part_files(
        spark, run_dir / "report"
    )

    request.addfinalizer(lambda: spark.conf.unset(DIMENSION_SETTING))
    query_result = run_cli(
        f"query cluster_audit --data {run_dir} --dimension 96 --output {run_dir}"
    )
    assert (
        spark.read.parquet(query_result["paths"]["result"]).count()
        == cluster_result["counts"]["clusters"]
    )
    run_cli(
        f"query cluster_report --data {run_dir} --dimension 96 --threshold 0.9 --output {run_dir}"
    )
    title = (
        "HASHED-WORDS-96 issue clusters by Program\nCosine similarity threshold: 0.9000"
    )
    assert read_part_files(spark, run_dir / "report")[0].startswith(title)
    with pytest.raises(SystemExit, match="takes no threshold"):
        run_cli(
            f"query issue_rollup --data {run_dir} --threshold 0.9 --output {run_dir}"
        )
    with pytest.raises(SystemExit, match="between -1 and 1"):
        run_cli(
            f"cluster {sheet_args} --vectors {stages_dir}/issue_vectors --threshold 2"
        )
