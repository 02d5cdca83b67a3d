"""Find duplicate vehicle-defect tickets: download, ingest, embed and cluster them with Spark."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ticketloom import encoders
from ticketloom.errors import AuditFailed, DownloadFailed, InvalidInput
from ticketloom.operators.clusters import DEFAULT_THRESHOLD
from ticketloom.operators.embedding import BATCH_SIZE
from ticketloom.plans.catalog import all_queries
from ticketloom.plans.common import JobResult
from ticketloom.plans.download import get_latest_pulls, run_live_download
from ticketloom.plans.embed import run_embed_sheets
from ticketloom.plans.ingest import run_ingest, run_strict_ingest
from ticketloom.plans.workflow import run_sheet_report, run_workflow
from ticketloom.runtime import DIMENSION_SETTING, build_session
from ticketloom.schemas import FieldIds
from ticketloom.sinks.editions import Table, resolve_current_path
from ticketloom.sources.tables import conform_to_schema
from ticketloom.sources.text_files import read_allowlist_files, read_text_files
from ticketloom.sources.tracker import HttpTransport

HASHED_WORDS = "hashed-words"

_OPTIONS = {
    "url": {"required": True, "help": "the tracker's search endpoint"},
    "search": {
        "required": True,
        "action": "append",
        "help": "a tracker query; may be repeated",
    },
    "credential-variable": {
        "help": "the executors' environment variable with the credential"
    },
    "credential-header": {
        "default": "Authorization",
        "help": "the header that carries it",
    },
    "connections": {
        "type": int,
        "default": 8,
        "help": "the most requests under way at once",
    },
    "resume-hours": {
        "type": float,
        "default": 12,
        "help": "for how long a failed run can resume",
    },
    "pages": {
        "required": True,
        "help": "Parquet responses; of download's, the latest pulls",
    },
    "allowlists": {
        "required": True,
        "help": "an allowlist file, or a folder or pattern of them",
    },
    "field": {
        "action": "append",
        "default": [],
        "metavar": "NAME=ID",
        "help": "another field id",
    },
    "strict": {
        "action": "store_true",
        "help": "use the strict rule, and write the rejects too",
    },
    "sheets": {
        "required": True,
        "help": "an issue CSV file, or a folder or pattern of them",
    },
    "encoder": {
        "default": encoders.DEFAULT_MODEL,
        "help": f"a sentence model, or {HASHED_WORDS}",
    },
    "dimension": {
        "type": int,
        "help": "the length of the vectors, if not the usual one",
    },
    "batch-size": {
        "type": int,
        "default": BATCH_SIZE,
        "help": "summaries encoded at a time",
    },
    "vectors": {
        "required": True,
        "help": "the vector table that embed wrote for these sheets",
    },
    "threshold": {
        "type": float,
        "default": DEFAULT_THRESHOLD,
        "help": "the similarity to exceed",
    },
    "stop-on-faults": {
        "action": "store_true",
        "help": "fail on faulty input, not set it aside",
    },
    "single-file": {
        "action": "store_true",
        "help": "write each text output as one file",
    },
    "run-id": {"default": "", "help": "change it to redo stages that have finished"},
    "data": {"required": True, "help": "the folder that holds the input tables"},
    "output": {"required": True, "help": "the folder to write to"},
}


def _download(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Download saved searches from the tracker."""
    rows = [(number, query, query) for number, query in enumerate(args.search, start=1)]
    searches = spark.createDataFrame(
        rows, "pull_id bigint, search_name string, query string"
    )
    transport = HttpTransport(
        args.url, args.credential_variable, args.credential_header
    )
    options = {
        "connections": args.connections,
        "resume_within": timedelta(hours=args.resume_hours),
    }
    return run_live_download(
        searches, transport, args.output, _parse_field_ids(args), **options
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Write the downloaded issues that are on the allowlist as CSV."""
    job = run_strict_ingest if args.strict else run_ingest
    return job(
        *_read_ingest_inputs(spark, args),
        args.output,
        _parse_field_ids(args),
        args.single_file,
    )


def _embed(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Embed the summaries of issue CSV files."""
    files = read_text_files(spark, resolve_current_path(spark, args.sheets))
    options = args.batch_size, args.single_file, args.stop_on_faults
    return run_embed_sheets(files, args.output, _build_encoder(args), *options)


def _cluster(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Cluster embedded issue CSV files and write the report."""
    files = read_text_files(spark, resolve_current_path(spark, args.sheets))
    options = args.threshold, args.stop_on_faults, args.single_file
    return run_sheet_report(
        files, Table(spark, args.vectors).read(), args.output, *options
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Ingest, embed and cluster in one go, resuming where an earlier run stopped."""
    options = (
        args.threshold,
        _parse_field_ids(args),
        args.batch_size,
        args.single_file,
        args.run_id,
    )
    return run_workflow(
        *_read_ingest_inputs(spark, args), args.output, _build_encoder(args), *options
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Run a query over stored tables and write its result as Parquet."""
    if args.dimension:
        spark.conf.set(DIMENSION_SETTING, str(args.dimension))
    query = all_queries()[args.name]
    taken = inspect.signature(query).parameters
    given = {
        "threshold": args.threshold,
        "encoder": args.encoder and _build_encoder(args),
    }
    options = {name: value for name, value in given.items() if value is not None}
    if unknown := sorted(options.keys() - taken.keys()):
        raise InvalidInput(f"{args.name} takes no {' and no '.join(unknown)}")
    if "output_dir" in taken:
        options["output_dir"] = args.output
    rows = query(spark, args.data, **options)
    table = Table(spark, f"{args.output}/results/{args.name}")
    result = table.replace(rows)
    return JobResult(
        result.frame, {"rows": result.rows}, {"result": table.current().path}
    )


def _read_ingest_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    table = Table(spark, args.pages)
    pages = (
        get_latest_pulls(table.read())
        if table.current()
        else spark.read.parquet(args.pages)
    )
    return conform_to_schema(pages, "search_pages"), read_allowlist_files(
        spark, args.allowlists
    )


def _parse_field_ids(args: argparse.Namespace) -> FieldIds:
    given = dict(setting.partition("=")[::2] for setting in args.field)
    names = [field.name for field in fields(FieldIds)]
    if not all(name in names and field_id for name, field_id in given.items()):
        raise InvalidInput(f"--field takes NAME=ID, where NAME is one of {names}")
    return FieldIds(**given)


def _build_encoder(args: argparse.Namespace) -> encoders.Encoder:
    size = {"dimension": args.dimension} if args.dimension else {}
    if args.encoder == HASHED_WORDS:
        return encoders.hashed_words(**size)
    return encoders.sentence_transformer_encoder(args.encoder, **size)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ticketloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(job: Callable, options: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__[1:], help=job.__doc__, description=job.__doc__
        )
        for name in [*options.split(), "output"]:
            command.add_argument(f"--{name}", **_OPTIONS[name])
        command.set_defaults(job=job)
        return command

    access = "url credential-variable credential-header connections"
    add(_download, f"{access} search resume-hours field")
    add(_ingest, "pages allowlists strict field single-file")
    add(_embed, "sheets encoder dimension batch-size stop-on-faults single-file")
    add(_cluster, "sheets vectors threshold stop-on-faults single-file")
    add(
        _run,
        "pages allowlists field encoder dimension batch-size threshold single-file run-id",
    )
    names = list(all_queries())
    query = add(_query, "data encoder dimension threshold")
    query.set_defaults(encoder=None, threshold=None)
    query.add_argument("name", choices=names, metavar="NAME", help=", ".join(names))
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and print its counts and output folders as JSON."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ticketloom").setLevel(logging.INFO)
    try:
        result = args.job(SparkSession.getActiveSession() or build_session(), args)
    except (InvalidInput, AuditFailed, DownloadFailed) as error:
        sys.exit(f"ticketloom: {error}")
    print(json.dumps({"counts": result.counts, "paths": result.paths}, indent=2))


if __name__ == "__main__":
    main()
