"""Run the jobs, streams and queries of the library. A project folder holds raw/, processed/, warehouse/ and output/."""

import argparse
import inspect
import json
import logging
import posixpath
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from staylens.jobs.analysis import run_analysis
from staylens.jobs.etl import STAGES, run_etl
from staylens.jobs.extract import run_extract
from staylens.jobs.load import run_load
from staylens.jobs.migrate import run_migration
from staylens.jobs.model_selection import run_model_selection
from staylens.jobs.records import run_record_load
from staylens.jobs.transform import run_transform
from staylens.plans.catalog import discover_queries
from staylens.plans.stays import query_stay_views
from staylens.session import build_session
from staylens.sources.formats import FORMATS, write_files
from staylens.streaming.alerts import ReadmissionAlerts
from staylens.streaming.daily_counts import DailyAdmissions
from staylens.streaming.feed import FileStreamSource
from staylens.streaming.patients import PatientUpserts
from staylens.streaming.risk_scores import RiskScores

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in discover_queries().items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("staylens").setLevel(args.log_level)
    result_df = args.run(build_session(args.master), args)
    if result_df is not None and args.save:
        write_files(result_df, args.save)
    elif result_df is not None:
        result_df.show(args.show, truncate=40)


def _project_path(args: Arguments, *parts: str) -> str:
    return posixpath.join(args.project, *parts)


def _extract(spark: SparkSession, args: Arguments) -> DataFrame:
    """Land the sources in raw/."""
    return run_extract(spark, args.source_dir, _project_path(args, "raw"))


def _transform(spark: SparkSession, args: Arguments) -> None:
    """Clean and merge raw/ into processed/."""
    run_transform(spark, _project_path(args, "raw"), _project_path(args, "processed"))


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert the newest cleaned admissions into warehouse/."""
    return run_load(
        spark, _project_path(args, "processed"), _project_path(args, "warehouse")
    )


def _load_records(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge clinical records, drug ratings and facility metrics into warehouse/."""
    return run_record_load(spark, args.source_dir, _project_path(args, "warehouse"))


def _etl(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Extract, transform and load, resuming an unfinished run."""
    return run_etl(spark, args.source_dir, args.project, stop_after=args.stop_after)


def _migrate(spark: SparkSession, args: Arguments) -> None:
    """Create the tables in warehouse/ and add missing columns."""
    run_migration(spark, _project_path(args, "warehouse"))


def _analyze(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a report of rates, models and segments to output/analysis/."""
    warehouse_dir = _project_path(args, "warehouse")
    output_dir = _project_path(args, "output", "analysis")
    return run_analysis(
        spark, warehouse_dir, output_dir, args.input, _project_path(args, "processed")
    )


def _select_model(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train, compare and tune the risk models, writing results to output/selection/."""
    output_dir = _project_path(args, "output", "selection")
    return run_model_selection(
        spark, output_dir, args.input, _project_path(args, "processed")
    )


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Process incoming files, storing tables and checkpoints in streams/."""
    state_dir = _project_path(args, "streams", args.job)
    if args.job == "scores" and not args.model:
        raise SystemExit("the scores stream needs --model")
    job_factories = {
        "patients": lambda: PatientUpserts(
            spark, state_dir, _project_path(args, "warehouse")
        ),
        "alerts": lambda: ReadmissionAlerts(spark, state_dir),
        "daily": lambda: DailyAdmissions(spark, state_dir),
        "scores": lambda: RiskScores(spark, state_dir, args.model),
    }
    return job_factories[args.job]().run(
        FileStreamSource(args.incoming_dir, args.format, poll_interval=args.poll)
    )


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a built-in query on a folder of tables."""
    query = discover_queries()[args.name]
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(query).parameters.items()
    }
    return query(
        spark,
        args.data_dir,
        **{
            name: _parse_option_value(text, defaults.get(name))
            for name, text in args.set
        },
    )


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run SQL against the views stay_summary and stay_detail."""
    return query_stay_views(
        spark,
        args.data_dir,
        args.text,
        {name: _parse_option_value(text, None) for name, text in args.set},
    )


def _parse_option_value(text: str, default: Any) -> Any:
    """Parse a ``--set`` value as a string or date if ``default`` is one; otherwise as JSON, falling back to a string."""
    if isinstance(default, date):
        return type(default).fromisoformat(text)
    try:
        return text if isinstance(default, str) else json.loads(text)
    except json.JSONDecodeError:
        return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staylens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("queries", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        subparser.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
        subparser.add_argument("--log-level", default="INFO")
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="how many result rows to print",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to a new .parquet, .csv or .json",
        )
        return subparser

    add_command("extract", _extract, "project", "source_dir")
    add_command("transform", _transform, "project")
    add_command("load", _load, "project")
    add_command("load-records", _load_records, "project", "source_dir")
    add_command("etl", _etl, "project", "source_dir").add_argument(
        "--stop-after", choices=STAGES
    )
    add_command("migrate", _migrate, "project")
    for job_parser in (
        add_command("analyze", _analyze, "project"),
        add_command("select-model", _select_model, "project"),
    ):
        job_parser.add_argument(
            "--input",
            metavar="PATH",
            help="use this table instead of the project's own",
        )

    stream_parser = add_command("stream", _stream, "project")
    stream_parser.add_argument("job", choices=("patients", "alerts", "daily", "scores"))
    stream_parser.add_argument("incoming_dir")
    stream_parser.add_argument("--format", choices=FORMATS, default="parquet")
    stream_parser.add_argument(
        "--poll",
        metavar="INTERVAL",
        help="keep looking for files this often, e.g. '1 minute'",
    )
    stream_parser.add_argument(
        "--model", metavar="PATH", help="the saved model for the scores stream"
    )

    query_parser = add_command("query", _query, "data_dir")
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    for command_parser in (query_parser, add_command("sql", _sql, "data_dir", "text")):
        command_parser.add_argument(
            "--set", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
        )
    return parser
