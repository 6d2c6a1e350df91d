"""Command-line interface for ``python -m careflow``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from careflow.catalog import JOB_GROUPS, JOBS, get_job_description
from careflow.errors import CareflowError, ConfigurationError
from careflow.operators.paging import DEFAULT_STOP_RULES, StopRules
from careflow.plans.analysis.questions import answer_questions_from_lake
from careflow.plans.analysis.run import run_analysis
from careflow.plans.medallion.run import MedallionRun, Sources, register_gold_tables
from careflow.scope import DEFAULT_SCOPE, Scope
from careflow.session import build_session, create_literal_df
from careflow.sources import storage
from careflow.sources.lake import Lake
from careflow.sources.landing import resolve_scope
from careflow.sources.sinks import sink_csv, sink_json, sink_parquet
from careflow.sources.versioned import compact, stale_folders

LAYERS = ("bronze", "silver", "gold")
SINKS = {"parquet": sink_parquet, "csv": sink_csv, "json": sink_json}


def _resolve_cli_scope(spark: SparkSession, options: argparse.Namespace) -> Scope:
    return resolve_scope(
        spark,
        options.data,
        options.state or DEFAULT_SCOPE.state,
        options.year or DEFAULT_SCOPE.year,
        options.months or DEFAULT_SCOPE.months,
    )


def _run_layers(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    scope = _resolve_cli_scope(spark, options)
    run = MedallionRun(spark, options.base, scope, options.resume)
    if "bronze" in options.only:
        create_readers = Sources.downloaded if options.downloads else Sources.landed
        sources = create_readers(spark, options.data, options.monthly_files)
        run.bronze(sources, StopRules(target=options.registry_target or None))
    if "silver" in options.only:
        run.silver(options.strict_dates)
    if "gold" in options.only:
        run.gold()
    return run.report()


def _run_analysis(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return run_analysis(spark, options.base)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    register_gold_tables(Lake(spark, options.base))
    return spark.sql(options.statement)


def _run_questions(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    questions_df = create_literal_df(
        spark, [[text] for text in options.questions], "question string"
    )
    return answer_questions_from_lake(Lake(spark, options.base), questions_df).orderBy(
        "question", "posicao"
    )


def _run_compaction(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    path = f"{options.base}/{options.table}"
    compact(spark, path)
    return create_literal_df(
        spark, [[folder] for folder in stale_folders(spark, path)], "unused string"
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job, kwargs = JOBS[options.name], {}
    if options.base:
        kwargs["base"] = options.base
    if options.state or options.year or options.months:
        kwargs["scope"] = _resolve_cli_scope(spark, options)
    if unsupported := kwargs.keys() - inspect.signature(job).parameters.keys():
        raise ConfigurationError(
            f"{options.name} takes no {' or '.join(sorted(unsupported))}"
        )
    return job(spark, options.data, **kwargs)


def _build_parser() -> argparse.ArgumentParser:
    common_args = argparse.ArgumentParser(add_help=False)
    common_args.add_argument(
        "--output", help="write the result to this new folder, not the screen"
    )
    common_args.add_argument(
        "--format", choices=SINKS, default="parquet", help="format of --output"
    )
    common_args.add_argument(
        "--rows", type=int, default=20, help="rows to print (default 20)"
    )
    common_args.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )

    source_args = argparse.ArgumentParser(add_help=False)
    source_args.add_argument("--data", required=True, help="folder of the landed data")
    source_args.add_argument(
        "--state", help=f"state abbreviation (default {DEFAULT_SCOPE.state})"
    )
    source_args.add_argument("--year", type=int, help=f"default {DEFAULT_SCOPE.year}")
    source_args.add_argument(
        "--months", type=int, nargs="+", help=f"default {DEFAULT_SCOPE.months}"
    )

    lake_args = argparse.ArgumentParser(add_help=False)
    lake_args.add_argument("--base", required=True, help="folder of the stored layers")

    parser = argparse.ArgumentParser(
        "careflow", description="Hospital demand and capacity."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    layers_cmd = subparsers.add_parser(
        "layers", parents=[source_args, lake_args, common_args], help="build the layers"
    )
    layers_cmd.add_argument(
        "--only", nargs="+", choices=LAYERS, default=LAYERS, help="default: all"
    )
    layers_cmd.add_argument(
        "--resume", action="store_true", help="carry on a run that stopped"
    )
    layers_cmd.add_argument(
        "--downloads", action="store_true", help="--data holds files as published"
    )
    layers_cmd.add_argument(
        "--monthly-files", action="store_true", help="one admission file per month"
    )
    layers_cmd.add_argument(
        "--strict-dates", action="store_true", help="fail on a malformed date"
    )
    layers_cmd.add_argument(
        "--registry-target",
        type=int,
        default=DEFAULT_STOP_RULES.target,
        help="stop a feed after this many records; 0 for no target (default %(default)s)",
    )
    layers_cmd.set_defaults(run=_run_layers)

    analyse_cmd = subparsers.add_parser(
        "analyse", parents=[lake_args, common_args], help="run charts and models"
    )
    analyse_cmd.set_defaults(run=_run_analysis)

    sql_cmd = subparsers.add_parser(
        "sql", parents=[lake_args, common_args], help="query the gold tables"
    )
    sql_cmd.add_argument("statement")
    sql_cmd.set_defaults(run=_run_sql)

    ask_cmd = subparsers.add_parser(
        "ask", parents=[lake_args, common_args], help="ask about gold in plain words"
    )
    ask_cmd.add_argument("questions", nargs="+", metavar="QUESTION")
    ask_cmd.set_defaults(run=_run_questions)

    compact_cmd = subparsers.add_parser(
        "compact", parents=[lake_args, common_args], help="merge an upserted table"
    )
    compact_cmd.add_argument("table", metavar="LAYER/NAME")
    compact_cmd.set_defaults(run=_run_compaction)

    job_cmd = subparsers.add_parser(
        "job", parents=[source_args, common_args], help="run one job"
    )
    job_cmd.add_argument(
        "name", choices=JOBS, metavar="NAME", help="see the list command"
    )
    job_cmd.add_argument("--base", help="folder for the tables that the job stores")
    job_cmd.set_defaults(run=_run_job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for group, jobs in JOB_GROUPS.items():
            print(
                group,
                *(f"  {job.__name__:32}{get_job_description(job)}" for job in jobs),
                sep="\n",
            )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("careflow").setLevel(logging.INFO)
    settings = dict(setting.partition("=")[::2] for setting in options.conf)
    spark = SparkSession.getActiveSession() or build_session(settings=settings)
    try:
        if options.output and storage.exists(spark, options.output):
            raise ConfigurationError(f"{options.output} already exists")
        result_df = options.run(spark, options)
    except CareflowError as error:
        print(f"careflow: {error}", file=sys.stderr)
        return 1
    if options.output:
        SINKS[options.format](result_df, options.output)
    else:
        result_df.show(options.rows, truncate=False)
    return 0
