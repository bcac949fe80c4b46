"""Command-line interface: update a pipeline, show its status, or run a job on archived readings."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from roadtally.config import Pipeline
from roadtally.plans.registry import JOBS
from roadtally.session import build_session

# Leading and trailing whitespace distinguishes sites, so preserve it on export.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "jobs":
        summaries = {
            name: inspect.getdoc(job).splitlines()[0] for name, job in JOBS.items()
        }
        print("\n".join(f"{name:35} {summary}" for name, summary in summaries.items()))
        return
    try:
        pipeline = Pipeline.from_file(arguments.config) if arguments.config else None
    except (OSError, ValueError) as error:
        parser.error(str(error))
    if arguments.command == "run":
        options = {"study": pipeline and pipeline.study, "target": arguments.target}
        options = {name: value for name, value in options.items() if value}
        if (
            unknown := options.keys()
            - inspect.signature(JOBS[arguments.job]).parameters.keys()
        ):
            parser.error(f"{arguments.job} takes no {' and no '.join(sorted(unknown))}")
        _run(build_session(arguments.master), arguments, options)
    else:
        spark = build_session(arguments.master)
        if arguments.command == "update":
            pipeline.update(spark, arguments.rebuild, arguments.full_refresh)
        _print_status(spark, pipeline)


def _run(
    spark: SparkSession, arguments: argparse.Namespace, options: dict[str, object]
) -> None:
    result_df = JOBS[arguments.job](spark, arguments.data, **options)
    if arguments.output is None:
        result_df.show(arguments.rows, truncate=False)
    elif arguments.format == "csv":
        result_df.write.options(**CSV_OPTIONS).csv(arguments.output)
    else:
        result_df.write.format(arguments.format).save(arguments.output)


def _print_status(spark: SparkSession, pipeline: Pipeline) -> None:
    warehouse = pipeline.warehouse(spark)
    for table in (
        warehouse.holidays,
        warehouse.bronze,
        warehouse.silver,
        warehouse.gold,
    ):
        revision = table.describe().get("revision")
        print(
            f"{table.dataset.name:9} {f'revision {revision}' if revision else 'not built yet'}"
        )
    for flow, load in warehouse.bronze.loads().items():
        print(f"flow {flow}: load {load}")
    if warehouse.silver.exists():
        print("Candidate site-days of silver, by expectation:")
        warehouse.expectation_counts().show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roadtally", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, such as local[8], if not by spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    update = commands.add_parser("update", help="take new raw files through all tables")
    update.add_argument("config", help="the installation's TOML file")
    update.add_argument("--rebuild", action="store_true", help="recount all of bronze")
    update.add_argument(
        "--full-refresh",
        action="store_true",
        help="load bronze anew, without withdrawn files",
    )

    status = commands.add_parser(
        "status", help="show revisions, loads and expectation counts"
    )
    status.add_argument("config", help="the installation's TOML file")

    commands.add_parser("jobs", help="list the jobs that 'run' takes")

    run = commands.add_parser("run", help="run one job on a folder of input tables")
    run.add_argument("job", choices=JOBS, metavar="job", help="a name from 'jobs'")
    run.add_argument(
        "data", help="folder with station_readings.parquet and the other inputs"
    )
    run.add_argument("--config", help="TOML file to take the study from")
    run.add_argument("--target", help="where a job that stores tables keeps them")
    run.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    run.add_argument("--format", choices=("parquet", "csv", "json"), default="parquet")
    run.add_argument("--rows", type=int, default=20, help="how many rows to show")
    return parser
