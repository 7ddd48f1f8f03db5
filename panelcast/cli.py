"""Command-line interface for forecasting from CSV files and running the built-in jobs."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from panelcast import queries
from panelcast.plans.forecast import forecast_in_one_go, forecast_in_stages
from panelcast.plans.training import Settings
from panelcast.session import get_session, local_session
from panelcast.sources.csv_files import read_inputs


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    arguments.command(arguments)


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in `panelcast.queries` that take `data_dir` and return a DataFrame."""
    jobs = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            type_hints = function.__annotations__
            is_job = (
                "data_dir" in type_hints and type_hints.get("return") == "DataFrame"
            )
            if (
                is_job
                and function.__module__ == module.name
                and not name.startswith("_")
            ):
                jobs[name] = function
    return jobs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("panelcast", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, not under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True)

    forecast_parser = subparsers.add_parser(
        "forecast", help="validate, refit and export a forecast"
    )
    forecast_parser.add_argument(
        "--input", required=True, help="the folder that holds train.csv and test.csv"
    )
    forecast_parser.add_argument(
        "--work",
        required=True,
        help="the folder for results; a stopped run resumes from it",
    )
    forecast_parser.add_argument(
        "--settings",
        type=Path,
        help="a JSON file with recipe, boosting and holdout settings",
    )
    forecast_parser.add_argument("--rounds", type=int, help="the most trees to fit")
    forecast_parser.add_argument(
        "--in-one-go", action="store_true", help="store no stages, only the forecast"
    )
    forecast_parser.set_defaults(command=_forecast)

    run_parser = subparsers.add_parser("run", help="run a ready-made job")
    run_parser.add_argument("job", choices=find_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder that holds the Parquet tables"
    )
    run_parser.add_argument(
        "--work", help="the folder for results; needed by a job that stores any"
    )
    run_parser.add_argument(
        "--rounds", type=int, help="the most trees to fit, for a job that fits any"
    )
    run_parser.add_argument(
        "--output",
        help="a new Parquet folder for the result; without it the first rows are shown",
    )
    run_parser.set_defaults(command=_run)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )
    return parser


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return local_session(arguments.local) if arguments.local else get_session()


def _forecast(arguments: argparse.Namespace) -> None:
    settings = (
        Settings.from_json(arguments.settings.read_text())
        if arguments.settings
        else Settings()
    )
    if arguments.rounds is not None:
        settings = settings.with_rounds(arguments.rounds)
    spark = _create_session(arguments)
    if arguments.in_one_go:
        path = f"{arguments.work}/forecast.csv"
        forecast_in_one_go(*read_inputs(spark, arguments.input), path, settings)
    else:
        path = forecast_in_stages(spark, arguments.input, arguments.work, settings).path
    print(path)


def _run(arguments: argparse.Namespace) -> None:
    job = find_jobs()[arguments.job]
    cli_options = {"work_dir": arguments.work, "rounds": arguments.rounds}
    job_kwargs = {
        name: value for name, value in cli_options.items() if value is not None
    }
    if unsupported := sorted(job_kwargs.keys() - job.__annotations__.keys()):
        raise SystemExit(f"{arguments.job} takes no {' or '.join(unsupported)}")
    if "work_dir" in job.__annotations__ and not arguments.work:
        raise SystemExit(f"{arguments.job} stores its results, so it needs --work")
    result_df = job(_create_session(arguments), arguments.data, **job_kwargs)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=40)


def _list_jobs(arguments: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:26} {inspect.getdoc(job).splitlines()[0]}"
            for name, job in find_jobs().items()
        )
    )
