"""The command line: list the jobs, run one, or build a data set with a live model."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Sequence
from datetime import date

from ledgerloom.catalog import jobs
from ledgerloom.errors import MissingInputError, BudgetExceededError
from ledgerloom.functions.dates import Period
from ledgerloom.operators.completion import ModelSettings
from ledgerloom.operators.costs import estimate_costs, create_list_prices_df
from ledgerloom.session import start_session
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.versioned import save
from ledgerloom.stages.dataset import RUN_STAGES, build_dataset
from ledgerloom.stages.models import LiveModel, settings_to_dataframe
from ledgerloom.stages.output import OutputLayout
from ledgerloom.stages.settings import RunSettings

_JOB_OPTIONS = ("files_dir", "model_dir", "period", "seed", "stage", "num_users")


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    try:
        options.command(options)
    except (MissingInputError, BudgetExceededError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = jobs()[options.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: getattr(options, name)
        for name in _JOB_OPTIONS
        if getattr(options, name) is not None
    }
    if unsupported := job_kwargs.keys() - job_params.keys():
        raise ValueError(
            f"{options.job} does not take {', '.join(sorted(unsupported))}"
        )
    if "out_dir" in job_params:
        job_kwargs["out_dir"] = options.out

    result = job(start_session(options.master), options.tables, **job_kwargs)
    if options.out:
        result = save(result, OutputLayout(options.out).result(options.job))
    result.show()


def _run_build(options: argparse.Namespace) -> None:
    model = ModelSettings(options.model, options.temperature, options.max_tokens)
    settings = RunSettings(
        options.num_users,
        options.months,
        options.batch_size,
        model,
        max_stage_usd=options.budget,
    )
    settings.validate()
    spark = start_session(options.master)
    prices = (
        Tables(spark, options.tables).read("model_prices")
        if options.tables
        else create_list_prices_df(spark)
    )
    if options.dry_run:
        estimate_costs(settings_to_dataframe(spark, settings), prices).show()
        return
    output = OutputLayout(options.out)
    make_client = pkgutil.resolve_name(options.client)
    llm = LiveModel(
        make_client,
        output.table("replies"),
        options.max_in_flight,
        options.attempts,
        options.max_unsaved,
    )
    build_dataset(settings, llm, prices, output, options.stage)


def _parse_period(text: str) -> Period:
    first_month, months = text.split("+")
    return Period(date.fromisoformat(f"{first_month}-01"), int(months))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, unless spark-submit or the Spark defaults choose it",
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the jobs and what they do").set_defaults(
        command=_list_jobs
    )

    run = commands.add_parser("run", help="run one job")
    run.set_defaults(command=_run_job)
    run.add_argument("job", choices=jobs(), metavar="JOB")
    run.add_argument(
        "--tables",
        default=".",
        help="folder of input tables (default: the working folder)",
    )
    run.add_argument(
        "--files-dir", help="folder of CSV files, for the jobs that read files"
    )
    run.add_argument(
        "--model-dir",
        help="a saved model to score with, for the jobs that would train one",
    )
    run.add_argument(
        "--out", help="folder for the result and for all that the job writes"
    )
    run.add_argument(
        "--period",
        type=_parse_period,
        help="first month and number of months, such as 2025-01+6",
    )
    run.add_argument("--seed", type=int)
    run.add_argument("--stage", choices=RUN_STAGES)
    run.add_argument("--num-users", type=int)

    build = commands.add_parser(
        "build", help="ask a model for personas and ledgers, and write the data set"
    )
    build.set_defaults(command=_run_build)
    build.add_argument(
        "--client", required=True, help="module:callable that returns a chat client"
    )
    build.add_argument("--model", required=True)
    build.add_argument("--out", required=True)
    build.add_argument("--num-users", type=int, required=True)
    build.add_argument("--months", type=int, default=RunSettings.months)
    build.add_argument("--batch-size", type=int, default=RunSettings.batch_size)
    build.add_argument("--temperature", type=float, default=ModelSettings.temperature)
    build.add_argument("--max-tokens", type=int, default=ModelSettings.max_tokens)
    build.add_argument("--max-in-flight", type=int, default=LiveModel.max_in_flight)
    build.add_argument("--attempts", type=int, default=LiveModel.attempts)
    build.add_argument(
        "--max-unsaved",
        type=int,
        default=LiveModel.max_unsaved,
        help="most calls that a stop may lose",
    )
    build.add_argument("--stage", choices=RUN_STAGES, default="all")
    build.add_argument(
        "--tables", help="folder with a model_prices table, in place of the list prices"
    )
    build.add_argument(
        "--budget",
        type=float,
        help="most US dollars that a stage may be estimated to cost",
    )
    build.add_argument(
        "--dry-run",
        action="store_true",
        help="check the settings and show the estimate only",
    )
    return parser
