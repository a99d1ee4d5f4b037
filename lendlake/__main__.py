"""Run one job from the command line: ``python -m lendlake JOB --source DIR --out DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendlake.jobs import JOBS
from lendlake.plans.finance import REPORTS
from lendlake.policy import VAT_RATES, Policy
from lendlake.session import build_session
from lendlake.sources import catalog_source, mexican_book
from lendlake.storage.publish import (
    DESTINATION_KINDS,
    WRITE_MODES,
    Destination,
    round_amounts,
)

# Job-specific options, keyed by the job's parameter name.
_JOB_OPTIONS = {
    "reports": {"nargs": "+", "choices": REPORTS, "help": "the reports to publish"},
    "cohort_file": {
        "help": "delimited file of loan ids to use as the SPV report's cohort"
    },
    "book_dir": {
        "help": "output folder of an earlier run that holds the month-end book"
    },
    "tape_dir": {
        "help": "output folder of an earlier run that holds the collections tape"
    },
    "status": {"help": "the status to follow"},
    "since": {"type": int, "metavar": "YYYYMM", "help": "the first month"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job, using the job's docstring as help text."""
    common_parser = argparse.ArgumentParser(add_help=False)
    source_group = common_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="folder that holds <table>.parquet for each source table"
    )
    source_group.add_argument(
        "--catalog", help="catalog database that holds the source tables"
    )
    common_parser.add_argument(
        "--snapshot",
        help="with --catalog: an id of the tables' present contents, needed to resume",
    )
    common_parser.add_argument(
        "--mexican-book",
        action="store_true",
        help="read the _mx tables; implies --geography MX",
    )

    output_group = common_parser.add_argument_group("output")
    output_group.add_argument("--out", required=True, help="folder to publish under")
    output_group.add_argument(
        "--to",
        choices=DESTINATION_KINDS,
        default="parquet",
        help="where the job's rows go",
    )
    output_group.add_argument("--table", help="table name, with --to table")
    output_group.add_argument("--mode", choices=WRITE_MODES, default="replace")
    output_group.add_argument(
        "--decimals", type=int, help="round the result's amounts to this many decimals"
    )
    output_group.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )

    policy_group = common_parser.add_argument_group("policy")
    policy_group.add_argument("--geography", choices=VAT_RATES)
    policy_group.add_argument("--products", type=int, nargs="+")
    policy_group.add_argument("--start", type=date.fromisoformat)
    policy_group.add_argument("--cutoff", type=date.fromisoformat)
    policy_group.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    policy_group.add_argument("--status-from", type=int, metavar="YYYYMM")
    policy_group.add_argument("--status-to", type=int, metavar="YYYYMM")
    policy_group.add_argument(
        "--apply-loan-lists",
        action="store_true",
        help="honour the forced and excluded loans",
    )

    parser = argparse.ArgumentParser(
        prog="lendlake", description="Loan-book analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            job.__name__, parents=[common_parser], help=summary, description=description
        )
        job_parser.set_defaults(job=job)
        for name, option in _JOB_OPTIONS.items():
            if name in inspect.signature(job).parameters:
                job_parser.add_argument(f"--{name.replace('_', '-')}", **option)
    return parser


def prepare_job(args: argparse.Namespace) -> Callable[[SparkSession], DataFrame]:
    """Validate the arguments and return a callable that runs the job, so bad input fails before Spark starts."""
    parameters = inspect.signature(args.job).parameters
    provided_args = {
        name: value for name, value in vars(args).items() if value is not None
    }
    if args.mexican_book:
        provided_args.setdefault("geography", "MX")
    policy = replace(
        parameters["policy"].default,
        **{
            f.name: provided_args[f.name]
            for f in fields(Policy)
            if f.name in provided_args
        },
    )
    destination = Destination(args.to, args.out, args.table, args.mode)
    candidate_kwargs = {"out_dir": args.out, "destination": destination} | {
        n: provided_args[n] for n in _JOB_OPTIONS if n in provided_args
    }

    def run_job(spark: SparkSession) -> DataFrame:
        source = args.source or catalog_source(spark, args.catalog, args.snapshot)
        if args.mexican_book:
            source = mexican_book(spark, source)
        result = args.job(
            spark,
            source,
            policy,
            **{n: value for n, value in candidate_kwargs.items() if n in parameters},
        )
        if args.decimals is not None:
            result = round_amounts(result, args.decimals)
        if "destination" in parameters:
            return result
        return destination.write(result, f"results/{args.job.__name__}", policy)

    return run_job


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        run_job = prepare_job(args)
    except ValueError as exc:
        parser.error(str(exc))
    result = run_job(build_session())
    result.orderBy(result.columns[:3]).show(args.show)


if __name__ == "__main__":
    main()
