"""Resumable finance pipeline that builds the selected reports for one policy from shared inputs."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from lendlake.book.portfolio import (
    build_portfolio,
    loan_profiles,
    build_loan_events_with_owners,
    build_investor_book,
)
from lendlake.finance.aging import publish_aging, vintage_pi_report
from lendlake.finance.vintages import payoff_vintage
from lendlake.functions.columns import (
    aliased_columns,
    select_report_columns,
    union_by_name,
)
from lendlake.functions.money import total
from lendlake.funding.investors import publish_spv, get_spv_cohort
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.session import wide_rows
from lendlake.sources import Ledger, Source
from lendlake.sources.tables import digest
from lendlake.storage import files
from lendlake.storage.buckets import BucketedTable, read_buckets
from lendlake.storage.publish import Destination, get_dated_folder, export_csv
from lendlake.storage.versions import VersionedFolder
from lendlake.storage.workspace import (
    run_concurrently,
    resolve_output_folder,
    write_parquet,
)
from lendlake.tape.collections import (
    allocate_cash,
    build_collections,
    build_loan_attributes,
    build_month_end_figures,
    compute_monthly_actuals,
)
from lendlake.tape.rows import write_live_tape

REPORTS = (
    "portfolio",
    "collections_tape",
    "aging",
    "payoff",
    "vintage_pi",
    "spv",
    "full_installment",
)
DEFAULT_REPORTS = ("portfolio", "collections_tape")

# Output location of each summary: its dated folder name, followed by any subfolders that are published separately.
_SUMMARY_FOLDERS = {
    "aging": ("aging_report",),
    "payoff": ("payoff_vintage",),
    "vintage_pi": ("vintage_pi_report",),
    "spv": ("spv_report", "balance", "status"),
    "full_installment": ("allocated_monthly_actuals",),
}


@dataclass(frozen=True)
class RunLog:
    """Tracks a run's completed steps, recorded alongside the outputs and keyed by run ID.

    The run ID is a hash of the run's parameters, including the source ID. A rerun with the same
    parameters skips completed steps; a run with different parameters recomputes them.
    """

    ledger: Ledger
    root: str
    parameters: tuple

    @cached_property
    def run_id(self) -> str:
        return digest(*self.parameters)

    def once(
        self,
        step: str,
        action: Callable[[], object],
        get_output_state: Callable[[], object] = lambda: None,
    ) -> None:
        """Run ``action`` unless this run already completed the step and its output state is unchanged."""
        spark = self.ledger.spark
        marker_path = (
            f"{get_dated_folder(self.root, 'finance_run', self.ledger.policy)}/{step}"
        )
        if files.read_text(spark, marker_path) != digest(
            self.run_id, get_output_state()
        ):
            files.write_text(spark, marker_path, "started")
            action()
            files.write_text(
                spark, marker_path, digest(self.run_id, get_output_state())
            )

    def summaries(
        self, actions: Mapping[str, Callable[[], object]], selected: Collection[str]
    ) -> None:
        """Publish each ``selected`` summary whose files are missing or no longer belong to this run."""
        spark = self.ledger.spark

        def get_version_paths(name: str, *subfolders: str) -> list[list[str]]:
            folder = get_dated_folder(self.root, name, self.ledger.policy)
            return [
                VersionedFolder(spark, path).paths()
                for path in [f"{folder}/{subfolder}" for subfolder in subfolders]
                or [folder]
            ]

        state_getters = {
            step: partial(get_version_paths, *_SUMMARY_FOLDERS[step])
            for step in actions
            if step in selected
        }
        run_concurrently(
            spark,
            *(
                partial(self.once, step, actions[step], get_state)
                for step, get_state in state_getters.items()
            ),
        )

    def table(self, step: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return a step's stored result, building and writing it only if the current version is not from this run."""
        return self.ledger.spark.read.parquet(
            self._stored(step, lambda path: write_parquet(build(), path))
        )

    def buckets(self, step: str, write: Callable[[str], None]) -> BucketedTable:
        """Like :meth:`table`, for a step that writes a bucketed table to the given path."""
        return read_buckets(self.ledger.spark, self._stored(step, write))

    def finished(self, step: str) -> str | None:
        """Return the path of this run's table for ``step``, or None if it is missing or no longer current."""
        return next(
            (
                version.path
                for version in self._versions(step).current()
                if version.label == self.run_id
            ),
            None,
        )

    def _stored(self, step: str, write: Callable[[str], None]) -> str:
        return self.finished(step) or self._versions(step).publish(write, self.run_id)

    def _versions(self, step: str) -> VersionedFolder:
        return VersionedFolder(
            self.ledger.spark, get_dated_folder(self.root, step, self.ledger.policy)
        )


def deliver_idempotently(
    rows: DataFrame, name: str, destination: Destination, run_log: RunLog
) -> DataFrame:
    """Write ``rows`` tagged with the run ID, and return this run's rows read back from the destination.

    The tag lets a run interrupted just after an append detect its own rows and avoid duplicating them on retry.
    """
    spark = run_log.ledger.spark
    policy = run_log.ledger.policy
    tagged_df = rows.selectExpr("*", f"'{run_log.run_id}' AS run_id")

    def read_delivered_rows() -> DataFrame:
        return destination.read(tagged_df, name, policy).filter(
            f"run_id = '{run_log.run_id}'"
        )

    def is_delivered() -> bool:
        return (
            destination.exists(spark, name, policy)
            and "run_id" in destination.read(tagged_df, name, policy).columns
            and not read_delivered_rows().isEmpty()
        )

    def deliver() -> None:
        if destination.mode == "replace" or not is_delivered():
            with wide_rows(spark):
                destination.write(tagged_df, name, policy)

    run_log.once(name, deliver, is_delivered)
    return read_delivered_rows()


def compute_control_totals(portfolio: DataFrame, loans: DataFrame) -> DataFrame:
    """Return the portfolio's loan count, granted amount and row count per vintage, plus risk flag counts from ``loans``."""
    combined_df = union_by_name(
        portfolio.select("vintage_ym", "period", "amount"),
        loans.select("vintage_ym", "restructured", "sold", "npl_once"),
    )
    return combined_df.groupBy("vintage_ym").agg(
        *aliased_columns(
            loans="count_if(period = 0)",
            granted=total("amount", "period = 0"),
            book_rows="count(period)",
            restructured_loans="count_if(restructured)",
            sold_loans="count_if(sold)",
            npl_loans="count_if(npl_once = 1)",
        )
    )


def finance_run(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
    reports: Collection[str] = DEFAULT_REPORTS,
    destination: Destination | None = None,
    cohort_file: str | None = None,
) -> DataFrame:
    """Publish the selected ``reports`` under ``out_dir`` and return control totals read back from them.

    The collections tape is written to ``destination``, by default Parquet in a folder named by run date
    and geography. The two vintage reports read the source directly and exclude activity after the cut-off
    date; the others share one build of the portfolio. A rerun with the same parameters and data runs
    only the incomplete steps. A source without an ID is rejected, since its runs could not be
    distinguished from each other. If any report fails, the run fails.
    """
    if not reports or set(reports) - set(REPORTS):
        raise ValueError(f"reports must be one or more of {REPORTS}, not {reports!r}")
    ledger = Ledger(spark, source, policy)
    root = resolve_output_folder(spark, out_dir)
    destination = destination or Destination("parquet", root)
    if not ledger.source_id:
        raise ValueError(
            "a run can only be resumed on the same data: give the source an id with Snapshot"
        )
    cohort_fingerprint = cohort_file and files.fingerprint_files(
        spark, [str(cohort_file)]
    )
    run_log = RunLog(
        ledger, root, (policy, destination, cohort_fingerprint, ledger.source_id)
    )

    vintage_jobs = {"payoff": payoff_vintage, "vintage_pi": vintage_pi_report}
    run_log.summaries(
        {
            name: partial(job, spark, source, policy, root)
            for name, job in vintage_jobs.items()
        },
        reports,
    )
    if set(reports) <= set(vintage_jobs):
        empty_df = loan_profiles(ledger).filter("false").selectExpr("*", "0 AS period")
        return select_report_columns(compute_control_totals(empty_df, empty_df))

    tape, profiles_df, events = run_concurrently(
        spark,
        partial(run_log.buckets, "loan_tape", partial(write_live_tape, ledger)),
        partial(run_log.table, "loan_profiles", partial(loan_profiles, ledger)),
        lambda: (
            None
            if run_log.finished("portfolio")
            else build_loan_events_with_owners(ledger)
        ),
    )

    def write_cash(path: str) -> None:
        tape.layout.write(allocate_cash(ledger, tape).rows, path, order=["row_seq"])

    needs_cash = "collections_tape" in reports or "full_installment" in reports
    with wide_rows(spark):
        portfolio_df, allocated_cash = run_concurrently(
            spark,
            partial(
                run_log.table,
                "portfolio",
                partial(build_portfolio, ledger, tape, events, profiles_df),
            ),
            lambda: (
                run_log.buckets("allocated_cash", write_cash) if needs_cash else None
            ),
        )
    loans_df = portfolio_df.filter("period = 0")
    if "collections_tape" in reports:
        month_ends = tape.layout.hold(
            tape.layout.deal(build_month_end_figures(portfolio_df, policy)),
            "month-ends",
        )
        collections_df = build_collections(
            tape,
            allocated_cash,
            month_ends,
            build_loan_attributes(ledger, profiles_df),
            policy,
        )
        loans_df = deliver_idempotently(
            collections_df, "collections_tape", destination, run_log
        ).filter("kind = 'origination'")

    portfolio_jobs = {
        "aging": lambda: publish_aging(portfolio_df, policy, root),
        "spv": lambda: publish_spv(
            build_investor_book(
                portfolio_df.join(get_spv_cohort(ledger, cohort_file), "loan_id"),
                policy,
            ),
            policy,
            root,
        ),
        "full_installment": lambda: export_csv(
            compute_monthly_actuals(allocated_cash, portfolio_df, ledger),
            get_dated_folder(root, "allocated_monthly_actuals", policy),
        ),
    }
    run_log.summaries(portfolio_jobs, reports)
    return select_report_columns(compute_control_totals(portfolio_df, loans_df))
