"""Data quality checks to run on the source tables before reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake import codes
from lendlake.functions.columns import (
    array_of,
    aliased_columns,
    select_report_columns,
    union_by_name,
)
from lendlake.functions.money import sum_null_as_zero, sum_money, total
from lendlake.functions.months import ym
from lendlake.operators.joins import join_per_key
from lendlake.operators.ordered import previous_non_null, scan
from lendlake.operators.panel import pad_with_null_rows
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source
from lendlake.tape.collections import collections_of, read_published_collections
from lendlake.tape.installments import CASH, IS_PAYMENT, VAT
from lendlake.tape.payments import CASH_PARTS
from lendlake.tape.rows import IS_INSTALLMENT
from lendlake.tape.segments import mark_live, materialize_schedules

# Maps each parent key in the source tables to the foreign key columns that reference it.
FOREIGN_KEYS = {
    "contratos.id": (
        "cuotas.idcontratos",
        "contratos_acuerdos.idcontratos",
        "coches_vendidos.idcontratos",
        "logs_contratos.id_contrato",
        "logs_p2p.id_contrato",
    ),
    "contratos_acuerdos.id": ("cuotas_acuerdos.idcontratos",),
    "clientes.id": ("contratos.idclientes",),
    "coches_vendidos.id": ("coches_vendidos_costes.idcoches_vendidos",),
    "def_p2p.id": ("logs_p2p.p2p_nuevo",),
    "contratosestados.codigo_estado": ("logs_contratos.nuevo_estadov2",),
}


def source_integrity_audit(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check referential integrity: return each foreign key's null and orphan counts and its maximum rows per key.

    Parent and foreign key values are counted in a single aggregation, so no join is needed.
    """
    ledger = Ledger(spark, source, policy)

    def select_key_values(
        qualified_column: str, fk_columns: tuple[str, ...], is_parent_key: bool
    ) -> DataFrame:
        table_name, column = qualified_column.split(".")
        df = ledger.table(table_name)
        value_type = "text" if dict(df.dtypes)[column] == "string" else "number"
        return df.selectExpr(
            f"explode({array_of(fk_columns)}) AS link",
            f"{column} AS {value_type}",
            f"{is_parent_key} AS is_key",
        )

    all_fk_columns = [fk for fk_columns in FOREIGN_KEYS.values() for fk in fk_columns]
    value_counts_df = (
        union_by_name(
            *(
                select_key_values(key, fk_columns, is_parent_key=True)
                for key, fk_columns in FOREIGN_KEYS.items()
            ),
            *(
                select_key_values(fk, (fk,), is_parent_key=False)
                for fk in all_fk_columns
            ),
        )
        .groupBy("link", "number", "text")
        .agg(*aliased_columns(uses="count_if(NOT is_key)", is_known="bool_or(is_key)"))
        .selectExpr(
            "link", "uses", "is_known", "number IS NULL AND text IS NULL AS is_null"
        )
    )
    return (
        pad_with_null_rows(value_counts_df, link=all_fk_columns)
        .groupBy("link")
        .agg(
            *aliased_columns(
                row_count=total("uses"),
                null_rows=total("uses", "is_null"),
                orphan_rows=total("uses", "NOT is_null AND NOT is_known"),
                orphan_keys="count_if(NOT is_null AND NOT is_known)",
                max_rows_per_key="coalesce(max(uses) FILTER (WHERE NOT is_null), 0)",
            )
        )
    )


def payment_audit(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Validate original installments against the tape's rules, returning one row per violation with its discrepancy."""
    installments_df = Ledger(spark, source, policy).original_installments

    def select_violations(df: DataFrame, rule: str, gap_expr: str) -> DataFrame:
        return df.selectExpr(
            "installment_id", f"'{rule}' AS rule", "loan_id", f"{gap_expr} AS gap"
        )

    balances_df = scan(
        installments_df.filter("balance IS NOT NULL"),
        ["loan_id"],
        ["due_on", "installment_id"],
        {"before": previous_non_null("balance")},
    )
    component_sum = sum_null_as_zero(
        "principal",
        "interest",
        "origination_fee",
        "service_fee",
        "insurance",
        "insurance_capital",
        VAT,
    )
    payments_df = (
        installments_df.filter("amount_paid > 0")
        .groupBy("loan_id", *aliased_columns(amount_paid="-amount_paid"))
        .agg(*aliased_columns(first_paid_on="min(effective_on)"))
    )
    reversals_df = join_per_key(
        installments_df.filter("amount_paid < 0"),
        payments_df,
        ["loan_id", "amount_paid"],
        "left",
    )
    unmatched_df = reversals_df.filter(
        "NOT coalesce(first_paid_on <= effective_on, false)"
    )
    settled_df = installments_df.filter(f"state = '{codes.PAID}' AND amount_paid > 0")
    return select_report_columns(
        union_by_name(
            select_violations(balances_df, "balance_rises", "balance - before").filter(
                "gap > 0"
            ),
            select_violations(
                installments_df, "components_differ", f"{component_sum} - amount_due"
            ).filter(f"abs(gap) > {policy.tolerance}"),
            select_violations(
                settled_df, "paid_short", "amount_due - amount_paid"
            ).filter(f"gap > {policy.tolerance}"),
            select_violations(unmatched_df, "unmatched_reversal", "amount_paid"),
        )
    )


def reconcile_cash(ledger: Ledger, collections_df: DataFrame) -> DataFrame:
    """Reconcile monthly installment cash between the source and a collections tape. Both gaps should be 0.

    The tape excludes cash on superseded schedules and on rows that are neither regular payments
    nor payoffs; ``cash_gap`` is any remaining difference. ``allocation_gap`` is tape cash that is
    not accounted for by its allocated components or its ``unallocated`` amount.
    """
    paid_df = ledger.installments.filter(
        "effective_on IS NOT NULL AND (amount_paid != 0 OR payoff != 0)"
    )
    excluded_cash = sum_null_as_zero(
        f"IF({IS_PAYMENT}, 0, amount_paid)", "least(payoff, 0)"
    )
    source_df = (
        mark_live(paid_df, materialize_schedules(ledger))
        .join(ledger.tape_loans.select("loan_id"), "loan_id")
        .selectExpr(
            "effective_on",
            f"{CASH} AS source_cash",
            f"IF(is_live, 0, {CASH}) AS on_replaced_schedules",
            f"IF(is_live, {excluded_cash}, 0) AS in_other_states",
        )
    )
    tape_df = collections_df.filter(
        f"{IS_INSTALLMENT} AND effective_on IS NOT NULL"
    ).selectExpr(
        "effective_on",
        "actual_payment AS payments",
        "prepayment AS prepayments",
        f"{sum_null_as_zero(*(f'actual_{name}' for name in CASH_PARTS))} AS allocated",
        "actual_unallocated AS unallocated",
    )
    entries_df = union_by_name(source_df, tape_df)
    sum_exprs = {
        name: sum_money(name) for name in entries_df.drop("effective_on").columns
    }
    # Evaluate this in the aggregation; as a row filter, it would make Spark compute every tape amount twice.
    has_cash = "source_cash IS NOT NULL OR payments != 0 OR prepayments != 0 OR allocated != 0 OR unallocated != 0"
    return (
        entries_df.groupBy(*aliased_columns(ym=ym("effective_on")))
        .agg(*aliased_columns(**sum_exprs, has_cash=f"bool_or({has_cash})"))
        .filter("has_cash")
        .selectExpr(
            "* EXCEPT (has_cash)",
            "source_cash - on_replaced_schedules - in_other_states - payments - prepayments AS cash_gap",
            "payments + prepayments - allocated - unallocated AS allocation_gap",
        )
    )


def tape_cash_tie_out(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    tape_dir: str | None = None,
) -> DataFrame:
    """Reconcile source cash with the collections tape published under ``tape_dir``, or a newly built one if omitted."""
    ledger = Ledger(spark, source, policy)
    collections_df = (
        read_published_collections(spark, str(tape_dir), policy)
        if tape_dir
        else collections_of(ledger)
    )
    return select_report_columns(reconcile_cash(ledger, collections_df))
