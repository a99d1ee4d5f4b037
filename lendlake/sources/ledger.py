"""Views of the source tables with the library's canonical column names.

Every view is lazy, so a job reads only the tables, columns and row groups it needs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lendlake import codes
from lendlake.functions.columns import literal, is_in, union_by_name
from lendlake.functions.months import ym
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources.tables import Source, broadcast_if_small, read_table, source_id

_INSTALLMENT_COLUMNS = (
    "id AS installment_id",
    "numdelacuota AS number",
    "estado AS state",
    "fecha AS due_on",
    "fechapago AS paid_on",
    "fechapagoefectiva AS effective_on",
    "importecuota AS amount_due",
    "importepago AS amount_paid",
    "cuotacapital AS principal",
    "cuotainteres AS interest",
    "capitalpendiente AS balance",
    "pagocancelacion AS payoff",
)

# Instalment components charged on original schedules but not on restructuring agreements.
_ORIGINAL_COMPONENTS = {
    "origination_fee": "gastoapertura",
    "service_fee": "cuotaservicios",
    "insurance": "cuotaseguro",
    "insurance_capital": "cuotasegurocapital",
    "interest_vat": "cuota_intereses_iva",
    "service_vat": "cuotaserviciosiva",
    "fee_vat": "cuota_gastoapertura_iva",
}


@dataclass(frozen=True)
class Ledger:
    """Lazy views of the lender's source tables for a given reporting policy."""

    spark: SparkSession
    source: Source
    policy: Policy = DEFAULT_POLICY

    def table(self, name: str) -> DataFrame:
        """Read a raw source table."""
        return read_table(self.spark, self.source, name)

    @cached_property
    def source_id(self) -> str | None:
        """The fingerprint of the source's current contents, if available."""
        return source_id(self.spark, self.source)

    @cached_property
    def loans(self) -> DataFrame:
        """All loans, regardless of product or state. ``amount`` includes ``opening_fee``."""
        return self.table("contratos").selectExpr(
            "id AS loan_id",
            "idclientes AS customer_id",
            "idproductos AS product",
            "estado AS loan_state",
            "fechabanco AS paid_out_on",
            f"{ym('fechabanco')} AS vintage_ym",
            "importe AS amount",
            "comisionapertura AS opening_fee",
            "numcuotas AS term",
            "fechafin AS matures_on",
            "fechafinreal AS repaid_on",
            "tipo_interes AS rate",
            "idp2p AS owner_id",
            "formapago AS pay_method",
            "comision_amortizacion AS early_fee_percent",
            "coche_tasacion AS appraisal",
            "coche_cambio_trafico AS title_transferred_on",
            "coche_matricula AS plate",
        )

    @cached_property
    def booked_loans(self) -> DataFrame:
        """Loans in reporting scope: non-void loans of the policy's products, disbursed on or after its start date."""
        policy = self.policy
        is_booked = (
            f"{is_in('product', policy.products)} AND loan_state != {codes.VOID}"
            f" AND paid_out_on >= {literal(policy.start)}"
        )
        if policy.apply_loan_lists:
            is_booked = (
                f"({is_booked} AND NOT {is_in('loan_id', policy.excluded_loans)})"
                f" OR ({is_in('loan_id', policy.forced_loans)} AND paid_out_on IS NOT NULL)"
            )
        return self.loans.filter(is_booked)

    @cached_property
    def loans_at_cutoff(self) -> DataFrame:
        """Booked loans disbursed on or before the cut-off."""
        return self.booked_loans.filter(f"paid_out_on <= {literal(self.policy.cutoff)}")

    @cached_property
    def tape_loans(self) -> DataFrame:
        """Loans for the portfolio and collections tapes, which always omit loans on finance's exclusion list."""
        return self.loans_at_cutoff.filter(
            f"NOT {is_in('loan_id', self.policy.excluded_loans)}"
        )

    def booked(self, df: DataFrame, *loan_columns: str) -> DataFrame:
        """Inner join ``df`` to the booked loans, adding ``loan_columns``.

        Aggregate by loan before this join, not after it. A downstream aggregation would reuse the
        join's partitioning, which stops Spark from splitting the skewed partition of a very large loan.
        """
        return df.join(
            self.booked_loans.selectExpr("loan_id", *loan_columns), "loan_id"
        )

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("clientes").selectExpr(
            "id AS customer_id",
            "def_fechanacimiento AS born_on",
            "sueldo_neto AS salary",
            "def_nifcif AS tax_id",
            "def_provincia AS province",
        )

    @cached_property
    def agreements(self) -> DataFrame:
        """Restructuring agreements, including void ones. Each is one ``segment`` of its loan."""
        return self.table("contratos_acuerdos").selectExpr(
            "id AS segment",
            "idcontratos AS loan_id",
            f"estado = {codes.VOID} AS is_void",
            "fechaalta AS signed_on",
            "importe AS amount",
            "numcuotas AS term",
            "fechafin AS matures_on",
        )

    @cached_property
    def original_installments(self) -> DataFrame:
        """Instalments of the loans' original repayment schedules."""
        return rename_installment_columns(self.table("cuotas"))

    @cached_property
    def agreement_schedules(self) -> DataFrame:
        """Instalments of all agreements, with ``segment`` but no ``loan_id``."""
        return self.table("cuotas_acuerdos").selectExpr(
            "idcontratos AS segment",
            *_INSTALLMENT_COLUMNS,
            *(f"CAST(0 AS DECIMAL(12, 2)) AS {name}" for name in _ORIGINAL_COMPONENTS),
            "CAST(NULL AS DECIMAL(12, 2)) AS net_balance",
        )

    @cached_property
    def agreement_installments(self) -> DataFrame:
        """Instalments of all agreements, with the agreement's ``loan_id``, ``is_void`` flag and ``terms``."""
        terms = "(signed_on, amount, CAST(0 AS DECIMAL(12, 2)) AS origination_fee, term, matures_on) AS terms"
        agreements = self.agreements.selectExpr("segment", "loan_id", "is_void", terms)
        return self.agreement_schedules.join(agreements, "segment")

    @cached_property
    def installments(self) -> DataFrame:
        """The union of instalments from original schedules and non-void agreements."""
        return union_by_name(
            self.original_installments,
            self.agreement_installments.filter("NOT is_void").drop("is_void"),
        )

    @cached_property
    def sales(self) -> DataFrame:
        """Sales of repossessed cars. ``net_paid`` is the sale price less any refunded surplus."""
        return self.table("coches_vendidos").selectExpr(
            "id AS sale_id",
            "idclientes AS customer_id",
            "idcontratos AS loan_id",
            "fechaalta AS sold_on",
            "fechapagoefectivo AS cashed_on",
            "importe AS price",
            "capitalpendiente AS debt",
            "devolucion_exceso_venta AS returned",
            "coalesce(importe, 0) - coalesce(devolucion_exceso_venta, 0) AS net_paid",
        )

    @cached_property
    def sale_costs(self) -> DataFrame:
        return self.table("coches_vendidos_costes").selectExpr(
            "idcoches_vendidos AS sale_id",
            "idtipo AS cost_type",
            "tipo AS cost_name",
            "categoria AS category",
            "importe AS cost",
        )

    @cached_property
    def log(self) -> DataFrame:
        """The status log with its raw codes. May contain exact duplicate rows."""
        return rename_log_columns(self.table("logs_contratos"))

    @cached_property
    def status_codes(self) -> DataFrame:
        return broadcast_if_small(self.table("contratosestados")).toDF("code", "status")

    @cached_property
    def status_entries(self) -> DataFrame:
        """The status log with each row's new status (``status_in``), null for an unknown code."""
        return self.log.join(
            self.status_codes.toDF("code_in", "status_in"), "code_in", "left"
        )

    @cached_property
    def status_log(self) -> DataFrame:
        """The status log with both the new status (``status_in``) and the previous status (``status_out``)."""
        return decode_statuses(self.log, self.status_codes)

    @cached_property
    def extended_loans(self) -> DataFrame:
        """One row, with ``extended`` true, for each loan that was ever logged as extended."""
        extension_events = self.log.filter(f"code_in = '{codes.EXTENSION_CODE}'")
        return (
            extension_events.select("loan_id")
            .distinct()
            .selectExpr("loan_id", "true AS extended")
        )

    @cached_property
    def hand_overs(self) -> DataFrame:
        """Transfers of loans to funding owners. May contain duplicates or null timestamps."""
        return self.table("logs_p2p").toDF("loan_id", "handed_at", "owner_id")

    @cached_property
    def owners(self) -> DataFrame:
        return broadcast_if_small(self.table("def_p2p")).toDF("owner_id", "owner")


def rename_installment_columns(raw_df: DataFrame) -> DataFrame:
    """Map original instalments, batch or streaming, to the canonical column names."""
    return raw_df.selectExpr(
        "idcontratos AS loan_id",
        f"bigint({codes.ORIGINAL_SEGMENT}) AS segment",
        *_INSTALLMENT_COLUMNS,
        *(f"{column} AS {name}" for name, column in _ORIGINAL_COMPONENTS.items()),
        "capitalpendiente_sga AS net_balance",
    )


def rename_log_columns(raw_df: DataFrame) -> DataFrame:
    """Map status log rows, batch or streaming, to the canonical column names."""
    return raw_df.selectExpr(
        "id AS log_id",
        "id_contrato AS loan_id",
        "fecha AS logged_on",
        "fecha_completa AS recorded_at",
        "capitalpendiente AS capital",
        "nuevo_estadov2 AS code_in",
        "estado_anteriorv2 AS code_out",
    )


def decode_statuses(log: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Add ``status_in`` and ``status_out`` to log rows; unknown codes map to null."""
    with_status_in = log.join(
        status_codes.toDF("code_in", "status_in"), "code_in", "left"
    )
    return with_status_in.join(
        status_codes.toDF("code_out", "status_out"), "code_out", "left"
    )
