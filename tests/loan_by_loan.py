"""Naive reference implementation of the portfolio and collections tape, iterating over loans, rows and months.

It shares no calculation code with the library and follows the default (Spanish) policy.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from datetime import date, timedelta
from decimal import Decimal
from itertools import pairwise

import pyarrow.parquet as pq

from lendlake.sources.schemas import SCHEMAS

CUTOFF = date(2025, 2, 1)
RUN_DATE = date(2025, 8, 5)
EXCLUDED_LOAN = 322
VAT, ZERO = Decimal("0.21"), Decimal(0)
COMPONENTS = {
    "principal": "cuotacapital",
    "origination_fee": "gastoapertura",
    "fee_vat": "cuota_gastoapertura_iva",
    "interest": "cuotainteres",
    "interest_vat": "cuota_intereses_iva",
    "service_fee": "cuotaservicios",
    "service_vat": "cuotaserviciosiva",
}


def month(day: date | None) -> int | None:
    return day and day.year * 100 + day.month


def get_amount(row: dict, column: str) -> Decimal:
    return row.get(column) or ZERO


def is_reversal(row: dict) -> bool:
    return (
        row.get("kind") in ("original", "agreement")
        and get_amount(row, "importepago") < 0
    )


def booked_loans(source_dir: str) -> Iterator[Loan]:
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    for row in tables["contratos"]:
        disbursed_on = row["fechabanco"] or date.min
        if (
            row["idproductos"] in (3, 13, 14)
            and row["estado"] != 2
            and date(2017, 1, 1) <= disbursed_on <= CUTOFF
        ):
            if row["id"] != EXCLUDED_LOAN:
                yield Loan(row, tables)


class Loan:
    def __init__(self, contract: dict, tables: dict[str, list[dict]]) -> None:
        self.contract, self.id = contract, contract["id"]
        self.amount = get_amount(contract, "importe")
        self.fee = get_amount(contract, "comisionapertura")
        agreement_rows = (
            row for row in tables["contratos_acuerdos"] if row["idcontratos"] == self.id
        )
        self.agreements = agreements = {
            row["id"]: row for row in agreement_rows if row["estado"] != 2
        }
        self.installments = [
            *(
                {**row, "segment": -1}
                for row in tables["cuotas"]
                if row["idcontratos"] == self.id
            ),
            *(
                {**r, "segment": r["idcontratos"]}
                for r in tables["cuotas_acuerdos"]
                if r["idcontratos"] in agreements
            ),
        ]
        self.sales = [
            row for row in tables["coches_vendidos"] if row["idcontratos"] == self.id
        ]
        self.sale_costs = tables["coches_vendidos_costes"]
        statuses = {
            row["codigo_estado"]: row["statusen"] for row in tables["contratosestados"]
        }
        log = [row for row in tables["logs_contratos"] if row["id_contrato"] == self.id]
        self.extended = any(row["nuevo_estadov2"] == "C33" for row in log)
        self.logged_months = {month(row["fecha"]) for row in log}
        self.log = sorted(
            (
                row["fecha_completa"],
                row["id"],
                month(row["fecha"]),
                statuses[row["nuevo_estadov2"]],
            )
            for row in log
            if row["fecha"] and statuses.get(row["nuevo_estadov2"])
        )
        owner_names = {row["id"]: row["nombrepq"] for row in tables["def_p2p"]}
        transfers = {
            (row["fecha_entrada"], row["p2p_nuevo"] is None, row["p2p_nuevo"])
            for row in tables["logs_p2p"]
            if row["id_contrato"] == self.id and row["fecha_entrada"]
        }
        self.hand_overs = [
            (timestamp.date(), owner_names.get(owner_id))
            for timestamp, _, owner_id in sorted(transfers)
        ]
        self.tape = self._tape()
        self.balance_rows: dict[int, dict] = {}

    def months(self) -> list[int]:
        return [
            ym
            for ym in range(month(self.contract["fechabanco"]), month(CUTOFF) + 1)
            if 1 <= ym % 100 <= 12
        ]

    def portfolio(self, strict: bool = False) -> list[dict]:
        rows, uncapped_balances = [], []
        status = None
        balance = self.amount
        balance_row = {}
        first_sale = next(
            (
                row
                for row in self.tape
                if row["kind"] == "sale" and row["importepago"] > 0
            ),
            None,
        )
        for period, ym in enumerate(self.months()):
            surplus = (
                first_sale["importepago"] - balance
                if period and first_sale and first_sale["ym"] == ym
                else ZERO
            )
            payments = [
                row for row in self.tape[1:] if month(row["fechapagoefectiva"]) == ym
            ]
            if on_time := [row for row in payments if month(row["fecha"]) >= ym]:
                balance_row = min(
                    on_time,
                    key=lambda row: (row["balance"], is_reversal(row), row["segment"]),
                )
            elif payments:
                balance_row = max(
                    payments, key=lambda row: (row["segment"], row["fecha"], row["id"])
                )
            balance, self.balance_rows[ym] = (
                balance_row.get("balance", balance),
                balance_row,
            )
            status = self._evidence(ym, period) or status
            reported_status = "Amortized" if self._has_finished(ym) else status
            uncapped_balances.append(
                ZERO if reported_status in ("Amortized", "CS") else balance
            )
            capped_balance = min(
                uncapped_balances if strict else uncapped_balances[-2:]
            )
            rows.append(
                {
                    "loan_id": self.id,
                    "ym": ym,
                    "period": period,
                    "status": (
                        "Amortized"
                        if reported_status == "PL" and capped_balance == 0
                        else reported_status
                    ),
                    "balance": capped_balance,
                    "has_payment": bool(payments) or period == 0,
                    "paid": sum(
                        get_amount(row, "importepago")
                        + get_amount(row, "pagocancelacion")
                        for row in payments
                    ),
                    "sale_fee": max(surplus, ZERO),
                    "next_due": self._next_due(ym),
                    "month_end_owner": self._owner_at_end_of(ym),
                    **self._schedule(ym),
                }
            )
        return rows

    def repaired(self) -> list[dict]:
        rows = self.portfolio()
        payments = [
            row
            for row in self.tape[1:]
            if row["kind"] != "sale" and row["fechapagoefectiva"]
        ]
        for row in rows:
            row["balance_before"], balance_row = (
                row["balance"],
                self.balance_rows[row["ym"]],
            )
            paid_rows = [
                p
                for p in payments
                if not is_reversal(p) and month(p["fechapagoefectiva"]) <= row["ym"]
            ]
            if (
                is_reversal(balance_row)
                and paid_rows
                and balance_row["segment"] == max(p["segment"] for p in paid_rows)
            ):
                row["balance"] = min(
                    row["balance"],
                    *(
                        p["balance"]
                        for p in paid_rows
                        if p["segment"] == balance_row["segment"]
                    ),
                )
            row["corrected"] = row["balance"] != row["balance_before"]
        return rows

    def reported(self) -> dict[int, dict]:
        rows = self.repaired()
        for row in rows:
            if self._is_closed_legacy(row["ym"]):
                row.update(status="Amortized", balance=ZERO)
            elif (
                row["status"] == "CPL"
                and month(self.contract["coche_cambio_trafico"] or date.max) > row["ym"]
            ):
                row["status"] = "RPL"
        return {row["ym"]: row for row in rows}

    def cash_splits(self) -> list[tuple[int, dict[str, Decimal]]]:
        """Return ``(row_seq, cash allocation)`` for each day's payments, each payoff and each sale."""
        installments = [
            row for row in self.tape if row["kind"] in ("original", "agreement")
        ]
        payments = [
            row for row in installments if row["estado"] in "01" and row["importepago"]
        ]
        allocations = [
            self._split_day(
                [row for row in payments if row["fechapagoefectiva"] == day]
            )
            for day in {row["fechapagoefectiva"] for row in payments} - {None}
        ]
        payoffs = (
            row for row in installments if get_amount(row, "pagocancelacion") > 0
        )
        allocations += [
            (row["row_seq"], self._split_payoff(row, payments) | self._early_fee(row))
            for row in payoffs
        ]
        for sale in (
            row for row in self.tape if row["kind"] == "sale" and row["fecha"]
        ):
            costs = (
                cost
                for cost in self.sale_costs
                if cost["idcoches_vendidos"] == sale["id"]
            )
            principal = sale["importepago"] - sum(
                get_amount(cost, "importe") for cost in costs if cost["idtipo"] == 10
            )
            allocation = {
                "payment": sale["importepago"],
                "principal": principal,
                "car_sale": get_amount(sale, "importe"),
            }
            allocations.append(
                (
                    sale["row_seq"],
                    allocation | {"unallocated": sale["importepago"] - principal},
                )
            )
        return allocations

    def terms(self, sorted_rows: list[dict]) -> Iterator[dict]:
        """Yield the loan terms for each collections tape row, forward-filling missing values."""
        original_contract, current_terms = self.contract, {}
        for row in sorted_rows:
            contract = (
                self.agreements[row["segment"]]
                if row["kind"] == "agreement"
                else original_contract
            )
            updates = (
                {"matures_on": contract["fechafin"]} if row["kind"] != "filler" else {}
            )
            if row["kind"] not in ("sale", "filler"):
                updates |= {
                    "segment": row["segment"],
                    "signed_on": contract[
                        "fechabanco" if contract is original_contract else "fechaalta"
                    ],
                    "amount": contract["importe"],
                    "origination_fee": contract.get("comisionapertura", ZERO),
                    "term": contract["numcuotas"],
                }
            current_terms = current_terms | {
                name: current_terms.get(name) if value is None else value
                for name, value in updates.items()
            }
            yield current_terms

    def collections(self) -> list[dict]:
        portfolio_by_month = self.reported()
        actuals = defaultdict(lambda: defaultdict(Decimal))
        for row_seq, allocation in self.cash_splits():
            for name, amount in allocation.items():
                actuals[row_seq][name] += amount
        repaid_on = self.contract["fechafinreal"] or date.max
        event_months = self.logged_months | (
            {month(repaid_on)} if repaid_on <= CUTOFF else set()
        )
        filler_rows = [
            {"kind": "filler", "ym": ym}
            for ym in set(portfolio_by_month) - {row["ym"] for row in self.tape}
        ]
        sorted_rows = sorted(
            self.tape + filler_rows,
            key=lambda row: (row["ym"] or 999999, row.get("row_seq", -1)),
        )
        records, principal, fee = [], ZERO, ZERO
        for (row, next_row), terms in zip(
            pairwise([*sorted_rows, {"ym": None}]), self.terms(sorted_rows), strict=True
        ):
            cash = actuals[row.get("row_seq")]
            principal = principal + cash["principal"]
            fee = fee + cash["origination_fee"]
            recovered = min(principal, self.amount - self.fee * (self.id > 3318))
            outstanding = self.amount - recovered - fee * (self.id > 3318)
            eom_snapshot = (
                portfolio_by_month.get(row["ym"], {})
                if next_row["ym"] != row["ym"]
                else {}
            )
            records.append(
                {
                    "loan_id": self.id,
                    "ym": row["ym"],
                    "row_no": len(records) + 1,
                    "row_seq": row.get("row_seq"),
                    **terms,
                    "product_type": "Individual",
                    "status_ym": (
                        row["ym"]
                        if eom_snapshot and row["ym"] in event_months
                        else None
                    ),
                    "kind": row["kind"],
                    "effective_on": row.get("fechapagoefectiva"),
                    "scheduled_balance": row.get("balance"),
                    "prepayment": max(get_amount(row, "pagocancelacion"), ZERO),
                    "cash": cash,
                    "payment_owner": self._owner_on(row.get("fechapagoefectiva")),
                    "principal_recovered": recovered,
                    "pending_fee": self.fee - fee,
                    "principal_outstanding": (
                        ZERO if self._is_closed_legacy(row["ym"] or 0) else outstanding
                    ),
                    "eom_status": eom_snapshot.get("status"),
                    "eom_balance": eom_snapshot.get("balance"),
                    "eom_owner": eom_snapshot.get("month_end_owner"),
                }
            )
        return records

    def _live_installments(self) -> Iterator[dict]:
        sorted_rows = sorted(
            self.installments, key=lambda row: (row["fecha"], row["segment"], row["id"])
        )
        segments = sorted({row["segment"] for row in sorted_rows})
        positions = [
            [n for n, row in enumerate(sorted_rows, 1) if row["segment"] == segment]
            for segment in segments
        ]
        last_paid = [
            max(
                (
                    n
                    for n in segment_positions
                    if sorted_rows[n - 1]["fechapagoefectiva"]
                ),
                default=0,
            )
            for segment_positions in positions
        ]
        for i, segment_positions in enumerate(positions):
            if i == len(positions) - 1:
                low, high = last_paid[i - 1] if i else 0, len(sorted_rows)
            elif last_paid[i] < positions[i + 1][0]:
                low, high = 0, positions[i + 1][0]
            elif i == 0 or last_paid[i - 1] < segment_positions[0]:
                low, high = 0, last_paid[i]
            else:
                low, high = last_paid[i - 1] + 1, positions[i + 1][0]
            yield from (
                sorted_rows[n - 1] for n in segment_positions if low <= n <= high
            )

    def _tape(self) -> list[dict]:
        disbursed_on = self.contract["fechabanco"]
        rows = [
            {
                "kind": "origination",
                "segment": -1,
                "estado": "1",
                "fecha": disbursed_on,
                "fechapagoefectiva": disbursed_on,
            }
        ]
        for row in sorted(
            self._live_installments(),
            key=lambda row: (row["segment"] != -1, row["fecha"], row["id"]),
        ):
            rows.append(
                {**row, "kind": "original" if row["segment"] == -1 else "agreement"}
            )
        for sale in sorted(
            self.sales,
            key=lambda row: (row["fechapagoefectivo"] or date.max, row["id"]),
        ):
            paid_on = sale["fechapagoefectivo"]
            net_proceeds = get_amount(sale, "importe") - get_amount(
                sale, "devolucion_exceso_venta"
            )
            dates = {"fecha": paid_on, "fechapagoefectiva": paid_on}
            rows.append(
                {
                    **sale,
                    **dates,
                    "kind": "sale",
                    "segment": 0,
                    "estado": "0",
                    "importepago": net_proceeds,
                }
            )

        balance = self.amount
        last_due = max(row["fecha"] or date.min for row in rows)
        for row_seq, row in enumerate(rows):
            row.update(row_seq=row_seq, before=balance)
            if row["kind"] == "sale":
                balance = max(balance - row["importepago"], ZERO)
            elif row.get("capitalpendiente") is not None:
                balance = row["capitalpendiente"]
            elif row["kind"] == "agreement" and row["fechapago"]:
                balance = ZERO
            paid_since_last_due = (
                row["estado"] == "1"
                and (row["fechapagoefectiva"] or date.min) >= last_due
            )
            row.update(
                balance=balance,
                ym=month(row["fechapagoefectiva" if paid_since_last_due else "fecha"]),
            )
        return rows

    def _evidence(self, ym: int, period: int) -> str | None:
        repaid_on = self.contract["fechafinreal"]
        if month(repaid_on) == ym and repaid_on <= CUTOFF:
            return "Amortized"
        if logged_statuses := [
            status for _, _, log_ym, status in self.log if log_ym == ym
        ]:
            return logged_statuses[-1]
        paid_rows = [
            row
            for row in self.tape[1:]
            if month(row["fecha"]) == ym and row["fechapagoefectiva"]
        ]
        if any(
            row["estado"] == "5" and month(row["fechapagoefectiva"]) <= ym
            for row in paid_rows
        ):
            return "Amortized"
        original_rows = (
            row
            for row in paid_rows
            if row["kind"] == "original" and row["estado"] == "1"
        )
        return (
            "PL"
            if period == 0
            or any(month(row["fechapagoefectiva"]) == ym for row in original_rows)
            else None
        )

    def _has_finished(self, ym: int) -> bool:
        for segment in {row["segment"] for row in self.installments}:
            rows = [
                row
                for row in self.installments
                if row["segment"] == segment and row["numdelacuota"] is not None
            ]
            last_installment_no = max(
                (row["numdelacuota"] for row in rows), default=None
            )
            payment_dates = [
                row["fechapagoefectiva"] or date.max
                for row in rows
                if row["numdelacuota"] == last_installment_no
            ]
            if (
                month(
                    max(
                        (day for day in payment_dates if day <= CUTOFF),
                        default=date.max,
                    )
                )
                <= ym
            ):
                return True
        return False

    def _next_due(self, ym: int) -> date | None:
        rows = [row for row in self.tape if row["kind"] in ("original", "agreement")]
        paid_keys = [
            (row["fecha"], row["segment"])
            for row in rows
            if month(row["fechapagoefectiva"] or date.max) <= ym
        ]
        if paid_keys:
            rows = [
                row
                for row in rows
                if row["segment"] == max(paid_keys)[1]
                and row["fecha"] > max(paid_keys)[0]
            ]
        return min((row["fecha"] for row in rows), default=None)

    def _schedule(self, ym: int) -> dict:
        rows_to_date = [
            row for row in self.tape if row["kind"] != "sale" and row["ym"] <= ym
        ]
        segment = max(row["segment"] for row in rows_to_date)
        rows = sorted(
            (row for row in rows_to_date if row["segment"] == segment),
            key=lambda row: row["ym"],
        )
        recovered = ZERO
        for row in rows:
            if get_amount(row, "pagocancelacion"):
                recovered += max(row["pagocancelacion"], ZERO)
            elif get_amount(row, "importepago") >= get_amount(row, "importecuota"):
                recovered += get_amount(row, "cuotacapital") + get_amount(
                    row, "gastoapertura"
                )
            else:
                recovered += get_amount(row, "importepago")
        return {
            "segment": segment,
            "segment_opening": rows[0]["before"],
            "segment_recovered": recovered,
        }

    def _split_day(self, rows: list[dict]) -> tuple[int, dict[str, Decimal]]:
        late_fee = overpayment = ZERO
        for row in (row for row in rows if row["fechapago"]):
            excess = row["importepago"] - get_amount(row, "importecuota")
            if row["fechapago"] > row["fecha"] + timedelta(days=5):
                late_fee += excess * (row["importepago"] > 0)
            elif excess > 0 and row["importecuota"]:
                overpayment += excess

        def get_net_amount(column: str) -> Decimal:
            return sum(
                (
                    -get_amount(row, column)
                    if is_reversal(row)
                    else get_amount(row, column)
                )
                for row in rows
            )

        allocation = {
            name: get_net_amount(column) for name, column in COMPONENTS.items()
        }
        allocation["interest"] += overpayment
        allocation |= {
            "insurance": get_net_amount("cuotaseguro")
            + get_net_amount("cuotasegurocapital"),
            "late_fee": max(late_fee, ZERO),
        }
        payment = sum(row["importepago"] for row in rows)
        shortfall = sum(allocation.values()) - payment
        allocation |= {
            "payment": payment,
            "unallocated": -shortfall,
            "other_fees": overpayment if overpayment <= 3 else ZERO,
        }
        if allocation["payment"] > 0 and shortfall > Decimal("0.02"):
            allocation["service_fee"] -= round(shortfall / (1 + VAT), 2)
            allocation["service_vat"] -= round(shortfall * VAT / (1 + VAT), 2)
            allocation["unallocated"] = ZERO
        return rows[0]["row_seq"], allocation

    def _split_payoff(self, row: dict, payments: list[dict]) -> dict[str, Decimal]:
        def get_repaid_amount(column: str) -> Decimal:
            return sum(
                get_amount(payment, column) * (1 if payment["importepago"] > 0 else -1)
                for payment in payments
            )

        payoff_amount = row["pagocancelacion"]
        has_separate_fee = self.id > 3318
        fee_owed = (self.fee - get_repaid_amount("gastoapertura")) * has_separate_fee
        if self.extended:
            return {"origination_fee": fee_owed, "principal": payoff_amount - fee_owed}
        principal = min(
            payoff_amount,
            max(
                self.amount
                - self.fee * has_separate_fee
                - get_repaid_amount("cuotacapital"),
                ZERO,
            ),
        )
        fee = min(payoff_amount - principal, max(fee_owed, ZERO))
        is_vat_applicable = self.id >= 12801 and (
            row["fechapagoefectiva"] or date.max
        ) >= date(2024, 10, 1)
        vat = (
            min(payoff_amount - principal - fee, round(fee * VAT, 2))
            * is_vat_applicable
        )
        interest = payoff_amount - principal - fee - vat
        return {
            "principal": principal,
            "origination_fee": fee,
            "fee_vat": vat,
            "interest": interest,
        }

    def _early_fee(self, row: dict) -> dict[str, Decimal]:
        principal = row["before"]
        if row["kind"] == "original":
            net_balances = (
                prior_row.get("capitalpendiente_sga")
                for prior_row in reversed(self.tape[: row["row_seq"]])
            )
            principal = next(
                (net for net in net_balances if net is not None),
                principal - self.fee * (row["row_seq"] == 1),
            )
        return {
            "early_fee": round(
                principal * get_amount(self.contract, "comision_amortizacion") / 100, 2
            )
        }

    def _owner_on(self, day: date | None) -> str | None:
        intervals = pairwise([*self.hand_overs, (RUN_DATE, None)])
        return next(
            (
                owner
                for (start, owner), (end, _) in intervals
                if day and start <= day <= end
            ),
            None,
        )

    def _owner_at_end_of(self, ym: int) -> str | None:
        return next(
            (
                owner
                for day, owner in reversed(self.hand_overs)
                if month(day - timedelta(days=1)) <= ym
            ),
            None,
        )

    def _is_closed_legacy(self, ym: int) -> bool:
        return (
            9 <= self.id <= 700
            and self.id not in (108, 277, 430, 546, 577, 600)
            and ym >= 202101
        )
