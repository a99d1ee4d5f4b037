"""A small loan book of edge cases for tests. All data, including names and IDs, is synthetic.

Values are sampled from short lists, so ties and boundary dates are common. The data covers same-day rows,
reversals, overlapping schedules, multiple sales of one vehicle, backdated and duplicate log rows, orphaned
foreign keys, and nulls wherever the source allows them. One loan is a hot key with a third of the rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta

from tests.support import STATUS_CODES

HOT_LOAN = 4242
LOAN_IDS = (
    8,
    9,
    108,
    322,
    577,
    700,
    701,
    770,
    3318,
    3319,
    HOT_LOAN,
    *range(12790, 12830),
)

_BOUNDARY_DATES = (
    "2016-12-31 2017-01-01 2020-12-31 2021-01-01 2022-06-30 2022-07-01 2023-07-31 2023-12-31 2024-01-01 2024-09-30 "
    "2024-10-01 2025-01-31 2025-02-01 2025-02-02 2025-02-28 2025-04-30 2025-07-31 2025-08-01 2025-08-05 2025-08-06"
).split()
_AMOUNTS = (0, 0.5, 2.5, 10, 10.02, 10.03, 13, 13.01, 50.5, 100, 100, 250.25)
_COMPONENTS = (
    "cuota_intereses_iva cuotaservicios cuotaserviciosiva cuotaseguro cuotasegurocapital gastoapertura "
    "cuota_gastoapertura_iva"
).split()


def generate_edge_case_book(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table that grows with the loan book, keyed by table name."""
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def nullable(value, null_rate: float = 0.12):
        return None if rng.random() < null_rate else value

    def random_date() -> date:
        if rng.random() < 0.2:
            return date.fromisoformat(pick(*_BOUNDARY_DATES))
        year, month = pick(
            *((2024, month) for month in range(3, 13)), (2025, 1), (2025, 3), (2025, 5)
        )
        return date(year, month, pick(1, 1, 15, 28))

    def random_timestamp() -> datetime:
        return datetime.combine(
            random_date(), pick(time(0), time(12), time(23, 59, 59))
        )

    def random_loan_id() -> int:
        return HOT_LOAN if rng.random() < 1 / 3 else pick(*LOAN_IDS[:-3], 99999)

    def make_installment(row_id: int, parent_id: int) -> dict:
        due_on = random_date()
        paid_on = due_on + timedelta(
            days=pick(-370, -31, 0, 0, 0, 5, 6, 30, 31, 44, 45, 90, 91)
        )
        return {
            "id": row_id,
            "idcontratos": parent_id,
            "numdelacuota": nullable(rng.randrange(9)),
            "estado": pick(*"0111134555"),
            "fecha": due_on,
            "fechapago": nullable(paid_on),
            "fechapagoefectiva": nullable(
                paid_on + timedelta(days=pick(0, 0, 0, 40)), 0.35
            ),
            "importecuota": nullable(pick(*_AMOUNTS)),
            "importepago": nullable(pick(*_AMOUNTS) * pick(1, 1, 1, -1)),
            "cuotainteres": nullable(pick(*_AMOUNTS)),
            "cuotacapital": nullable(pick(*_AMOUNTS, -20)),
            "capitalpendiente": nullable(pick(0, 100.5, 101.5, *range(200, 1600, 50))),
            "pagocancelacion": nullable(pick(0, -5, 300, 960, 1010, 2000), 0.8),
        }

    customers = [
        {
            "id": customer_id,
            "def_fechanacimiento": nullable(
                pick("1900-01-01", "1985-08-31", "1995-07-09", "2025-03-01")
            ),
            "sueldo_neto": nullable(pick(0, 499.99, 500, 1800, 24000)),
            "def_nifcif": nullable(
                pick(
                    "",
                    " ",
                    "ñ1",
                    "Ñ1",
                    "p1",
                    *(f"{pick('t', 'T', ' t')}{n}" for n in range(30)),
                )
            ),
            "def_provincia": nullable(pick("", "Norte", "norte ", "Sur", "unknown")),
        }
        for customer_id in range(1, 31)
    ]
    loans = [
        {
            "id": loan_id,
            "idclientes": nullable(pick(1, 1, 1, 1, 1, 1, *range(1, 25), 999)),
            "idproductos": pick(3, 3, 3, 13, 13, 13, 14, 14, 14, 40),
            "estado": pick(0, 1, 1, 1, 1, 1, 1, 1, 3, 3, 2),
            "fechabanco": nullable(
                pick(
                    random_date(), random_date() - timedelta(days=200), date(2021, 3, 9)
                ),
                0.05,
            ),
            "importe": nullable(pick(0, 700, 1000, 1000, 1500)),
            "comisionapertura": nullable(pick(0, 50, 50.5, 120)),
            "numcuotas": nullable(pick(12, 24)),
            "fechafinreal": nullable(random_date(), 0.7),
            "tipo_interes": nullable(pick(0, 0.5, 23.9)),
            "idp2p": nullable(pick(1, 2, 4, 99)),
            "formapago": nullable(pick(1, 1, 6)),
            "comision_amortizacion": nullable(pick(0, 0.5, 1)),
            "coche_tasacion": nullable(pick(0, 1000, 2000, 5000)),
            "coche_cambio_trafico": nullable(random_date(), 0.5),
            "coche_matricula": nullable(
                pick("", 'a,"b"', *(f"{pick('p', 'P')}{n} " for n in range(60)))
            ),
        }
        for loan_id in LOAN_IDS
    ]
    loans[LOAN_IDS.index(HOT_LOAN)].update(
        idproductos=13, estado=1, fechabanco="2017-01-01", formapago=1
    )

    original_installments = [
        {
            **make_installment(row_id, random_loan_id()),
            **{
                component: nullable(pick(0, 0.5, 2.1, 10), 0.3)
                for component in _COMPONENTS
            },
            "capitalpendiente_sga": nullable(pick(0, 90, 800), 0.5),
        }
        for row_id in range(1, 700)
    ]
    original_installments += [
        {**row, "id": 1000 + row["id"]} for row in rng.sample(original_installments, 25)
    ]

    agreements = [
        {
            "id": agreement_id,
            "idcontratos": random_loan_id(),
            "estado": pick(1, 1, 3, 2),
            "fechaalta": nullable(random_date()),
            "importe": nullable(900),
        }
        for agreement_id in range(1, 50)
    ]
    codes = (
        *STATUS_CODES,
        "NPL",
        "NPL",
        "NPL",
        "PL",
        "PL",
        "PL",
        "PL",
        "IMP",
        "npl",
        "",
        None,
    )
    status_log = []
    for row_id in range(1, 600):
        recorded_at = random_timestamp()
        old_status, new_status = pick(
            ("IMP", "NPL"), ("NPL", "LLR"), *[(pick(*codes), pick(*codes))] * 12
        )
        status_log.append(
            {
                "id": row_id,
                "id_contrato": random_loan_id(),
                "fecha": nullable(
                    recorded_at.date() - timedelta(days=pick(0, 0, 0, 1, 45, -20))
                ),
                "fecha_completa": recorded_at,
                "capitalpendiente": nullable(pick(*_AMOUNTS), 0.3),
                "nuevo_estadov2": new_status,
                "estado_anteriorv2": old_status,
            }
        )

    # Each of the first customer's loans is an extension of the previous one.
    extension_chain = [
        row for row in loans if row["idclientes"] == 1 and row["fechabanco"]
    ]
    for n, (previous_loan, next_loan) in enumerate(
        zip(extension_chain, extension_chain[1:]), start=2000
    ):
        payoff = {"pagocancelacion": 500, "fechapagoefectiva": next_loan["fechabanco"]}
        original_installments.append(make_installment(n, previous_loan["id"]) | payoff)
        status_log.append(
            {
                "id": n,
                "id_contrato": previous_loan["id"],
                "fecha_completa": random_timestamp(),
                "nuevo_estadov2": "C33",
            }
        )

    loan_transfers = [
        {
            "id_contrato": random_loan_id(),
            "fecha_entrada": nullable(random_timestamp()),
            "p2p_nuevo": nullable(pick(1, 2, 3, 4, 5, 99)),
        }
        for _ in range(200)
    ]
    sales = [
        {
            "id": sale_id,
            "idclientes": nullable(pick(*range(1, 31), 999)),
            "idcontratos": random_loan_id(),
            "fechaalta": nullable(random_date()),
            "fechapagoefectivo": nullable(random_date()),
            "importe": nullable(pick(0, 100, 400, 2000), 0.25),
            "capitalpendiente": nullable(pick(300, 900)),
            "devolucion_exceso_venta": nullable(pick(0, 150), 0.4),
        }
        for sale_id in range(1, 60)
    ]
    costs = [
        {
            "idcoches_vendidos": rng.randrange(1, 65),
            "idtipo": pick(1, 2, 9, 10, 11),
            "tipo": nullable("cost"),
            "categoria": nullable(pick("tow", " Tow", "a,\nb"), 0.4),
            "importe": nullable(pick(*_AMOUNTS, -8)),
        }
        for _ in range(160)
    ]
    listings = [
        {
            "archivo": pick(
                "APL-x.csv",
                "a npl y cpr",
                "NPL_old cs",
                "écs",
                "docs",
                "CPL",
                "(LLR)",
                "cps2 CPR",
                "Cps",
            ),
            "periodo": nullable(
                pick(
                    *["202504", "202505.0", "202506", "202507"] * 3,
                    "202503",
                    "202513",
                    "202504\n",
                    "",
                )
            ),
            "numero": nullable(pick(*LOAN_IDS, 2**21, 2**40) * pick(1, 1, -1)),
            "entra": nullable(
                pick(
                    *["2025-04-30", "2024-02-29 10:00"] * 3,
                    "2025-05-01",
                    "2025-02-30",
                    "2025-4-1",
                    "s/f",
                )
            ),
        }
        for _ in range(400)
    ]

    def shuffle_with_duplicates(rows: list[dict]) -> list[dict]:
        with_duplicates = rows + rng.sample(rows, len(rows) // 10)
        return rng.sample(with_duplicates, len(with_duplicates))

    return {
        "clientes": customers,
        "contratos": loans,
        "cuotas": rng.sample(original_installments, len(original_installments)),
        "contratos_acuerdos": agreements,
        "cuotas_acuerdos": [
            make_installment(row_id, rng.randrange(1, 53)) for row_id in range(1, 180)
        ],
        "logs_contratos": shuffle_with_duplicates(status_log),
        "logs_p2p": shuffle_with_duplicates(loan_transfers),
        "coches_vendidos": sales,
        "coches_vendidos_costes": shuffle_with_duplicates(costs),
        "crm_listados": shuffle_with_duplicates(listings),
        "contratos_mx": loans[1:],
        "cuotas_mx": [
            {**row, "id": -row["id"], "idcontratos": random_loan_id()}
            for row in original_installments
        ],
        "logs_contratos_mx": shuffle_with_duplicates(status_log[:40]),
    }
