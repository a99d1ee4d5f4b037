"""Tests for models and sketches, validated against exact results and held-out loans."""

from __future__ import annotations

import json
import math
import random
from datetime import date, timedelta

import numpy as np
import pytest

from lendlake.models.car_prices import car_sale_price_model
from lendlake.models.default_risk import (
    Scorecard,
    default_risk_model,
    build_origination_records,
)
from lendlake.risk.borrowers import approx_paying_customers
from lendlake.risk.delinquency import approx_days_late_quantiles
from lendlake.risk.returns import loan_realised_yield
from lendlake.sources import Ledger
from lendlake.specs import with_shared_terms
from tests.support import (
    make_installment,
    make_loan,
    make_log_row,
    get_latest_version_path,
    collect_sorted_rows,
    run_sql,
    get_sample_data_path,
    write_source,
)


@pytest.fixture(params=["awkward", "sf0.1"])
def any_source(request) -> str:
    return (
        request.getfixturevalue("awkward")
        if request.param == "awkward"
        else get_sample_data_path(request.param)
    )


def compute_exact_results(source: str, sql: str) -> list[dict]:
    return run_sql(source, with_shared_terms(sql)).to_pylist()


def area_under_curve(labels: list[int], scores: list[float]) -> float:
    positive_scores, negative_scores = (
        np.array(scores)[np.array(labels) == label] for label in (1, 0)
    )
    return float(
        (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    )


def test_quantiles_are_within_rank_error(spark, any_source):
    groups = compute_exact_results(
        any_source,
        """SELECT idproductos, year(fecha) AS due_year, list(fechapagoefectiva - fecha) AS delays
           FROM cuotas i JOIN booked b ON b.id = i.idcontratos
           WHERE i.estado = '1' AND importepago > 0 AND fechapagoefectiva IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2""",
    )
    for row, group in zip(
        collect_sorted_rows(approx_days_late_quantiles(spark, any_source)),
        groups,
        strict=True,
    ):
        delays = np.array(group["delays"])
        assert row[:3] == (group["idproductos"], group["due_year"], len(delays))
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert value in delays
            assert (delays <= value).sum() + 1 >= (quantile - 0.005) * len(delays)
            assert (delays < value).sum() - 1 <= (quantile + 0.005) * len(delays)


def test_approx_paying_customers_is_within_five_percent(spark, any_source):
    months = compute_exact_results(
        any_source,
        """SELECT ym, count(*) FILTER (day >= month) AS payments,
                  count(DISTINCT idclientes) FILTER (day >= month) AS customers, count(DISTINCT idclientes) AS yearly
           FROM months LEFT JOIN (
               SELECT idclientes, fechapagoefectiva AS day FROM installments JOIN booked b ON b.id = loan_id
               WHERE importepago > 0 AND idclientes IS NOT NULL AND fechapagoefectiva >= DATE '2017-01-01'
           ) ON day BETWEEN month - INTERVAL 11 MONTH AND month_end
           WHERE ym >= 201701 GROUP BY ym ORDER BY ym""",
    )
    for row, month in zip(
        collect_sorted_rows(approx_paying_customers(spark, any_source)),
        months,
        strict=True,
    ):
        assert row[:2] == (month["ym"], month["payments"])
        for estimate, exact_count in zip(
            row[2:], (month["customers"], month["yearly"]), strict=True
        ):
            assert abs(estimate - exact_count) <= (
                max(0.05 * exact_count, 2) if exact_count else 0
            )


def test_car_prices_match_least_squares_fit(spark, awkward, tmp_path):
    sales = compute_exact_results(
        awkward,
        """SELECT ln(s.importe) AS price, [1, ln(coche_tasacion), (fechaalta - fechabanco) / 365] AS inputs
           FROM coches_vendidos s JOIN contratos c ON c.id = s.idcontratos
           WHERE s.importe > 0 AND coche_tasacion > 0 AND fechaalta IS NOT NULL AND fechabanco IS NOT NULL""",
    )
    coefficients = np.linalg.lstsq(
        [sale["inputs"] for sale in sales], [sale["price"] for sale in sales]
    )[0]
    cars = compute_exact_results(
        awkward,
        """SELECT id, coche_tasacion::DOUBLE AS appraisal, (DATE '2025-08-05' - fechabanco) / 365 AS years
           FROM booked WHERE coche_tasacion > 0 ORDER BY id""",
    )
    expected = [
        (
            *car.values(),
            math.exp(coefficients @ [1, math.log(car["appraisal"]), car["years"]]),
        )
        for car in cars
    ]
    predictions_df = car_sale_price_model(spark, awkward, out_dir=str(tmp_path))
    np.testing.assert_allclose(collect_sorted_rows(predictions_df), expected, rtol=1e-9)
    saved_df = spark.read.parquet(
        str(get_latest_version_path(tmp_path / "car_price_coefficients"))
    )
    np.testing.assert_allclose(
        collect_sorted_rows(saved_df, "intercept", "log_appraisal", "per_year"),
        [coefficients],
        rtol=1e-9,
    )


@pytest.mark.parametrize(
    "appraisals",
    [[], [3000, 7000], [7000.7] * 5],
    ids=["no sales", "two sales", "one appraisal"],
)
def test_car_prices_are_null_when_fit_is_not_unique(spark, tmp_path, appraisals):
    loans = [
        make_loan(n, coche_tasacion=value)
        for n, value in enumerate([*appraisals, 5000])
    ]
    sales = [
        {
            "id": n,
            "idcontratos": n,
            "importe": 900 + n,
            "fechaalta": date(2025, n + 1, 1),
        }
        for n in range(len(appraisals))
    ]
    predictions_df = car_sale_price_model(
        spark, write_source(tmp_path, contratos=loans, coches_vendidos=sales)
    )
    assert collect_sorted_rows(predictions_df, "expected_price") == [(None,)] * len(
        loans
    )


def test_realised_yield_handles_extreme_cash_flows(spark, tmp_path):
    cash_flows = {
        1: (1000, {"2017-02-01": 1100}),
        2: (9999999999.99, {"2017-01-01": 0.01, "2099-01-01": 0.01}),
        3: (0.01, {"2016-01-01": 9999999999.99, "2099-01-01": 9999999999.99}),
        4: (1000, {"2017-02-01": -50}),
    }
    rows = [
        (n, day, amount)
        for n, (_, payments) in cash_flows.items()
        for day, amount in payments.items()
    ]
    source = write_source(
        tmp_path,
        contratos=[
            make_loan(n, "2017-01-15", principal)
            for n, (principal, _) in cash_flows.items()
        ],
        cuotas=[
            make_installment(i, n, day, day, importepago=amount)
            for i, (n, day, amount) in enumerate(rows)
        ],
    )
    factors = dict(
        collect_sorted_rows(
            loan_realised_yield(spark, source), "loan_id", "monthly_factor"
        )
    )
    assert factors.pop(4) is None
    assert factors == pytest.approx(
        {1: 1.1, 2: 1e-12 ** (1 / 984), 3: 999999999999}, rel=1e-11
    )


def test_default_model_beats_loan_to_value_on_held_out_loans(spark, tmp_path):
    source = get_sample_data_path("sf0.1")
    scored_pdf = default_risk_model(spark, source, out_dir=str(tmp_path)).toPandas()
    test, train = (
        scored_pdf[scored_pdf["split"] == split] for split in ("test", "train")
    )
    ltv_rows = compute_exact_results(
        source,
        "SELECT id, coalesce(importe / nullif(coche_tasacion, 0), 0.75) AS ltv FROM booked",
    )
    baseline_auc = area_under_curve(
        test["defaulted"],
        test["loan_id"].map({row["id"]: row["ltv"] for row in ltv_rows}),
    )
    model_auc = area_under_curve(test["defaulted"], test["probability"])

    assert len(test) >= 1000 and model_auc > baseline_auc
    assert abs(train["probability"].mean() - train["defaulted"].mean()) < 0.005
    metrics = json.loads(
        (
            get_latest_version_path(tmp_path / "default_risk") / "test_quality.json"
        ).read_text()
    )
    assert (metrics["auc"], metrics["ltv_auc"]) == pytest.approx(
        (model_auc, baseline_auc), abs=0.002
    )


def test_default_model_fits_on_training_split_only_and_scores_outliers(spark, tmp_path):
    rng = random.Random(5)
    disbursement_dates = ["2022-06-30", "2022-07-01", "2023-07-31", "2023-08-01"]
    loans = [
        make_loan(
            n,
            disbursement_dates[n % 4],
            tipo_interes=rng.choice([15, 35]),
            idclientes=1,
        )
        for n in range(200)
    ]
    loans += [
        make_loan(200, "2020-01-01", None, coche_tasacion=0, numcuotas=0),
        make_loan(201, "2020-01-01", -5, idclientes=2),
    ]
    customers = [{"id": 1, "sueldo_neto": 0, "def_fechanacimiento": "1900-01-01"}]

    def train_and_score(name: str, is_written_off) -> list[tuple]:
        write_offs = (
            (
                row["id"],
                date.fromisoformat(row["fechabanco"])
                + timedelta(days=730 if is_written_off(row) else 731),
            )
            for row in loans
        )
        log_rows = [
            make_log_row(n, n, f"{day} 10:00", "NPL", "IMP") for n, day in write_offs
        ]
        source = write_source(
            tmp_path / name,
            contratos=loans,
            clientes=customers,
            logs_contratos=log_rows,
        )
        return collect_sorted_rows(
            default_risk_model(spark, source, out_dir=str(tmp_path / f"{name}-out"))
        )

    scores = train_and_score("a", lambda row: row.get("tipo_interes") == 35)
    relabelled_scores = train_and_score(
        "b", lambda row: row.get("tipo_interes") == (35 if row["id"] % 4 == 0 else 15)
    )
    assert [split for _, split, _, _ in scores[:4]] == [
        "train",
        "test",
        "test",
        "score",
    ]
    assert all(
        (defaulted is None) == (split == "score") and 0 < probability < 1
        for _, split, defaulted, probability in scores
    )
    assert all(
        (probability > 0.5) == defaulted
        for _, split, defaulted, probability in scores
        if split == "test"
    )
    assert [row[3] for row in scores] == pytest.approx(
        [row[3] for row in relabelled_scores]
    )

    saved_model = Scorecard.load(spark, str(tmp_path / "a-out"))
    rescored_df = saved_model.score(
        build_origination_records(Ledger(spark, str(tmp_path / "a")), date(2022, 7, 1))
    )
    assert (
        collect_sorted_rows(rescored_df, "loan_id", "split", "defaulted", "probability")
        == scores
    )


def test_default_model_predicts_zero_when_no_loans_default(spark, tmp_path):
    source = write_source(
        tmp_path,
        contratos=[
            make_loan(1, "2020-01-01"),
            make_loan(2, "2023-01-01"),
            make_loan(3),
        ],
    )
    assert (
        collect_sorted_rows(default_risk_model(spark, source), "probability")
        == [(0,)] * 3
    )


def test_default_model_warns_on_empty_training_set(spark, tmp_path):
    with pytest.warns(UserWarning, match="old enough"):
        scored_df = default_risk_model(
            spark, write_source(tmp_path, contratos=[make_loan(1)])
        )
    assert collect_sorted_rows(scored_df) == [(1, "score", None, 0.5)]
