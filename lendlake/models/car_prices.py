"""Estimate the current sale price of vehicle collateral from historical sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.columns import literal, aliased_columns, select_report_columns
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source
from lendlake.storage.workspace import resolve_output_folder, store_version

_DAYS_PER_YEAR = 365

# If 1 - r^2 between the two features is below this, they are collinear and the fit is not unique.
_COLLINEARITY_TOLERANCE = 1e-10


def fit_price_model(ledger: Ledger) -> DataFrame:
    """Regress log price on log appraisal and years since disbursement, returning one row of coefficients.

    With two features, least squares has a closed form in the covariances, which are computed in one pass
    and merged across tasks without losing precision. The coefficients are null if the fit is not unique.
    """
    training_data = (
        ledger.sales.filter("price > 0 AND sold_on IS NOT NULL")
        .join(
            ledger.loans.filter("appraisal > 0 AND paid_out_on IS NOT NULL"), "loan_id"
        )
        .selectExpr(
            "ln(price) AS p",
            "ln(appraisal) AS a",
            f"datediff(sold_on, paid_out_on) / {_DAYS_PER_YEAR} AS y",
        )
    )
    moments = training_data.agg(
        *aliased_columns(
            sales="count(*)",
            inputs_vary="min(a) < max(a) AND min(y) < max(y)",
            **{f"mean_{name}": f"avg({name})" for name in "pay"},
            **{
                pair: f"covar_pop({pair[0]}, {pair[1]})"
                for pair in ("aa", "yy", "ay", "ap", "yp")
            },
        )
    )
    determinant = f"IF(inputs_vary AND aa * yy - ay * ay > {_COLLINEARITY_TOLERANCE} * aa * yy, aa * yy - ay * ay, NULL)"
    return moments.selectExpr(
        "sales",
        f"(yy * ap - ay * yp) / {determinant} AS log_appraisal",
        f"(aa * yp - ay * ap) / {determinant} AS per_year",
        "mean_p - log_appraisal * mean_a - per_year * mean_y AS intercept",
    )


def predict_sale_prices(
    loans: DataFrame, coefficients: DataFrame, policy: Policy
) -> DataFrame:
    """Predict the sale price, as of the run date, of each appraised vehicle securing ``loans``."""
    model = coefficients.selectExpr(
        "max((intercept, log_appraisal, per_year))"
    ).scalar()
    return (
        loans.filter("appraisal > 0")
        .withColumn("model", model)
        .selectExpr(
            "loan_id",
            "appraisal",
            f"datediff({literal(policy.run_date)}, paid_out_on) / {_DAYS_PER_YEAR} AS years",
            "exp(model.intercept + model.log_appraisal * ln(appraisal) + model.per_year * years) AS expected_price",
        )
    )


def car_sale_price_model(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit and save the price model, then use it to value the vehicle securing each booked loan."""
    ledger = Ledger(spark, source, policy)
    coefficients = store_version(
        fit_price_model(ledger),
        f"{resolve_output_folder(spark, out_dir)}/car_price_coefficients",
    )
    return select_report_columns(
        predict_sale_prices(ledger.booked_loans, coefficients, policy)
    )
