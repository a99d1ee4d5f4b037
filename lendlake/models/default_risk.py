"""Predict the probability of default (write-off within two years) from features known at origination."""

from __future__ import annotations

import json
import warnings
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from lendlake.book.loans import MAX_LTV
from lendlake.functions.columns import literal, aliased_columns
from lendlake.functions.months import last_day, month_of, shift_month
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.risk.defaults import get_first_write_offs
from lendlake.sources import Ledger, Source
from lendlake.storage import files
from lendlake.storage.versions import VersionedFolder
from lendlake.storage.workspace import (
    run_concurrently,
    materialize,
    resolve_output_folder,
)

OUTCOME_DAYS = 730

# Salaries above this threshold are treated as annual rather than monthly.
_MAX_MONTHLY_SALARY = 8000

# Features are centered on a typical loan, so missing or implausible values can be imputed as 0.
_FEATURES = {
    "ltv": "IF(appraisal > 0 AND amount > 0, least(amount / appraisal, 1.5) - 0.55, NULL)",
    "size": "ln(amount / 5000)",
    "length": "ln(term / 24)",
    "price": "rate - 24",
    "income": f"ln(IF(salary > {_MAX_MONTHLY_SALARY}, salary / 12, salary) / 1350)",
    "maturity": "IF(age BETWEEN 18 AND 95, ln(age / 40), NULL)",
}


@dataclass(frozen=True)
class Scorecard:
    """A fitted logistic regression that scores with a SQL expression and is saved as human-readable JSON."""

    products: list[int]
    intercept: float
    weights: dict[str, float]

    def score(self, records: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` of default to ``records``."""
        terms = (
            f"{self.weights[name]!r}D * {expr}"
            for name, expr in _build_feature_exprs(self.products).items()
        )
        log_odds = " + ".join([f"double('{self.intercept}')", *terms])
        return records.selectExpr("*", f"1 / (1 + exp(-({log_odds}))) AS probability")

    def save(
        self, spark: SparkSession, output_root: str, metrics: dict[str, float | None]
    ) -> None:
        """Save the model and its test set metrics under ``output_root``."""
        with VersionedFolder(spark, f"{output_root}/default_risk").writing() as path:
            files.write_text(
                spark, f"{path}/scorecard.json", json.dumps(asdict(self), indent=2)
            )
            files.write_text(
                spark, f"{path}/test_quality.json", json.dumps(metrics, indent=2)
            )

    @classmethod
    def load(cls, spark: SparkSession, output_root: str) -> Scorecard:
        """Load the latest model saved under ``output_root``."""
        version_paths = VersionedFolder(spark, f"{output_root}/default_risk").paths()
        if not version_paths:
            raise FileNotFoundError(
                f"no default risk model is saved under {output_root}"
            )
        return cls(
            **json.loads(files.read_text(spark, f"{version_paths[0]}/scorecard.json"))
        )


def build_origination_records(ledger: Ledger, test_from: date) -> DataFrame:
    """Return booked loans with their model inputs, ``split`` and ``defaulted`` label.

    The split is out-of-time: train on older loans, test on newer ones, and only score those too recent to label.
    """
    label_cutoff = last_day(
        shift_month(month_of(ledger.policy.run_date - timedelta(days=OUTCOME_DAYS)), -1)
    )
    return (
        ledger.booked_loans.join(get_first_write_offs(ledger), "loan_id", "left")
        .join(ledger.customers, "customer_id", "left")
        .selectExpr(
            "loan_id",
            "product",
            *(
                f"double({name}) AS {name}"
                for name in ("amount", "appraisal", "term", "rate", "salary")
            ),
            "datediff(paid_out_on, born_on) / 365.25D AS age",
            f"""CASE WHEN paid_out_on > {literal(label_cutoff)} THEN 'score'
                     WHEN paid_out_on < {literal(test_from)} THEN 'train'
                     ELSE 'test' END AS split""",
            f"IF(split = 'score', NULL, IF(datediff(default_date, paid_out_on) <= {OUTCOME_DAYS}, 1, 0)) AS defaulted",
        )
    )


def train_scorecard(records: DataFrame, policy: Policy) -> Scorecard:
    """Fit a lightly regularized logistic regression. If ``records`` is empty, the model always predicts 0.5."""
    features = _build_feature_exprs(policy.products)
    if records.isEmpty():
        warnings.warn(
            "no loan is old enough to train on, so every loan gets even odds",
            stacklevel=2,
        )
        return Scorecard(list(policy.products), 0.0, dict.fromkeys(features, 0.0))
    training_data = records.select(
        "defaulted", *aliased_columns(inputs=f"array({', '.join(features.values())})")
    )
    estimator = LogisticRegression(
        labelCol="defaulted", family="binomial", regParam=0.005, tol=1e-5
    )
    model = estimator.fit(
        training_data.withColumn("features", array_to_vector("inputs"))
    )
    weights = dict(zip(features, model.coefficients.toArray().tolist()))
    return Scorecard(list(policy.products), model.intercept, weights)


def evaluate_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Compute calibration metrics and ROC AUC, plus the AUC of a baseline that ranks by loan-to-value alone."""
    score_exprs = {
        "auc": "probability",
        "ltv_auc": f"coalesce(try_divide(amount, appraisal), {MAX_LTV})",
    }
    scores = predictions.select(
        "defaulted", "probability", *aliased_columns(**score_exprs)
    )
    aggregations = aliased_columns(
        loans="count(*)",
        default_rate="avg(defaulted)",
        predicted_rate="avg(probability)",
    )
    calibration = scores.agg(*aggregations).first()

    def compute_auc(score_col: str) -> float | None:
        has_both_classes = 0 < (calibration["default_rate"] or 0) < 1
        evaluator = BinaryClassificationEvaluator(
            labelCol="defaulted", rawPredictionCol=score_col
        )
        return evaluator.evaluate(scores) if has_both_classes else None

    auc_values = run_concurrently(
        predictions.sparkSession,
        *(partial(compute_auc, score_col) for score_col in score_exprs),
    )
    return {**calibration.asDict(), **dict(zip(score_exprs, auc_values))}


def default_risk_model(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
    test_from: date = date(2022, 7, 1),
) -> DataFrame:
    """Train the model, save it with its test set metrics, and score every booked loan."""
    output_root = resolve_output_folder(spark, out_dir)
    records = materialize(
        build_origination_records(Ledger(spark, source, policy), test_from),
        "originations",
    )
    model = train_scorecard(records.filter("split = 'train'"), policy)
    predictions = model.score(records)
    model.save(
        spark, output_root, evaluate_predictions(predictions.filter("split = 'test'"))
    )
    return predictions.select("loan_id", "split", "defaulted", "probability")


def _build_feature_exprs(products: Sequence[int]) -> dict[str, str]:
    features = {
        **_FEATURES,
        **{f"product_{product}": f"int(product = {product:d})" for product in products},
    }
    return {name: f"double(coalesce({expr}, 0))" for name, expr in features.items()}
