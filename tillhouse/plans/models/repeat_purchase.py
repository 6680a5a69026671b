"""Predict which registered customers will order again within 90 days."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, expr, isnotnull, log1p

from tillhouse.functions.dates import day_literal
from tillhouse.functions.facts import is_registered, is_sale
from tillhouse.plans.models.training import build_placeholder_examples, build_model_path
from tillhouse.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

MODEL_NAME = "repeat_purchase"
HORIZON = timedelta(days=90)

_FEATURES = (
    "order_count",
    "orders_last_quarter",
    "orders_last_year",
    "days_since_order",
    "days_known",
)


def get_customer_orders(facts_df: DataFrame) -> DataFrame:
    """Return one row per registered customer, invoice and date with a sale."""
    sales_df = facts_df.where(is_sale() & is_registered() & isnotnull("date_id"))
    return sales_df.select("customer_id", "invoice_no", "date_id").distinct()


def build_customer_features(
    orders_df: DataFrame, cutoff_date: date | None
) -> DataFrame:
    """Build customer features as of `cutoff_date` and the `ordered_again` label for the horizon."""
    return (
        orders_df.withColumn("age", datediff(day_literal(cutoff_date), "date_id"))
        .where(col("age") >= -HORIZON.days)
        .groupBy("customer_id", expr("if(age >= 0, invoice_no, NULL) AS invoice_no"))
        .agg(F.min("age").alias("age"), F.max("age").alias("oldest"))
        .groupBy("customer_id")
        .agg(
            expr("count(invoice_no) AS order_count"),
            expr("count_if(age BETWEEN 0 AND 89) AS orders_last_quarter"),
            expr("count_if(age BETWEEN 0 AND 364) AS orders_last_year"),
            expr("min(age) FILTER (WHERE age >= 0) AS days_since_order"),
            expr("max(oldest) AS days_known"),
            expr("any(age < 0) AS ordered_again"),
        )
        .where("order_count > 0")
        .withColumn("inputs", array(*map(log1p, _FEATURES)))
    )


def train(customers_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on `build_customer_features` rows whose horizon has elapsed."""
    training_df = materialize(
        customers_df.selectExpr("inputs", "double(ordered_again) AS label")
    )
    if training_df.select("label").distinct().count() < 2:
        training_df = build_placeholder_examples(
            customers_df.sparkSession, len(_FEATURES), labels=[0.0, 1.0]
        )
    regression = LogisticRegression(regParam=0.01, tol=1e-4)
    return regression.fit(training_df.withColumn("features", array_to_vector("inputs")))


def score(model: LogisticRegressionModel, customers_df: DataFrame) -> DataFrame:
    """Predict each customer's repeat purchase probability.

    Probabilities are rounded to remove floating-point noise from parallel aggregation.
    """
    predictions_df = model.transform(
        customers_df.withColumn("features", array_to_vector("inputs"))
    )
    probability = F.round(vector_to_array("probability")[1], 6).alias("score")
    return predictions_df.select(
        "customer_id", "order_count", "days_since_order", "ordered_again", probability
    )


def score_customers(
    warehouse: Warehouse, days_back: timedelta = timedelta(0)
) -> DataFrame:
    """Score customers as of `days_back` before the latest fact date.

    Trains and saves a model using a cutoff one horizon earlier.
    """
    latest_date = warehouse.latest_day()
    cutoff_date = latest_date and latest_date - days_back
    orders_df = materialize(get_customer_orders(warehouse.facts()))
    model = train(
        build_customer_features(orders_df, cutoff_date and cutoff_date - HORIZON)
    )
    model.save(build_model_path(warehouse, MODEL_NAME))
    return score(model, build_customer_features(orders_df, cutoff_date))


def evaluate_repeat_purchase_model(warehouse: Warehouse) -> DataFrame:
    """Score customers as of one horizon ago, so that their outcomes are already known."""
    return score_customers(warehouse, days_back=HORIZON)


def repeat_purchase_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each registered customer's repeat purchase probability and actual outcome."""
    return evaluate_repeat_purchase_model(Warehouse.trial(spark, folder))


def repeat_purchase_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Return each registered customer's order probability for the 90 days after the latest fact."""
    return score_customers(Warehouse.trial(spark, folder)).drop("ordered_again")
