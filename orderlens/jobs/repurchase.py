"""A stored model that estimates which customers buy again in the next quarter."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.orders import enriched_orders
from orderlens.runtime import cut_lineage, work_path

CUTOFF, UNTIL = dt.date(2024, 10, 1), dt.date(2024, 12, 31)
FEATURES = ["log_orders", "log_spent", "log_products", "log_recency", "log_tenure", "recent_orders", "active_months"]


def purchase_outcomes(enriched: DataFrame, cutoff: dt.date = CUTOFF, until: dt.date = UNTIL) -> DataFrame:
    """Features of each customer's orders before ``cutoff``, and whether it ordered from then to ``until``.

    ``held_out`` marks about a fifth of the customers by a hash of their id.
    """
    past = F.col("order_date") < F.lit(cutoff)
    before = lambda c: F.when(past, F.col(c))
    age = F.date_diff(F.lit(cutoff), before("order_date"))
    per_customer = enriched.filter(F.col("order_date") <= F.lit(until)).groupBy("customer_id").agg(
        F.count_if(past).alias("past_orders"),
        F.count_if(~past).alias("later_orders"),
        F.log1p(F.count_if(past)).alias("log_orders"),
        F.log1p(F.sum(before("total_amount"))).alias("log_spent"),
        F.log1p(F.count_distinct(before("product_id"))).alias("log_products"),
        F.log1p(F.min(age)).alias("log_recency"),
        F.log1p(F.max(age)).alias("log_tenure"),
        F.log1p(F.count_if(age <= 92)).alias("recent_orders"),
        F.count_distinct(F.trunc(before("order_date"), "month")).cast("double").alias("active_months"),
    )
    return per_customer.filter("past_orders > 0").select(
        "customer_id",
        "past_orders",
        (F.col("later_orders") > 0).alias("bought_again"),
        (F.pmod(F.xxhash64("customer_id"), F.lit(5)) == 0).alias("held_out"),
        *FEATURES,
    )


def train_repurchase_model(outcomes: DataFrame, path: str) -> PipelineModel:
    """Fit a logistic regression on the customers that are not held out, store it and load it again.

    Raises ValueError if there is no customer to learn from.
    """
    known = outcomes.filter(~F.col("held_out")).withColumn("label", F.col("bought_again").cast("double"))
    if known.isEmpty():
        raise ValueError("no customers to learn from")
    assembled, scaled = VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features")
    steps = [assembled, scaled, LogisticRegression(regParam=1e-3, probabilityCol="chances")]
    Pipeline(stages=steps).fit(known).write().overwrite().save(path)
    return PipelineModel.load(path)


def repurchase_scores(outcomes: DataFrame, model: PipelineModel) -> DataFrame:
    """Every customer with the model's probability that it buys again."""
    chance = vector_to_array("chances")[1].alias("probability")
    return model.transform(outcomes).select("customer_id", "past_orders", "bought_again", "held_out", chance)


def run_repurchase_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the stored orders, and score every customer with the stored model."""
    outcomes = cut_lineage(purchase_outcomes(enriched_orders(spark, tables_dir)))
    return repurchase_scores(outcomes, train_repurchase_model(outcomes, work_path(spark, "repurchase_model")))
