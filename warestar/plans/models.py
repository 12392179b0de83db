"""Models for the dashboard: return risk per order and a monthly sales forecast per category.

Features and histories are built with Spark aggregates; the return model is Spark ML's
logistic regression (trained with distributed gradient aggregation). The forecast fits one
small regression per category with ``applyInPandas`` on the already aggregated monthly
history, which holds a few dozen rows per category whatever the data size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warestar.functions.money import safe_ratio
from warestar.operators.dedupe import unique_lines
from warestar.plans.reports import returned_orders
from warestar.sources.tables import table_reader

CATEGORICAL = ["ship_mode", "segment", "region", "main_category"]
NUMERIC = ["line_count", "log_sales", "total_quantity", "avg_discount", "margin", "ship_days", "order_month"]


def order_features(order_export: DataFrame, return_export: DataFrame) -> DataFrame:
    """One row per order: numeric and categorical features and the returned label (0/1)."""
    lines = unique_lines(
        order_export,
        ["order_id", "order_date", "ship_date", "ship_mode", "segment", "region", "category", "sales", "quantity", "discount", "profit"],
    )
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("line_count"),
        F.sum(F.col("sales").cast("double")).alias("_sales"),
        F.sum(F.col("profit").cast("double")).alias("_profit"),
        F.coalesce(F.sum(F.col("quantity").cast("double")), F.lit(0.0)).alias("total_quantity"),
        F.coalesce(F.avg(F.col("discount").cast("double")), F.lit(0.0)).alias("avg_discount"),
        F.min("order_date").alias("_order_date"),
        F.max("ship_date").alias("_ship_date"),
        F.max("ship_mode").alias("ship_mode"),
        F.max("segment").alias("segment"),
        F.max("region").alias("region"),
        F.max("category").alias("main_category"),
    )
    labels = returned_orders(return_export).select(F.col("order_id").alias("_r"), F.lit(1.0).alias("_y"))
    joined = per_order.join(labels, F.col("order_id") == F.col("_r"), "left")
    sales = F.coalesce(F.col("_sales"), F.lit(0.0))
    return joined.select(
        "order_id",
        *[F.coalesce(F.col(c), F.lit("none")).alias(c) for c in CATEGORICAL],
        "line_count",
        F.log1p(F.greatest(sales, F.lit(0.0))).alias("log_sales"),
        "total_quantity",
        "avg_discount",
        F.when(sales != 0, F.coalesce(F.col("_profit"), F.lit(0.0)) / sales).otherwise(F.lit(0.0)).alias("margin"),
        F.coalesce(F.datediff("_ship_date", "_order_date").cast("double"), F.lit(0.0)).alias("ship_days"),
        F.coalesce(F.month("_order_date").cast("double"), F.lit(0.0)).alias("order_month"),
        F.coalesce(F.col("_y"), F.lit(0.0)).alias("label"),
    )


def fit_return_model(features: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> PipelineModel:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter, standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(features)


def score_orders(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select("order_id", vector_to_array("probability")[1].alias("return_probability"))


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A probability that each exported order is returned, learned from past returns."""
    read = table_reader(spark, data_dir)
    features = order_features(read("order_export"), read("return_export")).cache()
    return score_orders(fit_return_model(features), features)


# ----------------------------------------------------------------------------- forecast

FORECAST_SCHEMA = "category string, month_start date, forecast_sales double, fitted_months int, method string"


def _forecast_group(history: pd.DataFrame, horizon: int) -> pd.DataFrame:
    """Trend and month-of-year effects of one category by ridge regression.

    The light penalty leaves effects near zero for months that the history hardly shows, so
    one model serves any length of history.
    """
    history = history.sort_values("month_start")
    months = pd.to_datetime(history["month_start"])
    t = (months.dt.year * 12 + months.dt.month).to_numpy(dtype=float)
    y = history["total_sales"].to_numpy(dtype=float)
    centre = t.mean()

    def design(at: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones_like(at), (at - centre) / 12, ((at[:, None] - 1) % 12 == np.arange(12)).astype(float)])

    penalty = np.diag([0.0, 1e-12, *[1e-7] * 12])
    x = design(t)
    weights = np.linalg.solve(x.T @ x + penalty, x.T @ y)
    future = t.max() + np.arange(1, horizon + 1)
    years, month_idx = np.divmod(future.astype(int) - 1, 12)
    return pd.DataFrame(
        {
            "category": history["category"].iloc[0],
            "month_start": [pd.Timestamp(year=int(yy), month=int(mm) + 1, day=1).date() for yy, mm in zip(years, month_idx)],
            "forecast_sales": design(future) @ weights,
            "fitted_months": len(y),
            "method": "trend+season",
        }
    )


def forecast_monthly_sales(monthly: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast ``horizon`` months after each category's last month of history."""
    return monthly.groupBy("category").applyInPandas(lambda pdf: _forecast_group(pdf, horizon), FORECAST_SCHEMA)


def monthly_category_sales(order_export: DataFrame) -> DataFrame:
    lines = unique_lines(order_export, ["category", "order_date", "sales"]).where(F.col("order_date").isNotNull())
    return lines.groupBy("category", F.trunc("order_date", "month").alias("month_start")).agg(
        F.coalesce(F.sum(F.col("sales").cast("double")), F.lit(0.0)).alias("total_sales")
    )


def monthly_sales_forecast(spark: SparkSession, data_dir: str, horizon: int = 6) -> DataFrame:
    """Next months' sales per category from the monthly history."""
    monthly = monthly_category_sales(table_reader(spark, data_dir)("order_export"))
    return forecast_monthly_sales(monthly, horizon)


def held_out_months(order_export: DataFrame, months: int = 6) -> DataFrame:
    """Forecasts of the last ``months`` months, learned from the lines before them, beside the actual sales.

    A row per category and held-out month: category, month_start, actual_sales, forecast_sales, and
    category_error, the category's absolute errors as a share of its sales. Months without sales
    count as zero; a category that first sold in the held-out months is forecast as zero.
    """
    lines = unique_lines(order_export, ["category", "order_date", "sales"]).where("order_date is not null")
    month = F.trunc("order_date", "month")
    sales = lines.groupBy("category", month.alias("month_start")).agg(F.sum("sales").alias("sales"))
    # A row per category and month, which the calendar bounds.
    span = lines.agg(F.max(month).alias("last")).select("last", F.add_months("last", 1 - months).alias("cut"))
    firsts = sales.groupBy("category").agg(F.min("month_start").alias("first")).crossJoin(F.broadcast(span))
    calendar = firsts.select("category", "cut", F.explode(F.sequence(F.least("first", "cut"), F.col("last"), F.expr("interval 1 month"))).alias("month_start"))
    known = sales.select(F.col("category").alias("_c"), F.col("month_start").alias("_m"), "sales")
    filled = calendar.join(known, F.col("category").eqNullSafe(F.col("_c")) & (F.col("month_start") == F.col("_m")), "left")
    filled = filled.select("category", "month_start", "cut", F.coalesce("sales", F.lit(0)).cast("decimal(29,4)").alias("actual_sales"))

    history = filled.where("month_start < cut").select("category", "month_start", F.col("actual_sales").cast("double").alias("total_sales"))
    forecast = forecast_monthly_sales(history, months).select(F.col("category").alias("_c"), F.col("month_start").alias("_m"), "forecast_sales")
    rows = filled.where("month_start >= cut").join(forecast, F.col("category").eqNullSafe(F.col("_c")) & (F.col("month_start") == F.col("_m")), "left")
    rows = rows.select("category", "month_start", "actual_sales", F.coalesce("forecast_sales", F.lit(0.0)).alias("forecast_sales"))
    own = Window.partitionBy("category")
    actual = F.col("actual_sales").cast("double")
    error = safe_ratio(F.sum(F.abs(F.col("forecast_sales") - actual)).over(own), F.sum(F.abs(actual)).over(own))
    return rows.withColumn("category_error", error)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the monthly sales forecast is off, per category, on the last six months."""
    return held_out_months(table_reader(spark, data_dir)("order_export"))
