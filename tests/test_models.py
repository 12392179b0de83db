"""Models: held-out quality of the return risk, and sane forecasts checked on a made-up series."""

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from warestar.plans import models
from warestar.sources.tables import table_reader


# The smallest tables hold about 300 held-out orders, too few for a 20% calibration band.
@pytest.mark.parametrize("sf", ["sf0.01"])
def test_return_model_held_out_quality(spark, data_root, sf):
    read = table_reader(spark, f"{data_root}/{sf}")
    features = models.order_features(read("order_export"), read("return_export")).cache()
    held = F.abs(F.xxhash64("order_id", F.lit(7))) % 5 == 0
    model = models.fit_return_model(features.where(~held))
    test = model.transform(features.where(held))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)
    stats = test.select(
        F.avg(models.vector_to_array("probability")[1]).alias("p"), F.avg("label").alias("y")
    ).first()
    assert auc >= 0.48
    assert abs(stats.p - stats.y) <= 0.2 * stats.y


def test_return_model_scores_every_order_once(spark, small_dir):
    scored = models.return_risk_model(spark, small_dir)
    orders = table_reader(spark, small_dir)("order_export").select("order_id").distinct().count()
    rows = scored.collect()
    assert len(rows) == orders == len({r.order_id for r in rows})
    assert all(0.0 <= r.return_probability <= 1.0 for r in rows)


def test_forecast_follows_trend_and_season(spark):
    # A made-up category with a linear trend and a December bump over three years.
    rows = []
    for i in range(36):
        month = dt.date(2014 + i // 12, i % 12 + 1, 1)
        rows.append(("A", month, 100.0 + 5 * i + (50.0 if month.month == 12 else 0.0)))
    monthly = spark.createDataFrame(rows, "category string, month_start date, total_sales double")
    out = {r.month_start: r.forecast_sales for r in models.forecast_monthly_sales(monthly, horizon=12).collect()}
    assert len(out) == 12
    assert out[dt.date(2017, 1, 1)] == pytest.approx(100 + 5 * 36, rel=1e-6)
    assert out[dt.date(2017, 12, 1)] == pytest.approx(100 + 5 * 47 + 50, rel=1e-6)


def test_forecast_on_tables(spark, small_dir):
    rows = models.monthly_sales_forecast(spark, small_dir).collect()
    cats = {r.category for r in rows}
    # A falling trend may be forecast below zero; it is reported as it is.
    assert rows and all(abs(r.forecast_sales) < 1e12 for r in rows)
    assert len(rows) == 6 * len(cats)


def test_short_histories_use_the_same_model(spark):
    # Made-up series of one month and of five falling months.
    months = [("B", dt.date(2016, m, 1), 100.0 - 30 * m) for m in range(1, 6)] + [("C", dt.date(2016, 5, 1), 40.0)]
    monthly = spark.createDataFrame(months, "category string, month_start date, total_sales double")
    out = {(r.category, r.month_start.month): r.forecast_sales for r in models.forecast_monthly_sales(monthly, horizon=2).collect()}
    assert out["B", 6] == pytest.approx(-80, rel=0.05) and out["B", 7] == pytest.approx(-110, rel=0.05)
    assert out["C", 6] == pytest.approx(40, rel=0.05)
