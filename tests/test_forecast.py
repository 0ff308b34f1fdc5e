"""Held-out accuracy of the occupancy band forecast."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from transitlens.plans.forecast import occupancy_forecast, split_by_day, visit_features
from transitlens.plans.feeds import FeedSet


def test_forecast_beats_majority_band_on_held_out_days(spark):
    root = data_dir("sf0.01")
    pred = occupancy_forecast(spark, root, holdout_days=7).cache()
    n = pred.count()
    assert n > 0
    accuracy = pred.filter(F.col("band") == F.col("predicted_band")).count() / n
    visits = visit_features(FeedSet(spark, root).all_trips)
    last = visits.agg(F.max("service_date")).first()[0]
    train, _ = split_by_day(visits, last, 7)
    majority = train.groupBy("band").count().orderBy(F.desc("count")).first()["band"]
    baseline = pred.filter(F.col("band") == majority).count() / n
    assert accuracy > baseline
    assert pred.select(F.min("service_date")).first()[0] > train.select(F.max("service_date")).first()[0]
