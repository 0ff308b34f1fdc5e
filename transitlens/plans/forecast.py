"""Occupancy band forecast: learn the crowding band of a stop visit from its
line, stop, direction, hour of day and weekday.

Training rows are the stop elements of trips on the earlier days of the span;
the last ``holdout_days`` days are held out and scored.  The model is a Spark
MLlib pipeline (string indexing, one-hot encoding, multinomial logistic
regression), so fitting is a distributed job over all training rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions import loads as L
from transitlens.operators.elements import elements
from transitlens.operators.trips import TRIP_KEY
from transitlens.plans.feeds import FeedSet
from transitlens.session import work_dir

CATEGORICAL = ["mode", "line", "stop", "direction"]

FORECAST_SCHEMA = ("mode string, service_date date, trip_key string, pos int, line string, stop string, "
                   "direction string, hour int, weekday int, band string, predicted_band string")


def visit_features(trips: DataFrame) -> DataFrame:
    """One row per stop visit with a known load and capacity: the features
    and the band label (the load against the trip's capacity)."""
    el = elements(trips, trip_cols=["line", "direction", "capacity"])
    hour = F.when(F.col("mode") == "bus", F.substring("actual", 1, 2).try_cast("int") % 24) \
        .otherwise(F.hour("event_ts"))
    return el.filter(F.col("load").isNotNull() & F.col("capacity").isNotNull() & (F.col("capacity") > 0)) \
        .select(*TRIP_KEY, F.col("pos").cast("int").alias("pos"),
                *[F.coalesce(F.col(c), F.lit("?")).alias(c) for c in CATEGORICAL if c not in TRIP_KEY],
                F.coalesce(hour, F.lit(-1)).cast("double").alias("hour"),
                F.dayofweek("service_date").cast("double").alias("weekday"),
                L.load_band("load", "capacity").alias("band"))


def forecast_pipeline(max_iter: int = 30, reg: float = 0.01) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    time_ix = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in ("hour", "weekday")]
    label = StringIndexer(inputCol="band", outputCol="label", handleInvalid="error")
    onehot = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL + ["hour", "weekday"]],
                           outputCols=[f"{c}_oh" for c in CATEGORICAL + ["hour", "weekday"]],
                           handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL + ["hour", "weekday"]],
                               outputCol="features")
    model = LogisticRegression(family="multinomial", maxIter=max_iter, regParam=reg)
    return Pipeline(stages=indexers + time_ix + [label, onehot, assemble, model])


def split_by_day(visits: DataFrame, last_day: dt.date, holdout_days: int):
    cutoff = last_day - dt.timedelta(days=holdout_days - 1)
    return visits.filter(F.col("service_date") < F.lit(cutoff)), visits.filter(F.col("service_date") >= F.lit(cutoff))


def occupancy_forecast(spark: SparkSession, root: str, holdout_days: int = 7,
                       work: str | None = None) -> DataFrame:
    """Held-out stop visits with their actual and predicted crowding band.

    The visit features are written once as a table under the shared work
    folder and read back, so the fit, the split and the scoring reuse them
    without rebuilding trips, and the iterative fit starts from a short
    lineage.
    """
    work = work or work_dir(spark, "forecast")
    visit_features(FeedSet(spark, root).all_trips).write.mode("overwrite").parquet(f"{work}/visits")
    visits = spark.read.parquet(f"{work}/visits")
    last_day = visits.agg(F.max("service_date")).first()[0]
    if last_day is None:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    train, test = split_by_day(visits, last_day, holdout_days)
    fitted = forecast_pipeline().fit(train)
    labels = fitted.stages[len(CATEGORICAL) + 2].labels
    # Scoring needs no label, so visits in a band that training never saw stay.
    scored = PipelineModel([s for i, s in enumerate(fitted.stages) if i != len(CATEGORICAL) + 2]).transform(test)
    to_band = IndexToString(inputCol="prediction", outputCol="predicted_band", labels=labels)
    return to_band.transform(scored).select(
        *TRIP_KEY, "pos", "line", "stop", "direction", F.col("hour").cast("int").alias("hour"),
        F.col("weekday").cast("int").alias("weekday"), "band", "predicted_band")
