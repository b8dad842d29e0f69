"""A distributed model of announced-arrival errors.

Predicts the error of an announced first-vehicle arrival (minutes between the
announcement and the passage's observed time) from the line, the stop, the
hour of the poll and the announcement horizon, with Spark ML's linear
regression on sparse one-hot features. Training and scoring run in the
executors; only model coefficients come back to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDOUT_BUCKETS = 5


def error_features(errors: DataFrame) -> DataFrame:
    """Model inputs per prediction, with a deterministic hold-out flag (one poll minute in five)."""
    return errors.select(
        "line", "direction", "stop", "stamp", "horizon_min", "error_min",
        F.concat_ws(":", "line", "direction", "stop").alias("stop_key"),
        F.hour("stamp").alias("hour"),
        (F.pmod(F.xxhash64("stamp"), F.lit(HOLDOUT_BUCKETS)) == 0).alias("is_holdout"),
    )


def fit_and_score(features: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Fit on the training rows and score every row; adds predicted_error_min."""
    line_idx = StringIndexer(inputCol="line_s", outputCol="line_i", handleInvalid="keep")
    stop_idx = StringIndexer(inputCol="stop_key", outputCol="stop_i", handleInvalid="keep")
    hour_idx = StringIndexer(inputCol="hour_s", outputCol="hour_i", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["line_i", "stop_i", "hour_i"], outputCols=["line_v", "stop_v", "hour_v"],
                           handleInvalid="keep")
    assemble = VectorAssembler(inputCols=["line_v", "stop_v", "hour_v", "horizon_d"], outputCol="features")
    reg = LinearRegression(featuresCol="features", labelCol="error_min", predictionCol="predicted_error_min",
                           regParam=reg_param, elasticNetParam=0.0)
    prepared = features.withColumns({
        "line_s": F.col("line").cast("string"),
        "hour_s": F.col("hour").cast("string"),
        "horizon_d": F.col("horizon_min").cast("double"),
    })
    model = Pipeline(stages=[line_idx, stop_idx, hour_idx, onehot, assemble, reg]).fit(
        prepared.where(~F.col("is_holdout"))
    )
    return model.transform(prepared).select(
        "line", "direction", "stop", "stamp", "hour", "horizon_min", "error_min", "predicted_error_min", "is_holdout"
    )


def holdout_errors(scored: DataFrame) -> DataFrame:
    """Mean absolute error of the model and of the training mean, on held-out rows."""
    train_mean = scored.where(~F.col("is_holdout")).agg(F.avg("error_min")).first()[0]
    held = scored.where("is_holdout")
    return held.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("predicted_error_min") - F.col("error_min"))).alias("model_mae"),
        F.avg(F.abs(F.lit(train_mean) - F.col("error_min"))).alias("baseline_mae"),
    )
