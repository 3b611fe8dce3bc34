"""Low-output classifier: flag forecast hours whose actual wind plus solar output falls below a capacity share.

Training rows are forecast-versus-actual rows with both actuals known; the
label compares actual wind plus solar output with ``share`` times the zone's
installed capacity. Features are the seven weighted forecast variables
(missing as 0, with a missing flag for the wind speeds), the lead time in
hours, the wind part of the capacity, and what the two technologies can be expected to yield: wind
power grows with up to the cube of the wind speed, each weighted by the
technology's part of the capacity. The model is a Spark ML logistic
regression, trained with distributed tree aggregation over the rows. Every
fifth UTC day is held out, with all vintages of its hours.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltcast import schemas
from voltcast.functions import elapsed_micros
from voltcast.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR

HELD_OUT_DAYS = 5  # one day in five is held out


def labelled_hours(rows: DataFrame, share: float) -> DataFrame:
    """Comparison rows with both actuals, their low-output label, held-out flag and features.

    ``rows`` also has ``capacity_mw``, the capacity that output is compared with.
    """
    rows = rows.where(F.col("actual_wind_mw").isNotNull() & F.col("actual_solar_mw").isNotNull())
    low = F.col("actual_wind_mw") + F.col("actual_solar_mw") < F.lit(share) * F.col("capacity_mw")
    wind_part = F.coalesce(
        F.try_divide(F.col("total_wind_mw"), F.col("total_wind_mw") + F.col("total_solar_mw")), F.lit(0.0)
    )
    speed = F.coalesce("wind_speed_120m_weighted", F.lit(0.0))
    sun = F.coalesce("shortwave_radiation_weighted", F.lit(0.0))
    features = [
        *[F.coalesce(F.col(f"{v}_weighted"), F.lit(0.0)).alias(f"f_{v}") for v in schemas.WEATHER_VARIABLES],
        *[F.col(f"{v}_weighted").isNull().cast("double").alias(f"f_{v}_missing") for v in schemas.WIND_SPEEDS],
        (elapsed_micros("valid_time", "ingest_ts") / MICROS_PER_HOUR).alias("f_lead_hours"),
        wind_part.alias("f_wind_part"),
        *[(wind_part * F.pow(speed, F.lit(n))).alias(f"f_wind_yield_{n}") for n in (1, 2, 3)],
        ((1 - wind_part) * sun).alias("f_solar_yield"),
    ]
    held_out = F.floor(F.unix_micros("valid_time") / MICROS_PER_DAY) % HELD_OUT_DAYS == 0
    return rows.select(
        "zone",
        "valid_time",
        "ingest_ts",
        F.coalesce(low, F.lit(False)).cast("double").alias("label"),
        held_out.alias("held_out"),
        *features,
    )


def low_output_classifier(rows: DataFrame) -> DataFrame:
    """Train on the training hours and return the held-out hours with label, probability and flag.

    ``rows`` are labelled hours; store them first, because scaling, every
    training step and scoring each read them again.
    """
    feature_cols = [c for c in rows.columns if c.startswith("f_")]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.0001),
        ]
    )
    train = rows.where(~F.col("held_out"))
    model = pipeline.fit(train)
    scored = model.transform(rows.where(F.col("held_out")))
    return scored.select(
        "zone",
        "valid_time",
        "ingest_ts",
        (F.col("label") == 1.0).alias("low_output"),
        vector_to_array("probability")[1].alias("p_low"),
        (F.col("prediction") == 1.0).alias("predicted_low"),
    )


def classifier_scores(scored: DataFrame) -> DataFrame:
    """Accuracy, precision and recall of the flags of ``low_output_classifier`` per zone."""
    hit = F.col("low_output") & F.col("predicted_low")
    return (
        scored.groupBy("zone")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if("low_output").alias("low_rows"),
            F.count_if("predicted_low").alias("flagged_rows"),
            F.count_if(hit).alias("hits"),
            F.avg((F.col("low_output") == F.col("predicted_low")).cast("double")).alias("accuracy"),
        )
        .withColumn("precision", F.try_divide("hits", "flagged_rows"))
        .withColumn("recall", F.try_divide("hits", "low_rows"))
    )
