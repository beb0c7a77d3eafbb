"""Impute marine air temperature, since most buoys have no air temperature sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, cos, expr, hour, minute, radians, sin, when

from obsflow.functions.validity import (
    has_valid_sea_position,
    is_plausible,
    null_if_implausible,
)
from obsflow.operators.regression import LinearModel, fit_linear
from obsflow.operators.versions import SEA_READING_KEY, sea_readings
from obsflow.plans.models.features import (
    SEASONAL_FEATURES,
    STANDARD_PRESSURE_HPA,
    is_in_latest_year,
    build_seasonal_features,
)
from obsflow.sources.scratch import materialize, new_scratch_folder
from obsflow.sources.tables import read_table

_OTHER_MEASURES = ("lat_deg", "lon_deg", "wd_deg", "ws_m_s", "pa_hpa", "hm_percent")
_WEATHER_FEATURES = ("tw_c", "wind", "north_wind", "pressure", "humidity")
FEATURES = (
    *_WEATHER_FEATURES,
    "latitude",
    "longitude",
    "day_sin",
    "day_cos",
    *SEASONAL_FEATURES,
)


def build_air_temperature_examples(marine_obs: DataFrame) -> DataFrame:
    """Return readings with a plausible water temperature, labelled with the ``measured`` air temperature if available."""
    readings = sea_readings(marine_obs, "tw_c", "ta_c", *_OTHER_MEASURES).filter(
        is_plausible("tw_c")
    )
    return readings.withColumn("measured", null_if_implausible("ta_c")).drop("ta_c")


def score_air_temperature(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Compute the air temperature ``estimate`` for each example. The model predicts air minus water temperature."""
    estimate = col("tw_c") + model.prediction()
    return _with_features(examples).select(
        *SEA_READING_KEY, "tw_c", "measured", estimate.alias("estimate")
    )


def train_air_imputation(marine_obs: DataFrame, model_path: str) -> DataFrame:
    """Fit and save the model, then score all readings that lack an air temperature or fall in the held-out year."""
    examples = materialize(build_air_temperature_examples(marine_obs), "cases")
    should_score = col("measured").isNull() | is_in_latest_year(examples, "tm_kst")
    model = fit_linear(
        _with_features(examples.filter(~should_score)),
        FEATURES,
        expr("measured - tw_c"),
        "gaussian",
    )
    model.save(examples.sparkSession, model_path)
    return score_air_temperature(examples.filter(should_score), model)


def impute_marine_air_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the air temperature for marine readings that lack one."""
    return train_air_imputation(
        read_table(spark, data_dir, "marine_obs"),
        f"{new_scratch_folder(spark, 'air')}/model.json",
    )


def _with_features(examples: DataFrame) -> DataFrame:
    time_of_day_angle = radians(hour("tm_kst") * 15 + minute("tm_kst") / 4)
    return examples.withColumns(
        {
            # The missing-value sentinel -99 is a valid longitude, so validate the coordinates as a pair.
            "latitude": when(has_valid_sea_position(), col("lat_deg")),
            "longitude": when(has_valid_sea_position(), col("lon_deg")),
            "wind": null_if_implausible("ws_m_s"),
            "north_wind": null_if_implausible("ws_m_s")
            * cos(radians(null_if_implausible("wd_deg"))),
            "pressure": null_if_implausible("pa_hpa") - STANDARD_PRESSURE_HPA,
            "humidity": null_if_implausible("hm_percent"),
            "day_sin": sin(time_of_day_angle),
            "day_cos": cos(time_of_day_angle),
            **build_seasonal_features("tm_kst"),
        }
    )
