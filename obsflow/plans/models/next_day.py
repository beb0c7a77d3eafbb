"""Next-day forecasts for each land station, trained on earlier years and evaluated on the latest year."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    greatest,
    lead,
    least,
    lit,
    unix_date,
    when,
)

from obsflow.functions.validity import is_plausible, null_if_implausible
from obsflow.operators.joins import with_join_hint
from obsflow.operators.regression import Family, LinearModel, fit_linear
from obsflow.operators.versions import STATION_DAY_KEY, has_complete_key, station_days
from obsflow.plans.climate.thresholds import WET_DAY_MM
from obsflow.plans.models.features import (
    SEASONAL_FEATURES,
    STANDARD_PRESSURE_HPA,
    is_in_latest_year,
    build_seasonal_features,
)
from obsflow.session import run_concurrently
from obsflow.sources.scratch import materialize, new_scratch_folder
from obsflow.sources.tables import read_table

_LOOKBACK_DAYS = (2, 4, 10, 30)
TEMPERATURE_FEATURES = (
    *(f"above_{days}_days" for days in _LOOKBACK_DAYS),
    "outside_range",
    "previous",
    *SEASONAL_FEATURES,
)
RAIN_FEATURES = (
    "lowest_pressure",
    "pressure_dip",
    "humidity",
    "cloud",
    "was_wet",
    *SEASONAL_FEATURES,
)


def temperature_cases(surface_obs: DataFrame) -> DataFrame:
    """Build an example for the day after each plausible mean temperature (``previous``), labelled ``actual`` if known.

    Temperature is mean-reverting, so the features measure how far the previous day's mean was above its rolling
    averages. They also measure how far it fell outside that day's min/max range, which indicates a spike.
    """
    mean_temp = col("ta_avg")
    min_temp = null_if_implausible("ta_min")
    max_temp = null_if_implausible("ta_max")
    rolling_means = {
        days: avg(mean_temp).over(_station_day_window().rangeBetween(1 - days, 0))
        for days in _LOOKBACK_DAYS
    }
    features = {
        **{
            f"above_{days}_days": mean_temp - rolling_mean
            for days, rolling_mean in rolling_means.items()
        },
        "outside_range": mean_temp
        - when(min_temp <= max_temp, least(greatest(mean_temp, min_temp), max_temp)),
        "previous": mean_temp,
    }
    daily_obs = station_days(surface_obs, "ta_avg", "ta_max", "ta_min").filter(
        is_plausible("ta_avg")
    )
    return _build_next_day_examples(daily_obs, features, "actual", mean_temp)


def rain_cases(surface_obs: DataFrame) -> DataFrame:
    """Build an example from each reported day's weather, dated to the next day and labelled ``rained`` if known."""
    is_wet = null_if_implausible("rn_d99") >= WET_DAY_MM
    features = {
        "lowest_pressure": null_if_implausible("ps_min") - STANDARD_PRESSURE_HPA,
        "pressure_dip": when(
            null_if_implausible("ps_avg") >= null_if_implausible("ps_min"),
            col("ps_avg") - col("ps_min"),
        ),
        "humidity": null_if_implausible("hm_avg"),
        "cloud": null_if_implausible("ca_tot"),
        "was_wet": is_wet.cast("double"),
    }
    daily_obs = station_days(
        surface_obs, "ps_min", "ps_avg", "hm_avg", "ca_tot", "rn_d99"
    )
    return _build_next_day_examples(daily_obs, features, "rained", is_wet)


def score_temperature(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Predict the mean temperature for each example. The model outputs the change from the previous day."""
    predicted = col("previous") + model.prediction()
    return examples.select(
        *STATION_DAY_KEY, "actual", "previous", predicted.alias("predicted")
    )


def score_rain(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Predict the probability of rain for each example."""
    return examples.select(
        *STATION_DAY_KEY, "rained", model.prediction().alias("probability")
    )


def train_temperature_forecast(surface_obs: DataFrame, model_path: str) -> DataFrame:
    """Fit and save the temperature model, and return its forecasts for the held-out year."""
    examples = temperature_cases(surface_obs)
    temp_change = expr("actual - previous")
    return score_temperature(
        *_train(examples, TEMPERATURE_FEATURES, temp_change, "gaussian", model_path)
    )


def train_rain_forecast(surface_obs: DataFrame, model_path: str) -> DataFrame:
    """Fit and save the rain model, and return its probabilities for the held-out year."""
    return score_rain(
        *_train(
            rain_cases(surface_obs),
            RAIN_FEATURES,
            col("rained"),
            "binomial",
            model_path,
        )
    )


def forecast_next_day(
    surface_obs: DataFrame,
    temperature_path: str,
    rain_path: str,
    today: date | None = None,
) -> DataFrame:
    """Use saved models to forecast mean temperature and rain probability for the day after each station's latest report.

    Rows with a null station or date are skipped, as are dates after ``today`` if it is given. A station that has
    stopped reporting still gets its last forecast, which can be recognised as stale by its date.
    """
    spark = surface_obs.sparkSession
    join_keys = list(STATION_DAY_KEY)
    valid_obs = surface_obs.filter(
        has_complete_key(STATION_DAY_KEY) & (col("tm") <= lit(today or date.max))
    )
    latest_dates = with_join_hint(
        valid_obs.groupBy("stn").agg(F.max("tm").alias("last_day")), "latest-days"
    )
    recent_obs = valid_obs.join(latest_dates, "stn").filter(
        col("tm") >= col("last_day") - max(_LOOKBACK_DAYS)
    )
    temperature_forecasts = score_temperature(
        temperature_cases(recent_obs), LinearModel.load(spark, temperature_path)
    )
    return (
        score_rain(rain_cases(recent_obs), LinearModel.load(spark, rain_path))
        .join(
            latest_dates.selectExpr("stn", "last_day + 1 AS tm"), join_keys, "left_semi"
        )
        .join(temperature_forecasts, join_keys, "left")
        .selectExpr(
            *STATION_DAY_KEY, "predicted AS mean_temp", "probability AS rain_chance"
        )
    )


def forecast_next_day_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day mean temperatures for the latest year, using a model trained on earlier years."""
    return train_temperature_forecast(
        read_table(spark, data_dir, "surface_obs"), _scratch_model_path(spark)
    )


def predict_next_day_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-day rain probabilities for the latest year, using a model trained on earlier years."""
    return train_rain_forecast(
        read_table(spark, data_dir, "surface_obs"), _scratch_model_path(spark)
    )


def tomorrow_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both models, and forecast the day after each station's latest observations."""
    observations = read_table(spark, data_dir, "surface_obs")
    temperature_path = _scratch_model_path(spark)
    rain_path = _scratch_model_path(spark)
    run_concurrently(
        spark,
        lambda: train_temperature_forecast(observations, temperature_path),
        lambda: train_rain_forecast(observations, rain_path),
    )
    return forecast_next_day(observations, temperature_path, rain_path)


def _station_day_window() -> WindowSpec:
    return Window.partitionBy("stn").orderBy(unix_date("tm"))


def _build_next_day_examples(
    daily_obs: DataFrame, features: dict[str, Column], label_name: str, outcome: Column
) -> DataFrame:
    """Shift each day's ``features`` to the next day, and store that day's ``outcome`` in the column ``label_name``."""
    has_next_day = lead("tm").over(_station_day_window()) == col("tm") + 1
    return (
        daily_obs.withColumns(
            {
                **features,
                label_name: when(
                    has_next_day, lead(outcome).over(_station_day_window())
                ),
            }
        )
        .selectExpr("stn", "tm + 1 AS tm", label_name, *features)
        .withColumns(build_seasonal_features("tm"))
    )


def _train(
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
    family: Family,
    model_path: str,
) -> tuple[DataFrame, LinearModel]:
    """Fit and save a model on the labelled examples before the latest year; return the held-out examples and the model."""
    labelled = materialize(examples.filter(label.isNotNull()), "cases")
    is_held_out = is_in_latest_year(labelled, "tm")
    model = fit_linear(labelled.filter(~is_held_out), features, label, family)
    model.save(labelled.sparkSession, model_path)
    return labelled.filter(is_held_out), model


def _scratch_model_path(spark: SparkSession) -> str:
    return f"{new_scratch_folder(spark, 'forecast')}/model.json"
