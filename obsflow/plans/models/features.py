"""Feature engineering and the train/test split shared by the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, year

STANDARD_PRESSURE_HPA = 1013
SEASONAL_FEATURES = ("year_sin", "year_cos", "half_year_sin", "half_year_cos")


def build_seasonal_features(date_col: str) -> dict[str, Column]:
    """Encode the day of year as its first two Fourier harmonics, keyed by the names in ``SEASONAL_FEATURES``."""
    angle = f"2 * pi() * dayofyear({date_col}) / 365.25D"
    fourier_terms = (
        f"{trig_func}({harmonic} * {angle})"
        for harmonic in (1, 2)
        for trig_func in ("sin", "cos")
    )
    return dict(zip(SEASONAL_FEATURES, map(expr, fourier_terms)))


def is_in_latest_year(df: DataFrame, date_col: str) -> Column:
    """Return a predicate for rows in the latest calendar year of ``df``, which is held out from training."""
    return year(date_col) == lit(df.agg(year(F.max(date_col))).first()[0])
