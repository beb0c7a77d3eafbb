"""Warehouse table and column names. Dashboards depend on their exact spelling."""

from __future__ import annotations

RAW_STATIONS = "raw_data.station_surface_kor"
RAW_SURFACE = "raw_data.surface_kor"
RAW_MARINE = "raw_data.marine_kor"
SURFACE_DAILY = "analytics.surface_kor_daily_analytics"
MARINE_DAILY = "analytics.marine_kor_daily_analytics"
ANNUAL_TEMPERATURE = "analytics.surface_kor_annualy_temperature"

# Tables in each layer depend only on tables in earlier layers.
LAYERS = (
    (RAW_STATIONS, RAW_SURFACE, RAW_MARINE),
    (SURFACE_DAILY, MARINE_DAILY),
    (ANNUAL_TEMPERATURE,),
)
TABLES = tuple(table for layer in LAYERS for table in layer)

# Internal column name -> stored display name, for each mart.
STORED_COLUMN_NAMES = {
    SURFACE_DAILY: {
        "obs_date": "관측시각",
        "station_id": "Station",
        "station_name": "지역",
        "lon": "경도",
        "lat": "위도",
        "avg_temp": "평균기온",
        "high_temp": "최고기온",
        "low_temp": "최저기온",
        "humidity": "평균습도",
        "rainfall": "강수량",
    },
    MARINE_DAILY: {
        "obs_date": "관측시각",
        "station_id": "ID",
        "station_name": "지점",
        "lon": "경도",
        "lat": "위도",
        "sea_temp": "해수면 온도",
        "air_temp": "기온",
        "humidity": "습도",
    },
    ANNUAL_TEMPERATURE: {
        "year": "year",
        "high_temp": "최고기온",
        "avg_temp": "평균기온",
        "low_temp": "최저기온",
        "high_change": "최고기온 변화량",
        "avg_change": "평균기온 변화량",
        "low_change": "최저기온 변화량",
    },
}


def short_name(table: str) -> str:
    """Return the table name without its database qualifier."""
    return table.rpartition(".")[2]


def resolve_table_name(name: str) -> str:
    """Resolve a qualified or unqualified table name to its fully qualified form, ignoring case."""
    for table in TABLES:
        if name.lower() in (table, short_name(table)):
            return table
    raise ValueError(
        f"Unknown table {name!r}; expected one of {', '.join(map(short_name, TABLES))}"
    )
