"""Record layouts of the three feeds, and the schemas of the input tables."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple


class Field(NamedTuple):
    """A column's name, SQL type, and header in reports and CSV files."""

    name: str
    type: str
    header: str


@dataclass(frozen=True)
class Layout:
    """A feed's fields in file order, and the name of its staged file."""

    feed: str
    staged_name: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def measures(self) -> list[str]:
        return [field.name for field in self.fields if field.type == "double"]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


# The fields of a daily surface report after date and station, in report order: wind, temperature, humidity,
# pressure, cloud and sun, rain, snow, soil. Fields ending in _TM are times of day and are kept as strings.
_SURFACE_HEADERS = """
    WS_AVG WR_DAY WD_MAX WS_MAX WS_MAX_TM WD_INS WS_INS WS_INS_TM
    TA_AVG TA_MAX TA_MAX_TM TA_MIN TA_MIN_TM TD_AVG TS_AVG TG_MIN
    HM_AVG HM_MIN HM_MIN_TM PV_AVG EV_S EV_L FG_DUR
    PA_AVG PS_AVG PS_MAX PS_MAX_TM PS_MIN PS_MIN_TM
    CA_TOT SS_DAY SS_DUR SS_CMB SI_DAY SI_60M_MAX SI_60M_MAX_TM
    RN_DAY RN_D99 RN_DUR RN_60M_MAX RN_60M_MAX_TM RN_10M_MAX RN_10M_MAX_TM RN_POW_MAX RN_POW_MAX_TM
    SD_NEW SD_NEW_TM SD_MAX SD_MAX_TM
    TE_05 TE_10 TE_15 TE_30 TE_50
""".split()

SURFACE = Layout(
    feed="surface",
    staged_name="merged_SFC.csv",
    fields=(
        Field("tm", "date", "TM"),
        Field("stn", "bigint", "STN"),
        *(
            Field(
                header.lower(), "string" if header.endswith("_TM") else "double", header
            )
            for header in _SURFACE_HEADERS
        ),
    ),
)

MARINE = Layout(
    feed="marine",
    staged_name="merged_marine.csv",
    fields=(
        Field("tm_kst", "date", "TM_KST"),
        Field("stn_id", "bigint", "STN_ID"),
        Field("stn_ko", "string", "STN_KO"),
        Field("lon_deg", "double", "LON_deg"),
        Field("lat_deg", "double", "LAT_deg"),
        Field("wh_m", "double", "WH_m"),
        Field("wd_deg", "double", "WD_deg"),
        Field("ws_m_s", "double", "WS_m/s"),
        Field("ws_gst", "double", "WS_GST"),
        Field("tw_c", "double", "TW_C"),
        Field("ta_c", "double", "TA_C"),
        Field("pa_hpa", "double", "PA_hPa"),
        Field("hm_percent", "double", "HM_%"),
    ),
)

STATIONS = Layout(
    feed="stations",
    staged_name="stn_SFC_info.csv",
    fields=(
        Field("stn_id", "bigint", "STN_ID"),
        Field("lon_degree", "double", "LON_degee"),  # Misspelled in the upstream API
        Field("lat_degree", "double", "LAT_degree"),
        Field("stn_sp", "string", "STN_SP"),
        Field("ht_m", "double", "HT_m"),
        Field("ht_pa_m", "double", "HT_PA_m"),
        Field("ht_ta_m", "double", "HT_TA_m"),
        Field("ht_wd_m", "double", "HT_WD_m"),
        Field("ht_rn_m", "double", "HT_RN_m"),
        Field("stn_ad", "string", "STN_AD"),
        Field("stn_ko", "string", "STN_KO"),
        Field("stn_en", "string", "STN_EN"),
        Field("fct_id", "string", "FCT_ID"),
        Field("law_id", "string", "LAW_ID"),
    ),
)

# The observation tables keep every fetched version, and marine readings keep minute precision. All timestamps
# are local wall-clock times and are never converted between time zones.
MARINE_BY_MINUTE = replace(
    MARINE, fields=(Field("tm_kst", "timestamp_ntz", "TM_KST"), *MARINE.fields[1:])
)
SURFACE_OBS_DDL = f"{SURFACE.ddl}, fetched_at timestamp_ntz"
MARINE_OBS_DDL = f"{MARINE_BY_MINUTE.ddl}, fetched_at timestamp_ntz"


def get_observation_layout(feed: str) -> Layout:
    """Return the layout of the "surface" (alias "SFC") or "marine" feed. The name is case-insensitive."""
    layouts = {"surface": SURFACE, "sfc": SURFACE, "marine": MARINE}
    if feed.lower() not in layouts:
        raise ValueError(f"Unknown feed {feed!r}; expected one of {', '.join(layouts)}")
    return layouts[feed.lower()]
