"""Registry of built-in queries by name. Each takes a SparkSession and a data directory, and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from obsflow.plans.climate import extremes, normals, summaries, trends
from obsflow.plans.extract import (
    backfill,
    catalogues,
    dictionary,
    reparse,
    requests,
    resume,
    slots,
)
from obsflow.plans.marine import series, statistics, tracks
from obsflow.plans.models import next_day, sea_air, shifts, zones
from obsflow.plans.quality import coverage, sea, values
from obsflow.plans.spatial import coast, neighbours
from obsflow.plans.staging import drift, merge, publish
from obsflow.plans.warehouse import (
    adhoc,
    chains,
    consolidate,
    incremental,
    loads,
    marts,
    observations,
    refresh,
)
from obsflow.streaming import land as land_streams
from obsflow.streaming import sea as sea_streams
from obsflow.streaming import snapshots as snapshot_streams

Query = Callable[[SparkSession, str], DataFrame]

_ALL_QUERIES: tuple[Query, ...] = (
    backfill.surface_backfill,
    backfill.marine_backfill,
    resume.backfill_resume,
    catalogues.station_catalogue_refresh,
    requests.request_plan,
    reparse.parse_surface_reports,
    reparse.parse_marine_reports,
    reparse.parse_station_reports,
    dictionary.field_dictionary,
    reparse.failed_reports,
    slots.snapshot_slot_overwrite,
    catalogues.station_catalogue_changes,
    requests.unusable_runs,
    backfill.backfill_stops,
    reparse.service_reliability,
    merge.merge_surface_snapshots,
    merge.merge_marine_snapshots,
    publish.publish_changed_files,
    drift.snapshot_schema_scan,
    publish.publish_content_audit,
    loads.load_stations,
    loads.load_surface,
    loads.load_marine,
    marts.surface_daily_mart,
    marts.marine_daily_mart,
    marts.annual_temperature_trend,
    refresh.warehouse_refresh,
    adhoc.adhoc_sql,
    adhoc.sql_write_script,
    chains.surface_reports_to_trend,
    chains.marine_reports_to_mart,
    observations.surface_reports_to_observations,
    observations.marine_reports_to_observations,
    consolidate.consolidate_surface_snapshots,
    consolidate.consolidate_marine_snapshots,
    loads.load_rejects,
    incremental.surface_upsert,
    incremental.annual_means_incremental,
    sea.clean_marine_readings,
    coverage.surface_gap_ranges,
    values.surface_revisions,
    values.temperature_floor_audit,
    coverage.station_join_audit,
    values.surface_column_profile,
    values.surface_consistency_checks,
    coverage.station_completeness,
    sea.stuck_marine_sensors,
    coverage.gap_backfill_runs,
    values.marine_column_profile,
    values.marine_revisions,
    summaries.monthly_station_climate,
    summaries.district_climate_rollup,
    summaries.station_annual_trend,
    normals.temperature_anomalies,
    trends.station_warming_rate,
    summaries.yearly_climate_indices,
    extremes.weather_spells,
    extremes.wettest_five_days,
    extremes.record_highs,
    extremes.hottest_station_days,
    normals.clipped_monthly_normals,
    trends.network_adjusted_trend,
    summaries.approx_temperature_percentiles,
    series.marine_daily_slot_pick,
    tracks.marine_station_history,
    statistics.annual_sea_temperature_trend,
    series.marine_hourly_series,
    statistics.wind_rose,
    series.high_wave_episodes,
    tracks.drifter_tracks,
    statistics.sea_temperature_grid,
    statistics.approx_wave_percentiles,
    statistics.approx_marine_coverage,
    coast.buoy_catalogue_match,
    neighbours.neighbour_temperature_fill,
    coast.nearest_land_stations,
    coast.land_sea_contrast,
    neighbours.station_correlations,
    neighbours.station_groups,
    next_day.forecast_next_day_temperature,
    next_day.predict_next_day_rain,
    next_day.tomorrow_outlook,
    sea_air.impute_marine_air_temperature,
    zones.climate_zones,
    shifts.detect_station_shifts,
    snapshot_streams.stream_snapshot_ingest,
    land_streams.stream_surface_daily_mart,
    land_streams.stream_annual_means,
    sea_streams.stream_marine_dedup,
    sea_streams.stream_marine_windows,
    sea_streams.stream_latest_sea_state,
    sea_streams.stream_station_silences,
)

QUERIES: dict[str, Query] = {query.__name__: query for query in _ALL_QUERIES}
