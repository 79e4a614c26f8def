"""Every query against its reference SQL, on the smallest scale and on the dirty copy."""

import pytest

from comparison import diff
from meteoscope.plans import current, history, jobs, reference_sql as sql, reports, star

CASES = [
    (history.merge_history_upsert, sql.LATEST_HISTORY_SQL),
    (history.history_as_of_batch, sql.HISTORY_AS_OF_MIDPOINT_BATCH_SQL),
    (history.trailing_window_history, sql.TRAILING_WINDOW_HISTORY_SQL),
    (history.city_history_stats, sql.CITY_HISTORY_STATS_SQL),
    (history.history_corrections, sql.HISTORY_CORRECTIONS_SQL),
    (history.history_coverage, sql.HISTORY_COVERAGE_SQL),
    (history.delivery_summary, sql.DELIVERY_SUMMARY_SQL),
    (history.export_history_by_city, sql.HISTORY_BY_CITY_SLUG_SQL),
    (current.merge_current_snapshots, sql.LATEST_SNAPSHOT_SQL),
    (current.typed_snapshot_lines, sql.TYPED_SNAPSHOT_LINES_SQL),
    (current.snapshot_file_report, sql.SNAPSHOT_FILE_REPORT_SQL),
    (current.climate_analysis, sql.CLIMATE_ANALYSIS_SQL),
    (current.current_anomaly, sql.CURRENT_ANOMALY_SQL),
    (current.ingest_current_payloads, sql.LATEST_CURRENT_PAYLOAD_SQL),
    (current.current_payload_rejects, sql.CURRENT_PAYLOAD_REJECTS_SQL),
    (current.current_run_status, sql.CURRENT_RUN_STATUS_SQL),
    (current.ingest_archive_payloads, sql.LATEST_ARCHIVE_PAYLOAD_DAYS_SQL),
    (current.archive_payload_rejects, sql.ARCHIVE_PAYLOAD_REJECTS_SQL),
    (star.conform_current, sql.CONFORMED_CURRENT_SQL),
    (star.conform_historical, sql.CONFORMED_HISTORICAL_SQL),
    (star.dedup_source_priority, sql.UNIFIED_DAILY_SQL),
    (star.source_overlap, sql.SOURCE_OVERLAP_SQL),
    (star.dim_ville, sql.CITY_DIMENSION_SQL),
    (star.dim_temps, sql.DATE_DIMENSION_SQL),
    (star.dim_climat, sql.CLIMATE_DIMENSION_SQL),
    (star.build_star_schema, sql.FACT_WEATHER_SQL),
    (star.fact_city_days, sql.CITY_DAYS_SQL),
    (star.unmatched_cities, sql.UNMATCHED_CITIES_SQL),
    (star.category_day_counts, sql.CATEGORY_DAY_COUNTS_SQL),
    (star.lookup_coordinates, sql.COORDINATE_LOOKUP_SQL),
    (reports.city_stability_stats, sql.CITY_STABILITY_STATS_SQL),
    (reports.rank_by_stability, sql.RANK_BY_STABILITY_SQL),
    (reports.yearly_mean_temperature, sql.YEARLY_MEAN_TEMPERATURE_SQL),
    (reports.pivot_city_year, sql.PIVOT_CITY_YEAR_SQL),
    (reports.mean_of_yearly_means, sql.MEAN_OF_YEARLY_MEANS_SQL),
    (reports.rank_by_heat, sql.RANK_BY_HEAT_SQL),
    (reports.warming_trend, sql.WARMING_TREND_SQL),
    (reports.rank_by_trend, sql.RANK_BY_TREND_SQL),
    (reports.climate_profile, sql.CLIMATE_PROFILE_SQL),
    (reports.zscore_profile, sql.ZSCORE_PROFILE_SQL),
    (reports.profile_long, sql.PROFILE_LONG_SQL),
    (reports.monthly_mean_temperature, sql.MONTHLY_MEAN_TEMPERATURE_SQL),
    (reports.seasonal_profile, sql.SEASONAL_PROFILE_SQL),
    (reports.rainy_days, sql.RAINY_DAYS_SQL),
    (reports.city_metric_map, sql.CITY_TEMPERATURE_MAP_SQL),
    (reports.interannual_stability, sql.INTERANNUAL_STABILITY_SQL),
    (reports.temp_precip_correlation, sql.TEMP_PRECIP_CORRELATION_SQL),
    (reports.rank_by_amplitude, sql.RANK_BY_AMPLITUDE_SQL),
    (reports.slice_fact, sql.SLICE_KNOWN_CITIES_SQL),
    (reports.city_climate_scorecard, sql.CITY_SCORECARD_SQL),
    (current.latest_reading, sql.LATEST_CITY_READING_SQL),
    (current.archive_payload_history, sql.ARCHIVE_PAYLOAD_HISTORY_SQL),
    (history.city_baselines, sql.CITY_BASELINES_SQL),
    (reports.record_days, sql.RECORD_DAYS_SQL),
    (reports.longest_dry_spell, sql.LONGEST_DRY_SPELL_SQL),
    (history.history_gaps, sql.HISTORY_GAPS_SQL),
    (current.city_monthly_normals, sql.CITY_MONTHLY_NORMALS_SQL),
    (history.heat_waves, sql.HEAT_WAVES_SQL),
    (history.revision_by_age, sql.REVISION_BY_AGE_SQL),
    (history.city_climate_type, sql.CITY_CLIMATE_TYPE_SQL),
    (star.source_bias, sql.SOURCE_BIAS_SQL),
    (reports.dashboard_cube, sql.DASHBOARD_CUBE_SQL),
    (reports.unique_profiles, sql.UNIQUE_PROFILES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,reference", CASES, ids=[f.__name__ for f, _ in CASES])
def test_query_matches_reference(spark, data_dir, scale, query, reference):
    root = f"{data_dir}/{scale}"
    assert diff(query(spark, root), reference, root) is None


def test_flagship_matches_reference_at_larger_scale(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    assert diff(current.climate_analysis(spark, root), sql.CLIMATE_ANALYSIS_SQL, root) is None


def test_published_tables_match_reference_counts(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert diff(jobs.validate_outputs(spark, root), sql.VALIDATION_REPORT_SQL, root) is None
