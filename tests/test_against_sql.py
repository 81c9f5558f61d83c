"""Every report, cleaning job and cleaning step against its SQL statement of the same result,
run by DuckDB over the same raw tables."""

import pytest

from petrolens.plans import (
    cleaning,
    country_reports,
    energy_drivers,
    energy_reports,
    market_reports,
    price_history,
    price_index,
    price_reports,
    price_summaries,
    quality_reports,
    steps,
)
from petrolens.streaming import price_stream, silent_series
from tests.helpers import assert_same_rows, duckdb_over, rows_of

CASES = [
    (cleaning.petroleum_prices, cleaning.PETROLEUM_PRICES_SQL),
    (cleaning.energy_metrics, cleaning.ENERGY_METRICS_SQL),
    (cleaning.geogist, cleaning.GEOGIST_SQL),
    (price_reports.price_area_names, price_reports.PRICE_AREA_NAMES_SQL),
    (price_reports.price_monthly_summary, price_reports.PRICE_MONTHLY_SUMMARY_SQL),
    (price_reports.price_daily_change, price_reports.PRICE_DAILY_CHANGE_SQL),
    (price_reports.price_daily_rank, price_reports.PRICE_DAILY_RANK_SQL),
    (price_reports.price_weekly_summary, price_reports.PRICE_WEEKLY_SUMMARY_SQL),
    (price_reports.price_monthly_by_product_area, price_reports.PRICE_MONTHLY_BY_PRODUCT_AREA_SQL),
    (price_reports.price_monthly_summary_by_units, price_reports.PRICE_MONTHLY_SUMMARY_BY_UNITS_SQL),
    (price_reports.price_daily_coverage, price_reports.PRICE_DAILY_COVERAGE_SQL),
    (price_reports.price_units_conflicts, price_reports.PRICE_UNITS_CONFLICTS_SQL),
    (price_reports.price_latest_by_series, price_reports.PRICE_LATEST_BY_SERIES_SQL),
    (price_reports.price_rolling_7day_avg, price_reports.PRICE_ROLLING_7DAY_AVG_SQL),
    (price_reports.price_spike_flags, price_reports.PRICE_SPIKE_FLAGS_SQL),
    (price_reports.price_volatility_monthly, price_reports.PRICE_VOLATILITY_MONTHLY_SQL),
    (price_reports.price_yoy_monthly, price_reports.PRICE_YOY_MONTHLY_SQL),
    (price_reports.price_area_spread, price_reports.PRICE_AREA_SPREAD_SQL),
    (price_reports.price_series_gaps, price_reports.PRICE_SERIES_GAPS_SQL),
    (price_reports.price_gap_fill_forward, price_reports.PRICE_GAP_FILL_FORWARD_SQL),
    (price_reports.price_product_correlation, price_reports.PRICE_PRODUCT_CORRELATION_SQL),
    (energy_reports.energy_country_history, energy_reports.ENERGY_COUNTRY_HISTORY_SQL),
    (energy_reports.energy_consumption_by_year, energy_reports.ENERGY_CONSUMPTION_BY_YEAR_SQL),
    (energy_reports.energy_top_producers, energy_reports.ENERGY_TOP_PRODUCERS_SQL),
    (energy_reports.energy_consumption_stats, energy_reports.ENERGY_CONSUMPTION_STATS_SQL),
    (energy_reports.energy_consumption_growth, energy_reports.ENERGY_CONSUMPTION_GROWTH_SQL),
    (energy_reports.energy_top_producers_by_year, energy_reports.ENERGY_TOP_PRODUCERS_BY_YEAR_SQL),
    (energy_reports.energy_production_mix, energy_reports.ENERGY_PRODUCTION_MIX_SQL),
    (energy_reports.energy_production_growth, energy_reports.ENERGY_PRODUCTION_GROWTH_SQL),
    (energy_reports.energy_consumption_rank_by_year, energy_reports.ENERGY_CONSUMPTION_RANK_BY_YEAR_SQL),
    (energy_reports.energy_consumption_cagr, energy_reports.ENERGY_CONSUMPTION_CAGR_SQL),
    (energy_reports.energy_per_capita, energy_reports.ENERGY_PER_CAPITA_SQL),
    (energy_reports.energy_gap_interpolation, energy_reports.ENERGY_GAP_INTERPOLATION_SQL),
    (energy_reports.energy_regions_vs_countries, energy_reports.ENERGY_REGIONS_VS_COUNTRIES_SQL),
    (energy_reports.energy_latest_by_country, energy_reports.ENERGY_LATEST_BY_COUNTRY_SQL),
    (energy_reports.energy_share_of_world, energy_reports.ENERGY_SHARE_OF_WORLD_SQL),
    (energy_reports.energy_trend_forecast, energy_reports.ENERGY_TREND_FORECAST_SQL),
    (energy_reports.energy_country_year_duplicates, energy_reports.ENERGY_COUNTRY_YEAR_DUPLICATES_SQL),
    (energy_reports.energy_with_country_codes, energy_reports.ENERGY_WITH_COUNTRY_CODES_SQL),
    (energy_reports.energy_codes_without_country, energy_reports.ENERGY_CODES_WITHOUT_COUNTRY_SQL),
    (country_reports.country_code_collisions, country_reports.COUNTRY_CODE_COLLISIONS_SQL),
    (quality_reports.price_null_audit, quality_reports.PRICE_NULL_AUDIT_SQL),
    (quality_reports.source_row_counts, quality_reports.SOURCE_ROW_COUNTS_SQL),
    (quality_reports.price_parsed_records, quality_reports.PRICE_PARSED_RECORDS_SQL),
    (quality_reports.price_rejected_rows, quality_reports.PRICE_REJECTED_ROWS_SQL),
    (quality_reports.price_unparsed_values, quality_reports.PRICE_UNPARSED_VALUES_SQL),
    (quality_reports.price_key_conflicts, quality_reports.PRICE_KEY_CONFLICTS_SQL),
    (quality_reports.price_value_revisions, quality_reports.PRICE_VALUE_REVISIONS_SQL),
    (quality_reports.price_late_arrivals, quality_reports.PRICE_LATE_ARRIVALS_SQL),
    (quality_reports.energy_rejected_rows, quality_reports.ENERGY_REJECTED_ROWS_SQL),
    (price_stream.price_stream_arrivals_hourly, price_stream.PRICE_STREAM_ARRIVALS_HOURLY_SQL),
    (price_stream.price_stream_null_alerts, price_stream.PRICE_STREAM_NULL_ALERTS_SQL),
    (silent_series.price_stream_silent_series, silent_series.PRICE_STREAM_SILENT_SERIES_SQL),
    (price_index.price_index_monthly, price_index.PRICE_INDEX_MONTHLY_SQL),
    (energy_drivers.energy_growth_drivers, energy_drivers.ENERGY_GROWTH_DRIVERS_SQL),
    (price_reports.price_series_freshness, price_reports.PRICE_SERIES_FRESHNESS_SQL),
    (energy_reports.energy_code_coverage_by_year, energy_reports.ENERGY_CODE_COVERAGE_BY_YEAR_SQL),
    (energy_reports.energy_self_sufficiency, energy_reports.ENERGY_SELF_SUFFICIENCY_SQL),
    (market_reports.price_code_names, market_reports.PRICE_CODE_NAMES_SQL),
    (market_reports.price_process_spread, market_reports.PRICE_PROCESS_SPREAD_SQL),
    (market_reports.price_refining_margin, market_reports.PRICE_REFINING_MARGIN_SQL),
    (market_reports.energy_output_value, market_reports.ENERGY_OUTPUT_VALUE_SQL),
    (price_history.price_version_history, price_history.PRICE_VERSION_HISTORY_SQL),
    (price_summaries.price_totals_all_levels, price_summaries.PRICE_TOTALS_ALL_LEVELS_SQL),
    (steps.project_fields, steps.PROJECT_FIELDS_SQL),
    (steps.rename_columns, steps.RENAME_COLUMNS_SQL),
    (steps.lowercase_columns, steps.LOWERCASE_COLUMNS_SQL),
    (steps.drop_null_rows, steps.DROP_NULL_ROWS_SQL),
    (steps.fill_numeric_nulls, steps.FILL_NUMERIC_NULLS_SQL),
    (steps.tag_data_source, steps.TAG_DATA_SOURCE_SQL),
    (steps.filter_min_year, steps.FILTER_MIN_YEAR_SQL),
    (steps.filter_min_date, steps.FILTER_MIN_DATE_SQL),
    (steps.filter_equals, steps.FILTER_EQUALS_SQL),
    (steps.filter_and_not_null, steps.FILTER_AND_NOT_NULL_SQL),
    (steps.join_left, steps.JOIN_LEFT_SQL),
    (steps.dedup_keep_first, steps.DEDUP_KEEP_FIRST_SQL),
    (steps.dedup_rows, steps.DEDUP_ROWS_SQL),
    (steps.parse_date, steps.PARSE_DATE_SQL),
    (steps.parse_number, steps.PARSE_NUMBER_SQL),
    (steps.date_year_month, steps.DATE_YEAR_MONTH_SQL),
    (steps.date_iso_week, steps.DATE_ISO_WEEK_SQL),
    (steps.date_trunc_month, steps.DATE_TRUNC_MONTH_SQL),
    (steps.stamp_batch_date, steps.STAMP_BATCH_DATE_SQL),
]

ORDERED = {
    price_reports.price_monthly_summary, price_reports.price_daily_change,
    energy_reports.energy_consumption_growth, energy_reports.energy_top_producers,
}


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, sf_mid, job, sql):
    got_df = job(spark, sf_mid)
    rel = duckdb_over(sf_mid).sql(sql)
    assert [c.lower() for c in got_df.columns] == [c.lower() for c in rel.columns]
    want = [tuple(v.isoformat() if hasattr(v, "isoformat") else v for v in r) for r in rel.fetchall()]
    assert_same_rows(rows_of(got_df), want, ordered=job in ORDERED)


@pytest.mark.parametrize("job,sql", [
    (price_reports.price_daily_change, price_reports.PRICE_DAILY_CHANGE_SQL),
    (energy_reports.energy_consumption_growth, energy_reports.ENERGY_CONSUMPTION_GROWTH_SQL),
    (quality_reports.price_rejected_rows, quality_reports.PRICE_REJECTED_ROWS_SQL),
    (energy_reports.energy_with_country_codes, energy_reports.ENERGY_WITH_COUNTRY_CODES_SQL),
    (cleaning.petroleum_prices, cleaning.PETROLEUM_PRICES_SQL),
    (cleaning.energy_metrics, cleaning.ENERGY_METRICS_SQL),
    (price_history.price_version_history, price_history.PRICE_VERSION_HISTORY_SQL),
    (price_summaries.price_totals_all_levels, price_summaries.PRICE_TOTALS_ALL_LEVELS_SQL),
    (silent_series.price_stream_silent_series, silent_series.PRICE_STREAM_SILENT_SERIES_SQL),
    (price_index.price_index_monthly, price_index.PRICE_INDEX_MONTHLY_SQL),
    (energy_drivers.energy_growth_drivers, energy_drivers.ENERGY_GROWTH_DRIVERS_SQL),
])
def test_job_matches_sql_on_odd_rows(spark, data_root, job, sql):
    """The same on the small copy with NULLs, repeated rows and repeated keys."""
    odd = f"{data_root}/odd"
    want = [tuple(v.isoformat() if hasattr(v, "isoformat") else v for v in r)
            for r in duckdb_over(odd).sql(sql).fetchall()]
    assert_same_rows(rows_of(job(spark, odd)), want)
