"""Every job with expected-result SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir
from vendora.plans import cleansing, conformed, customers, landing, medallion, nightly, reporting, star, upkeep
from vendora.streaming import jobs as streaming_jobs

ORDERED = {"top_products_month", "daily_regional_revenue", "average_ticket_by_channel", "customers_by_state"}

CASES = [
    ("monthly_revenue_by_category", reporting.monthly_revenue_by_category, reporting.MONTHLY_REVENUE_BY_CATEGORY_SQL),
    ("revenue_by_state_category", reporting.revenue_by_state_category, reporting.REVENUE_BY_STATE_CATEGORY_SQL),
    ("revenue_by_channel_payment", reporting.revenue_by_channel_payment, reporting.REVENUE_BY_CHANNEL_PAYMENT_SQL),
    ("sale_tickets", reporting.sale_tickets, reporting.SALE_TICKETS_SQL),
    ("customer_revenue_summary", reporting.customer_revenue_summary, reporting.CUSTOMER_REVENUE_SUMMARY_SQL),
    ("repeat_customers_by_month", reporting.repeat_customers_by_month, reporting.REPEAT_CUSTOMERS_BY_MONTH_SQL),
    ("product_rating_summary", reporting.product_rating_summary, reporting.PRODUCT_RATING_SUMMARY_SQL),
    ("revenue_by_age_band_gender", reporting.revenue_by_age_band_gender, reporting.REVENUE_BY_AGE_BAND_GENDER_SQL),
    ("trailing_7d_revenue_by_category", reporting.trailing_7d_revenue_by_category,
     reporting.TRAILING_7D_REVENUE_BY_CATEGORY_SQL),
    ("top_products_per_category", reporting.top_products_per_category, reporting.TOP_PRODUCTS_PER_CATEGORY_SQL),
    ("top_cities_by_state", reporting.top_cities_by_state, reporting.TOP_CITIES_BY_STATE_SQL),
    ("hourly_sales_profile", reporting.hourly_sales_profile, reporting.HOURLY_SALES_PROFILE_SQL),
    ("weekday_sales_profile", reporting.weekday_sales_profile, reporting.WEEKDAY_SALES_PROFILE_SQL),
    ("history_vs_new_overlap", reporting.history_vs_new_overlap, reporting.HISTORY_VS_NEW_OVERLAP_SQL),
    ("top_products_month", reporting.top_products_month, reporting.TOP_PRODUCTS_MONTH_SQL),
    ("daily_regional_revenue", reporting.daily_regional_revenue, reporting.DAILY_REGIONAL_REVENUE_SQL),
    ("average_ticket_by_channel", reporting.average_ticket_by_channel, reporting.AVERAGE_TICKET_BY_CHANNEL_SQL),
    ("customers_by_state", reporting.customers_by_state, reporting.CUSTOMERS_BY_STATE_SQL),
    ("gold_rollup_month_category", reporting.gold_rollup_month_category, reporting.GOLD_ROLLUP_MONTH_CATEGORY_SQL),
    ("future_dated_rows", reporting.future_dated_rows, reporting.FUTURE_DATED_ROWS_SQL),
    ("freshness_yesterday", reporting.freshness_yesterday, reporting.FRESHNESS_YESTERDAY_SQL),
    ("null_categories_by_product", reporting.null_categories_by_product, reporting.NULL_CATEGORIES_BY_PRODUCT_SQL),
    ("invalid_state_codes", reporting.invalid_state_codes, reporting.INVALID_STATE_CODES_SQL),
    ("layer_row_counts", reporting.layer_row_counts, reporting.LAYER_ROW_COUNTS_SQL),
    ("validation_suite", reporting.validation_suite, reporting.VALIDATION_SUITE_SQL),
    ("invalid_dates_report", reporting.invalid_dates_report, reporting.INVALID_DATES_REPORT_SQL),
    ("invalid_times_report", reporting.invalid_times_report, reporting.INVALID_TIMES_REPORT_SQL),
    ("unknown_products_report", reporting.unknown_products_report, reporting.UNKNOWN_PRODUCTS_REPORT_SQL),
    ("unmapped_state_values", reporting.unmapped_state_values, reporting.UNMAPPED_STATE_VALUES_SQL),
    ("quantity_range_report", reporting.quantity_range_report, reporting.QUANTITY_RANGE_REPORT_SQL),
    ("price_anomalies_report", reporting.price_anomalies_report, reporting.PRICE_ANOMALIES_REPORT_SQL),
    ("duplicate_rows_report", reporting.duplicate_rows_report, reporting.DUPLICATE_ROWS_REPORT_SQL),
    ("conflicting_sale_ids", reporting.conflicting_sale_ids, reporting.CONFLICTING_SALE_IDS_SQL),
    ("customer_attribute_conflicts", reporting.customer_attribute_conflicts,
     reporting.CUSTOMER_ATTRIBUTE_CONFLICTS_SQL),
    ("column_completeness_by_date", reporting.column_completeness_by_date, reporting.COLUMN_COMPLETENESS_BY_DATE_SQL),
    ("gold_silver_reconciliation", reporting.gold_silver_reconciliation, reporting.GOLD_SILVER_RECONCILIATION_SQL),
    ("require_non_empty", cleansing.require_non_empty, cleansing.REQUIRE_NON_EMPTY_SQL),
    ("sale_date_from_parts", cleansing.sale_date_from_parts, cleansing.SALE_DATE_FROM_PARTS_SQL),
    ("sale_date_from_parts_lenient", cleansing.sale_date_from_parts_lenient,
     cleansing.SALE_DATE_FROM_PARTS_LENIENT_SQL),
    ("parse_sale_time", cleansing.parse_sale_time, cleansing.PARSE_SALE_TIME_SQL),
    ("recode_state_names", cleansing.recode_state_names, cleansing.RECODE_STATE_NAMES_SQL),
    ("impute_categories", cleansing.impute_categories_job, cleansing.IMPUTE_CATEGORIES_SQL),
    ("bronze_to_silver", medallion.bronze_to_silver, medallion.BRONZE_TO_SILVER_SQL),
    ("gold_daily_kpis", medallion.build_gold_daily_kpis, medallion.GOLD_DAILY_KPIS_SQL),
    ("full_medallion_run", medallion.full_medallion_run, medallion.FULL_MEDALLION_RUN_SQL),
    ("build_customer_state_table", medallion.build_customer_state_table, medallion.BUILD_CUSTOMER_STATE_TABLE_SQL),
    ("reload_dates", medallion.reload_dates, medallion.RELOAD_DATES_SQL),
    ("silver_merge_history", medallion.silver_merge_history, medallion.SILVER_MERGE_HISTORY_SQL),
    ("pruned_date_scan", medallion.pruned_date_scan, medallion.PRUNED_DATE_SCAN_SQL),
    ("ingest_csv_files", landing.ingest_csv_files, landing.INGEST_CSV_FILES_SQL),
    ("ingest_json_files", landing.ingest_json_files, landing.INGEST_JSON_FILES_SQL),
    ("landing_to_bronze", landing.landing_to_bronze, landing.LANDING_TO_BRONZE_SQL),
    ("landing_file_quality", landing.landing_file_quality, landing.LANDING_FILE_QUALITY_SQL),
    ("redelivered_files", landing.redelivered_files, landing.REDELIVERED_FILES_SQL),
    ("file_arrival_lag", landing.file_arrival_lag, landing.FILE_ARRIVAL_LAG_SQL),
    ("dates_touched_by_arrivals", landing.dates_touched_by_arrivals, landing.DATES_TOUCHED_BY_ARRIVALS_SQL),
    ("load_new_files", streaming_jobs.load_new_files, landing.LOAD_NEW_FILES_SQL),
    ("streaming_daily_kpis", streaming_jobs.streaming_daily_kpis, landing.STREAMING_DAILY_KPIS_SQL),
    ("streaming_freshness_by_date", streaming_jobs.streaming_freshness_by_date,
     landing.STREAMING_FRESHNESS_BY_DATE_SQL),
    ("arrival_volume_by_hour", streaming_jobs.arrival_volume_by_hour, landing.ARRIVAL_VOLUME_BY_HOUR_SQL),
    ("malformed_lines_quarantine", landing.malformed_lines_quarantine, landing.MALFORMED_LINES_QUARANTINE_SQL),
    ("evolve_schema_additive", landing.evolve_schema_additive, landing.EVOLVE_SCHEMA_ADDITIVE_SQL),
    ("register_layers", medallion.register_layers, medallion.REGISTER_LAYERS_SQL),
    ("daily_revenue_change_by_category", reporting.daily_revenue_change_by_category,
     reporting.DAILY_REVENUE_CHANGE_BY_CATEGORY_SQL),
    ("channel_text_variants", reporting.channel_text_variants, reporting.CHANNEL_TEXT_VARIANTS_SQL),
    ("customer_monthly_cohorts", reporting.customer_monthly_cohorts, reporting.CUSTOMER_MONTHLY_COHORTS_SQL),
    ("late_arrivals_by_date", landing.late_arrivals_by_date, landing.LATE_ARRIVALS_BY_DATE_SQL),
    ("customer_master", customers.customer_master, customers.CUSTOMER_MASTER_SQL),
    ("customer_rfm_scores", customers.customer_rfm_scores, customers.CUSTOMER_RFM_SCORES_SQL),
    ("products_bought_together", customers.products_bought_together, customers.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("channel_normalisation", customers.channel_normalisation, customers.CHANNEL_NORMALISATION_SQL),
    ("demand_forecast_by_product", customers.demand_forecast_by_product, customers.DEMAND_FORECAST_BY_PRODUCT_SQL),
    ("purchase_propensity", customers.purchase_propensity, customers.PURCHASE_PROPENSITY_SQL),
    ("sales_star_schema", star.sales_star_schema, star.SALES_STAR_SCHEMA_SQL),
    ("conformed_silver", conformed.conformed_silver, conformed.CONFORMED_SILVER_SQL),
    ("replay_quarantined_files", streaming_jobs.replay_quarantined_files, streaming_jobs.REPLAY_QUARANTINED_FILES_SQL),
    ("nightly_incremental_run", nightly.nightly_incremental_run, nightly.NIGHTLY_INCREMENTAL_RUN_SQL),
    ("unique_customers_by_period", upkeep.unique_customers_by_period, upkeep.UNIQUE_CUSTOMERS_BY_PERIOD_SQL),
    ("state_at_sale", upkeep.state_at_sale, upkeep.STATE_AT_SALE_SQL),
    ("sales_lookup", upkeep.sales_lookup, upkeep.SALES_LOOKUP_SQL),
    ("unusual_load_volume", upkeep.unusual_load_volume, upkeep.UNUSUAL_LOAD_VOLUME_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, duck, scale, name, job, sql):
    directory = data_dir(scale)
    result = job(spark, directory)
    expected = duck(scale).execute(sql)
    assert result.columns == [d[0] for d in expected.description]
    assert_same_rows(result.collect(), expected.fetchall(), ordered=name in ORDERED)
