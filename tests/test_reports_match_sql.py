"""Dashboard measures, audits and cleaning jobs equal their SQL restatements."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_columns, duck_rows
from tillroll.operators import dashboard_sql as D
from tillroll.operators import quality_sql as Q
from tillroll.plans import audits, cleaning, dashboard

CASES = [
    (dashboard.kpi_summary, D.KPI_SUMMARY_SQL),
    (dashboard.category_contribution, D.CATEGORY_CONTRIBUTION_SQL),
    (dashboard.new_vs_repeat_share, D.NEW_VS_REPEAT_SHARE_SQL),
    (dashboard.cohort_matrix, D.COHORT_MATRIX_SQL),
    (dashboard.sliced_revenue_trend, D.SLICED_REVENUE_TREND_SQL),
    (dashboard.sliced_cohort_retention, D.SLICED_COHORT_RETENTION_SQL),
    (dashboard.revenue_drilldown, D.REVENUE_DRILLDOWN_SQL),
    (dashboard.margin_trend, D.MARGIN_TREND_SQL),
    (dashboard.monthly_active_customers, D.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    (dashboard.category_margin, D.CATEGORY_MARGIN_SQL),
    (audits.describe_order_lines, Q.DESCRIBE_ORDER_LINES_SQL),
    (audits.mean_delivery_time, Q.MEAN_DELIVERY_TIME_SQL),
    (audits.null_counts, Q.NULL_COUNTS_SQL),
    (audits.delivered_counts, Q.DELIVERED_COUNTS_SQL),
    (audits.currency_counts, Q.CURRENCY_COUNTS_SQL),
    (audits.quantity_counts, Q.QUANTITY_COUNTS_SQL),
    (audits.distinct_values, Q.DISTINCT_VALUES_SQL),
    (audits.duplicate_row_counts, Q.DUPLICATE_ROW_COUNTS_SQL),
    (audits.duplicate_key_counts, Q.DUPLICATE_KEY_COUNTS_SQL),
    (audits.duplicate_customer_rows, Q.DUPLICATE_CUSTOMER_ROWS_SQL),
    (audits.duplicate_customer_keys, Q.DUPLICATE_CUSTOMER_KEYS_SQL),
    (audits.customers_missing_state_code, Q.CUSTOMERS_MISSING_STATE_CODE_SQL),
    (audits.stores_missing_fields, Q.STORES_MISSING_FIELDS_SQL),
    (audits.nonpositive_prices, Q.NONPOSITIVE_PRICES_SQL),
    (audits.non_numeric_zips, Q.NON_NUMERIC_ZIPS_SQL),
    (audits.zip_missing_and_blank, Q.ZIP_MISSING_AND_BLANK_SQL),
    (audits.invalid_store_area, Q.INVALID_STORE_AREA_SQL),
    (audits.future_store_openings, Q.FUTURE_STORE_OPENINGS_SQL),
    (audits.nonpositive_rates, Q.NONPOSITIVE_RATES_SQL),
    (audits.preview_order_lines, Q.PREVIEW_ORDER_LINES_SQL),
    (audits.table_profile, Q.TABLE_PROFILE_SQL),
    (cleaning.clean_order_lines, Q.CLEAN_ORDER_LINES_SQL),
    (cleaning.clean_products, Q.CLEAN_PRODUCTS_SQL),
    (cleaning.clean_customers, Q.CLEAN_CUSTOMERS_SQL),
    (cleaning.clean_stores, Q.CLEAN_STORES_SQL),
    (cleaning.clean_exchange_rates, Q.CLEAN_EXCHANGE_RATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    df = job(spark, source)
    assert df.columns == duck_columns(source, sql)
    assert_same_rows(df, duck_rows(source, sql))
