"""Each report and check agrees with independent DuckDB SQL over the same stored tables."""

from __future__ import annotations

import os

import pytest

from kibble.plans import baskets
from kibble.plans import customer_history
from kibble.plans import customer_marts
from kibble.plans import integrity
from kibble.plans import loads
from kibble.plans import member_updates
from kibble.plans import product_marts
from kibble.plans import quality_marts
from kibble.plans import recommendations
from kibble.plans import refresh
from kibble.plans import staging_profiles
from kibble.plans import stock
from kibble.plans import store_marts
from kibble.plans import supplier_marts
from kibble.plans import time_marts

from tests.oracle import duck, differences

CASES = [
    (baskets.products_bought_together_job, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (customer_history.customer_address_history_job, customer_history.CUSTOMER_ADDRESS_HISTORY_SQL),
    (customer_history.customer_email_spellings_job, customer_history.CUSTOMER_EMAIL_SPELLINGS_SQL),
    (customer_history.customer_retention_cohorts_job, customer_history.CUSTOMER_RETENTION_COHORTS_SQL),
    (product_marts.sales_outside_shelf_life_job, product_marts.SALES_OUTSIDE_SHELF_LIFE_SQL),
    (customer_marts.top_10_customers_job, customer_marts.TOP_10_CUSTOMERS_SQL),
    (customer_marts.customers_by_country_job, customer_marts.CUSTOMERS_BY_COUNTRY_SQL),
    (customer_marts.avg_check_per_customer_job, customer_marts.AVG_CHECK_PER_CUSTOMER_SQL),
    (customer_marts.customer_country_revenue_job, customer_marts.CUSTOMER_COUNTRY_REVENUE_SQL),
    (customer_marts.customer_first_purchase_job, customer_marts.CUSTOMER_FIRST_PURCHASE_SQL),
    (customer_marts.customer_lifetime_summary_job, customer_marts.CUSTOMER_LIFETIME_SUMMARY_SQL),
    (customer_marts.revenue_by_pet_type_job, customer_marts.REVENUE_BY_PET_TYPE_SQL),
    (customer_marts.customer_store_country_matrix_job, customer_marts.CUSTOMER_STORE_COUNTRY_MATRIX_SQL),
    (customer_marts.customer_repeat_interval_job, customer_marts.CUSTOMER_REPEAT_INTERVAL_SQL),
    (integrity.warehouse_orphan_keys_job, integrity.WAREHOUSE_ORPHAN_KEYS_SQL),
    (integrity.warehouse_key_uniqueness_job, integrity.WAREHOUSE_KEY_UNIQUENESS_SQL),
    (integrity.revenue_reconciliation_job, integrity.REVENUE_RECONCILIATION_SQL),
    (loads.create_warehouse_tables_job, loads.CREATE_WAREHOUSE_TABLES_SQL),
    (loads.load_row_funnel_job, loads.LOAD_ROW_FUNNEL_SQL),
    (loads.unresolved_sale_dimensions_job, loads.UNRESOLVED_SALE_DIMENSIONS_SQL),
    (member_updates.update_members_job, member_updates.UPDATE_MEMBERS_SQL),
    (recommendations.recommend_products_job, recommendations.RECOMMEND_PRODUCTS_SQL),
    (stock.stock_cover_job, stock.STOCK_COVER_SQL),
    (refresh.top_10_products_job, product_marts.TOP_10_PRODUCTS_SQL),
    (product_marts.revenue_by_category_job, product_marts.REVENUE_BY_CATEGORY_SQL),
    (product_marts.product_reviews_job, product_marts.PRODUCT_REVIEWS_SQL),
    (product_marts.top_product_per_category_job, product_marts.TOP_PRODUCT_PER_CATEGORY_SQL),
    (product_marts.unsold_products_job, product_marts.UNSOLD_PRODUCTS_SQL),
    (product_marts.sales_by_rating_job, product_marts.SALES_BY_RATING_SQL),
    (product_marts.category_revenue_rank_by_year_job, product_marts.CATEGORY_REVENUE_RANK_BY_YEAR_SQL),
    (quality_marts.highest_rated_products_job, quality_marts.HIGHEST_RATED_PRODUCTS_SQL),
    (quality_marts.lowest_rated_products_job, quality_marts.LOWEST_RATED_PRODUCTS_SQL),
    (quality_marts.most_reviewed_products_job, quality_marts.MOST_REVIEWED_PRODUCTS_SQL),
    (quality_marts.rating_sales_correlation_job, quality_marts.RATING_SALES_CORRELATION_SQL),
    (quality_marts.rating_quantity_regression_job, quality_marts.RATING_QUANTITY_REGRESSION_SQL),
    (staging_profiles.sale_date_parsing_job, staging_profiles.SALE_DATE_PARSING_SQL),
    (staging_profiles.staging_null_profile_job, staging_profiles.STAGING_NULL_PROFILE_SQL),
    (staging_profiles.repeated_staging_rows_job, staging_profiles.REPEATED_STAGING_ROWS_SQL),
    (staging_profiles.staging_length_violations_job, staging_profiles.STAGING_LENGTH_VIOLATIONS_SQL),
    (staging_profiles.supplier_unique_violations_job, staging_profiles.SUPPLIER_UNIQUE_VIOLATIONS_SQL),
    (staging_profiles.customer_attribute_conflicts_job, staging_profiles.CUSTOMER_ATTRIBUTE_CONFLICTS_SQL),
    (staging_profiles.store_name_conflicts_job, staging_profiles.STORE_NAME_CONFLICTS_SQL),
    (staging_profiles.product_key_collisions_job, staging_profiles.PRODUCT_KEY_COLLISIONS_SQL),
    (store_marts.top_stores_by_revenue_job, store_marts.TOP_STORES_BY_REVENUE_SQL),
    (store_marts.sales_by_city_job, store_marts.SALES_BY_CITY_SQL),
    (store_marts.sales_by_store_country_job, store_marts.SALES_BY_STORE_COUNTRY_SQL),
    (store_marts.avg_check_per_store_job, store_marts.AVG_CHECK_PER_STORE_SQL),
    (store_marts.store_check_orders_job, store_marts.STORE_CHECK_ORDERS_SQL),
    (store_marts.top_3_stores_per_country_job, store_marts.TOP_3_STORES_PER_COUNTRY_SQL),
    (store_marts.store_revenue_share_job, store_marts.STORE_REVENUE_SHARE_SQL),
    (store_marts.sales_by_seller_job, store_marts.SALES_BY_SELLER_SQL),
    (store_marts.store_category_mix_job, store_marts.STORE_CATEGORY_MIX_SQL),
    (supplier_marts.top_suppliers_by_revenue_job, supplier_marts.TOP_SUPPLIERS_BY_REVENUE_SQL),
    (supplier_marts.avg_price_by_supplier_job, supplier_marts.AVG_PRICE_BY_SUPPLIER_SQL),
    (supplier_marts.sales_by_supplier_country_job, supplier_marts.SALES_BY_SUPPLIER_COUNTRY_SQL),
    (time_marts.monthly_revenue_job, time_marts.MONTHLY_REVENUE_SQL),
    (time_marts.monthly_revenue_orders_job, time_marts.MONTHLY_REVENUE_ORDERS_SQL),
    (time_marts.monthly_avg_order_value_job, time_marts.MONTHLY_AVG_ORDER_VALUE_SQL),
    (time_marts.monthly_revenue_trend_job, time_marts.MONTHLY_REVENUE_TREND_SQL),
    (time_marts.yearly_revenue_trend_job, time_marts.YEARLY_REVENUE_TREND_SQL),
    (time_marts.daily_revenue_job, time_marts.DAILY_REVENUE_SQL),
    (time_marts.monthly_revenue_by_store_country_job, time_marts.MONTHLY_REVENUE_BY_STORE_COUNTRY_SQL),
    (time_marts.store_monthly_revenue_change_job, time_marts.STORE_MONTHLY_REVENUE_CHANGE_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, small_dir, job, sql):
    rows = [tuple(r) for r in job(spark, small_dir).collect()]
    expected = duck(small_dir).execute(sql).fetchall()
    assert differences(rows, expected) is None


@pytest.mark.parametrize("job, sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql_on_odd_rows(spark, data_dir, job, sql):
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    folder = os.path.join(data_dir, "odd")
    rows = [tuple(r) for r in job(spark, folder).collect()]
    expected = duck(folder).execute(sql).fetchall()
    assert differences(rows, expected) is None
