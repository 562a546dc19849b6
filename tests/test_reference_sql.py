"""Every analysis that SQL can state is compared with its DuckDB reference
statement, on a regular data folder and on the folder with odd rows."""

from __future__ import annotations

import pytest

from insight_engine.plans import (
    catalog, catalog_sql, commerce, commerce_sql, dining, dining_sql, marketplace_orders, player_models, players,
    players_sql, profiles, profiles_sql, recommendations, supply, supply_sql,
)
from tests.compare import assert_same, duckdb_over
from tests.conftest import data_dir

CASES = {
    "dining_restaurants_per_country": (dining.run_restaurants_per_country, dining_sql.RESTAURANTS_PER_COUNTRY),
    "dining_top_cities_by_count": (dining.run_top_cities_by_count, dining_sql.TOP_CITIES_BY_COUNT),
    "dining_top_cuisines_by_count": (dining.run_top_cuisines_by_count, dining_sql.TOP_CUISINES_BY_COUNT),
    "dining_top_cuisines_by_rating": (dining.run_top_cuisines_by_rating, dining_sql.TOP_CUISINES_BY_RATING),
    "dining_cost_rating_correlation": (dining.run_cost_rating_correlation, dining_sql.COST_RATING_CORRELATION),
    "dining_rating_by_price_range": (dining.run_rating_by_price_range, dining_sql.RATING_BY_PRICE_RANGE),
    "dining_rating_distribution": (dining.run_rating_distribution, dining_sql.RATING_DISTRIBUTION),
    "dining_best_value_restaurants": (dining.run_best_value_restaurants, dining_sql.BEST_VALUE_RESTAURANTS),
    "dining_online_delivery_impact": (dining.run_online_delivery_impact, dining_sql.ONLINE_DELIVERY_IMPACT),
    "dining_table_booking_impact": (dining.run_table_booking_impact, dining_sql.TABLE_BOOKING_IMPACT),
    "dining_city_options": (dining.run_city_options, dining_sql.CITY_OPTIONS),
    "dining_filtered_restaurants": (dining.run_filtered_restaurants, dining_sql.FILTERED_RESTAURANTS),
    "catalog_category_overview": (catalog.run_category_overview, catalog_sql.CATEGORY_OVERVIEW),
    "catalog_category_price_percentiles": (catalog.run_category_price_percentiles,
                                           catalog_sql.CATEGORY_PRICE_PERCENTILES),
    "catalog_price_tier_binning": (catalog.run_price_tier_binning, catalog_sql.PRICE_TIER_BINNING),
    "catalog_price_tier_share": (catalog.run_price_tier_share, catalog_sql.PRICE_TIER_SHARE),
    "catalog_top_discounted_products": (catalog.run_top_discounted_products, catalog_sql.TOP_DISCOUNTED_PRODUCTS),
    "catalog_brand_pricing": (catalog.run_brand_pricing, catalog_sql.BRAND_PRICING),
    "catalog_discount_vs_rating_correlation": (catalog.run_discount_vs_rating_correlation,
                                               catalog_sql.DISCOUNT_VS_RATING_CORRELATION),
    "catalog_price_outliers": (catalog.run_price_outliers, catalog_sql.PRICE_OUTLIERS),
    "catalog_category_options": (catalog.run_category_options, catalog_sql.CATEGORY_OPTIONS),
    "catalog_filtered_products": (catalog.run_filtered_products, catalog_sql.FILTERED_PRODUCTS),
    "catalog_price_quartiles_long": (catalog.run_price_quartiles_long, catalog_sql.PRICE_QUARTILES_LONG),
    "supply_late_shipment_by_mode": (supply.run_late_shipment_by_mode, supply_sql.LATE_SHIPMENT_BY_MODE),
    "supply_late_shipment_by_region": (supply.run_late_shipment_by_region, supply_sql.LATE_SHIPMENT_BY_REGION),
    "supply_reorder_risk_by_product": (supply.run_reorder_risk_by_product, supply_sql.REORDER_RISK_BY_PRODUCT),
    "supply_market_reliability": (supply.run_market_reliability, supply_sql.MARKET_RELIABILITY),
    "supply_rfm_analysis": (supply.run_rfm_analysis, supply_sql.RFM_ANALYSIS),
    "supply_rfm_segment_summary": (supply.run_rfm_segment_summary, supply_sql.RFM_SEGMENT_SUMMARY),
    "supply_rfm_segment_share": (supply.run_rfm_segment_share, supply_sql.RFM_SEGMENT_SHARE),
    "supply_category_options": (supply.run_category_options, supply_sql.CATEGORY_OPTIONS),
    "supply_filtered_late_shipments": (supply.run_filtered_late_shipments, supply_sql.FILTERED_LATE_SHIPMENTS),
    "supply_overall_late_rate": (supply.run_overall_late_rate, supply_sql.OVERALL_LATE_RATE),
    "players_attribute_value_correlations": (players.run_attribute_value_correlations,
                                             players_sql.ATTRIBUTE_VALUE_CORRELATIONS),
    "players_correlation_ranking": (players.run_correlation_ranking, players_sql.CORRELATION_RANKING),
    "players_value_by_position": (players.run_value_by_position, players_sql.VALUE_BY_POSITION),
    "players_roi_by_position": (players.run_roi_by_position, players_sql.ROI_BY_POSITION),
    "players_league_pay_vs_performance": (players.run_league_pay_vs_performance,
                                          players_sql.LEAGUE_PAY_VS_PERFORMANCE),
    "players_age_curve": (players.run_age_curve, players_sql.AGE_CURVE),
    "players_top_valuable_by_position": (players.run_top_valuable_by_position, players_sql.TOP_VALUABLE_BY_POSITION),
    "players_position_options": (players.run_position_options, players_sql.POSITION_OPTIONS),
    "players_filtered_scouting": (players.run_filtered_scouting, players_sql.FILTERED_SCOUTING),
    "ml_standardize": (player_models.run_standardize, players_sql.STANDARDIZE),
    "commerce_kpi_summary": (commerce.run_kpi_summary, commerce_sql.KPI_SUMMARY),
    "commerce_monthly_revenue_growth": (commerce.run_monthly_revenue_growth, commerce_sql.MONTHLY_REVENUE_GROWTH),
    "commerce_revenue_trend": (commerce.run_revenue_trend, commerce_sql.REVENUE_TREND),
    "commerce_top_categories": (commerce.run_top_categories, commerce_sql.TOP_CATEGORIES),
    "commerce_top_categories_dedup_reviews": (commerce.run_top_categories_dedup_reviews,
                                              commerce_sql.TOP_CATEGORIES_DEDUP_REVIEWS),
    "commerce_category_revenue_share": (commerce.run_category_revenue_share, commerce_sql.CATEGORY_REVENUE_SHARE),
    "commerce_order_fulfillment_summary": (commerce.run_order_fulfillment_summary,
                                           commerce_sql.ORDER_FULFILLMENT_SUMMARY),
    "commerce_regional_fulfillment": (commerce.run_regional_fulfillment, commerce_sql.REGIONAL_FULFILLMENT),
    "commerce_repeat_purchase_rate": (commerce.run_repeat_purchase_rate, commerce_sql.REPEAT_PURCHASE_RATE),
    "commerce_monthly_cohort_retention": (commerce.run_monthly_cohort_retention,
                                          commerce_sql.MONTHLY_COHORT_RETENTION),
    "commerce_top_customers_by_ltv": (commerce.run_top_customers_by_ltv, commerce_sql.TOP_CUSTOMERS_BY_LTV),
    "commerce_payment_type_breakdown": (commerce.run_payment_type_breakdown, commerce_sql.PAYMENT_TYPE_BREAKDOWN),
    "commerce_payment_type_share": (commerce.run_payment_type_share, commerce_sql.PAYMENT_TYPE_SHARE),
    "commerce_category_options": (commerce.run_category_options, commerce_sql.CATEGORY_OPTIONS),
    "commerce_filtered_products": (commerce.run_filtered_products, commerce_sql.FILTERED_PRODUCTS),
    "commerce_retention_matrix": (commerce.run_retention_matrix, commerce_sql.RETENTION_MATRIX),
    "profile_table": (profiles.run_profile_table, profiles_sql.PROFILE_TABLE),
    "profile_numeric_share": (profiles.run_profile_numeric_share, profiles_sql.NUMERIC_SHARE),
    "commerce_review_score_by_delay": (commerce.run_review_score_by_delay, commerce_sql.REVIEW_SCORE_BY_DELAY),
    "supply_profit_by_department": (supply.run_profit_by_department, supply_sql.PROFIT_BY_DEPARTMENT),
    "supply_fraud_share_by_region": (supply.run_fraud_share_by_region, supply_sql.FRAUD_SHARE_BY_REGION),
    "commerce_freight_share_by_state": (commerce.run_freight_share_by_state, commerce_sql.FREIGHT_SHARE_BY_STATE),
    "commerce_seller_fulfillment": (commerce.run_seller_fulfillment, commerce_sql.SELLER_FULFILLMENT),
    "catalog_brand_discount_depth": (catalog.run_brand_discount_depth, catalog_sql.BRAND_DISCOUNT_DEPTH),
    "players_value_by_nationality": (players.run_value_by_nationality, players_sql.VALUE_BY_NATIONALITY),
    "catalog_listing_quality_audit": (catalog.run_listing_quality_audit, catalog_sql.LISTING_QUALITY_AUDIT),
    "commerce_categories_bought_together": (commerce.run_categories_bought_together,
                                            commerce_sql.CATEGORIES_BOUGHT_TOGETHER),
    "commerce_payment_reconciliation": (commerce.run_payment_reconciliation, commerce_sql.PAYMENT_RECONCILIATION),
    "players_similar_players": (player_models.run_similar_players, players_sql.SIMILAR_PLAYERS),
    "supply_weekly_demand_forecast": (supply.run_weekly_demand_forecast, supply_sql.WEEKLY_DEMAND_FORECAST),
    "commerce_order_mart": (marketplace_orders.run_order_mart, commerce_sql.ORDER_MART),
    "commerce_complaint_words": (marketplace_orders.run_complaint_words, commerce_sql.COMPLAINT_WORDS),
    "commerce_delivery_promise_backtest": (marketplace_orders.run_delivery_promise_backtest,
                                           commerce_sql.DELIVERY_PROMISE_BACKTEST),
    "supply_product_recommendations": (recommendations.run_product_recommendations, supply_sql.PRODUCT_RECOMMENDATIONS),
    "dining_nearest_by_cuisine": (dining.run_nearest_by_cuisine, dining_sql.NEAREST_BY_CUISINE),
    "profile_null_counts": (profiles.run_profile_null_counts, profiles_sql.NULL_COUNTS),
    "profile_sentinel_share": (profiles.run_profile_sentinel_share, profiles_sql.SENTINEL_SHARE),
    "profile_value_counts": (profiles.run_profile_value_counts, profiles_sql.VALUE_COUNTS),
}

FOLDERS = ("sf0.01", "odd")
_CONNECTIONS = {}


def _con(folder: str):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duckdb_over(data_dir(folder))
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    run, sql = CASES[name]
    assert_same(run(spark, data_dir(folder)), _con(folder), sql)
