"""Declared schemas of the raw tables, as Spark DDL.

Loaders read files with these schemas instead of inferring types, so a table
has the same types on every load and no inference pass scans the data.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SHIPMENTS = (
    "order_item_id bigint, type string, days_for_shipping_real bigint, days_for_shipment_scheduled bigint, "
    "benefit_per_order double, sales_per_customer double, delivery_status string, late_delivery_risk bigint, "
    "category_id bigint, category_name string, customer_city string, customer_country string, "
    "customer_email string, customer_fname string, customer_id bigint, customer_lname string, "
    "customer_password string, customer_segment string, customer_state string, customer_street string, "
    "customer_zipcode bigint, department_id bigint, department_name string, latitude double, longitude double, "
    "market string, order_city string, order_country string, order_customer_id bigint, "
    "order_date_dateorders string, order_id bigint, order_item_cardprod_id bigint, order_item_discount double, "
    "order_item_discount_rate double, order_item_product_price double, order_item_profit_ratio double, "
    "order_item_quantity bigint, sales double, order_item_total double, order_profit_per_order double, "
    "order_region string, order_state string, order_status string, order_zipcode bigint, "
    "product_card_id bigint, product_category_id bigint, product_description string, product_image string, "
    "product_name string, product_price double, product_status bigint, shipping_date_dateorders string, "
    "shipping_mode string"
)

# Columns removed when the order-line export is loaded: personal data and bulky text.
SHIPMENTS_DROPPED = (
    "customer_email", "customer_fname", "customer_lname", "customer_password", "customer_street",
    "customer_zipcode", "order_zipcode", "product_image", "product_description",
)

SHOP_ORDERS = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
    "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
    "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
)

SHOP_CUSTOMERS = (
    "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
    "customer_city string, customer_state string"
)

ORDER_ITEMS = (
    "order_id string, order_item_id bigint, product_id string, seller_id string, "
    "shipping_limit_date timestamp_ntz, price double, freight_value double"
)

ORDER_PAYMENTS = (
    "order_id string, payment_sequential bigint, payment_type string, payment_installments bigint, "
    "payment_value double"
)

ORDER_REVIEWS = (
    "review_id string, order_id string, review_score bigint, review_comment_title string, "
    "review_comment_message string, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz"
)

PRODUCTS = (
    "product_id string, product_category_name string, product_name_lenght bigint, "
    "product_description_lenght bigint, product_photos_qty bigint, product_weight_g bigint, "
    "product_length_cm bigint, product_height_cm bigint, product_width_cm bigint"
)

CATEGORY_TRANSLATION = "product_category_name string, product_category_name_english string"

LISTINGS = (
    "uniq_id string, crawl_timestamp string, product_url string, product_name string, "
    "product_category_tree string, pid string, retail_price double, discounted_price double, image string, "
    "is_advantage_product boolean, description string, product_rating string, overall_rating string, "
    "brand string, product_specifications string"
)

RESTAURANTS = (
    "restaurant_id bigint, restaurant_name string, country_code bigint, city string, address string, "
    "locality string, locality_verbose string, longitude double, latitude double, cuisines string, "
    "average_cost_for_two bigint, currency string, has_table_booking string, has_online_delivery string, "
    "is_delivering_now string, switch_to_order_menu string, price_range bigint, aggregate_rating double, "
    "rating_color string, rating_text string, votes bigint"
)

COUNTRY_CODES = "country_code bigint, country string"

PLAYERS = (
    "player_id bigint, short_name string, long_name string, age bigint, dob date, height_cm bigint, "
    "weight_kg bigint, nationality string, club_name string, league_name string, overall bigint, "
    "potential bigint, value_eur bigint, wage_eur bigint, player_positions string, preferred_foot string, "
    "international_reputation bigint, team_position string, contract_valid_until bigint, pace bigint, "
    "shooting bigint, passing bigint, dribbling bigint, defending bigint, physic bigint, "
    "goalkeeping_diving bigint"
)

# Table name → declared schema.
TABLE_SCHEMAS = {
    "shipments": SHIPMENTS,
    "shop_orders": SHOP_ORDERS,
    "shop_customers": SHOP_CUSTOMERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "products": PRODUCTS,
    "category_translation": CATEGORY_TRANSLATION,
    "listings": LISTINGS,
    "restaurants": RESTAURANTS,
    "country_codes": COUNTRY_CODES,
    "players": PLAYERS,
}


def schema_of(table: str) -> StructType:
    """The declared ``StructType`` of a raw table."""
    return StructType.fromDDL(TABLE_SCHEMAS[table])
