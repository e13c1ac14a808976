"""Columns, keys and storage layout of the fifteen tables."""

from tillworks.sources.warehouse import Table

STANDARDIZED, DIMENSIONS, FACTS, MARTS = LAYERS = (
    "standardized",
    "dimensions",
    "facts",
    "marts",
)

LINE_KEY = ("purchase_key", "item_key")
CUSTOMER_MONTH_KEY = ("customer_key", "year", "month")
PRODUCT_MONTH_KEY = ("item_category", "item_key", "year", "month")

ITEM_ATTRIBUTES = """
    brand_name item_category item_name_en product_price_incl_vat product_price_excl_vat vat_rate_percent
    currency weight_grams number_of_units time_item_created_source_utc
""".split()

DAY_ATTRIBUTES = """
    year quarter month week day_of_week day_of_month day_of_year is_weekend season month_name day_name
""".split()

CUSTOMER_ATTRIBUTES = """
    first_purchase_date last_purchase_date customer_since_date days_since_first_purchase days_since_last_purchase
""".split()

LINE_AMOUNT_COLUMNS = """
    unit_price_at_purchase line_item_value_before_discount line_item_value_after_discount discount_amount
""".split()

PRODUCT_METRICS = """
    item_category item_key item_name_en brand_name year quarter month month_name season
    revenue revenue_before_discount total_discount_amount discount_percentage quantity_sold purchase_count
    customer_count avg_quantity_per_purchase revenue_per_unit revenue_per_customer
    quantity_on_promotion revenue_on_promotion purchases_with_promotion
    promotion_quantity_percentage promotion_revenue_percentage promotion_purchase_percentage
    avg_price min_price max_price avg_base_price
""".split()

PRODUCT_GROWTH = """
    revenue_previous_month quantity_previous_month customer_count_previous_month
    revenue_growth_mom_pct quantity_growth_mom_pct customer_growth_mom_pct
    revenue_till_date quantity_till_date customer_count_till_date
    avg_monthly_revenue_till_date avg_monthly_quantity_till_date
    category_total_growth_pct market_share_pct revenue_percentile
""".split()

# Date filters prune partitions; customer filters prune buckets within each, then skip pages in the sorted files.
_PURCHASE_LAYOUT = {
    "dated_by": "order_date",
    "bucketed_by": "customer_key",
    "sorted_by": ["customer_key", "order_date"],
}

STAGED_ITEMS = Table(
    "stg_item_logs",
    STANDARDIZED,
    ["log_item_id", "item_key", "time_log_created_utc", *ITEM_ATTRIBUTES],
    key=["log_item_id"],
    sorted_by=["item_key", "time_log_created_utc"],
    extensible=True,
)

STAGED_PROMOS = Table(
    "stg_promos",
    STANDARDIZED,
    "promo_start_date promo_end_date item_key promo_type discount_percentage".split(),
    extensible=True,
)

STAGED_LINES = Table(
    "stg_purchase_logs",
    STANDARDIZED,
    """
    purchase_key customer_key time_order_received_utc order_date delivery_distance_meters
    service_fee courier_base_fee total_basket_value item_key item_count
    """.split(),
    key=LINE_KEY,
    **_PURCHASE_LAYOUT,
    filtered_by=["purchase_key"],
    extensible=True,
)

ITEMS = Table(
    "dim_items",
    DIMENSIONS,
    [
        "log_item_id",
        "item_key",
        "valid_from",
        "valid_to",
        "is_current",
        *ITEM_ATTRIBUTES,
    ],
    key=["log_item_id"],
    bucketed_by="item_key",
    sorted_by=["item_key", "valid_from"],
)

PROMOTIONS = Table(
    "dim_promotions",
    DIMENSIONS,
    "promo_start_date promo_end_date promo_end_date_exclusive item_key promo_type discount_percentage".split(),
    sorted_by=["item_key", "promo_start_date"],
)

CUSTOMERS = Table(
    "dim_customers",
    DIMENSIONS,
    ["customer_key", *CUSTOMER_ATTRIBUTES],
    key=["customer_key"],
    sorted_by=["customer_key"],
)

DATES = Table("dim_dates", DIMENSIONS, ["date", *DAY_ATTRIBUTES], key=["date"])

LINE_FACT = Table(
    "fact_purchase_line_items",
    FACTS,
    [
        *"purchase_key customer_key item_key order_date item_count".split(),
        *LINE_AMOUNT_COLUMNS,
        *"is_on_promotion delivery_distance_meters service_fee courier_base_fee total_basket_value".split(),
        "time_order_received_utc",
    ],
    key=LINE_KEY,
    **_PURCHASE_LAYOUT,
    filtered_by=LINE_KEY,
    # The item version and promotion used to price the line.
    internal="log_item_id promo_type promo_discount_percentage promo_start_date promo_end_date".split(),
)

PURCHASE_FACT = Table(
    "fact_purchases",
    FACTS,
    """
    purchase_key customer_key order_date total_basket_value total_basket_value_before_discounts
    total_items unique_items items_on_promotion_count promotion_discount_amount service_fee courier_base_fee
    total_order_value avg_item_price total_fees fees_as_percent_of_basket has_promotion_items
    delivery_distance_meters time_order_received_utc
    """.split(),
    key=["purchase_key"],
    **_PURCHASE_LAYOUT,
    filtered_by=["purchase_key"],
    internal=["line_items_on_promotion"],
)

SALES = Table(
    "mart_sales_summary",
    MARTS,
    [
        *"purchase_key customer_key item_key order_date".split(),
        *DAY_ATTRIBUTES,
        *"item_name_en item_category brand_name product_price_incl_vat product_price_excl_vat".split(),
        *"vat_rate_percent currency weight_grams item_is_current".split(),
        *CUSTOMER_ATTRIBUTES,
        *"is_first_purchase is_on_promotion promo_type promo_discount_percentage".split(),
        *"promo_start_date promo_end_date item_count".split(),
        *LINE_AMOUNT_COLUMNS,
        *"delivery_distance_meters delivery_distance_category service_fee courier_base_fee".split(),
        *"total_basket_value time_order_received_utc total_fees fees_as_percent_of_basket".split(),
    ],
    key=LINE_KEY,
    **_PURCHASE_LAYOUT,
    filtered_by=["purchase_key"],
)

BASKETS = Table(
    "mart_product_baskets",
    MARTS,
    """
    purchase_key customer_key order_date year quarter month season is_weekend first_purchase_date
    is_repeat_purchase item_names_list item_keys_list categories_list unique_categories_in_basket
    basket_size basket_category_diversity total_basket_value total_order_value total_items unique_items
    items_on_promotion_count promotion_discount_amount has_promotion_items line_items_on_promotion
    avg_item_quantity_per_line_item max_item_quantity_in_basket delivery_distance_meters
    delivery_distance_category service_fee courier_base_fee total_fees time_order_received_utc
    """.split(),
    key=["purchase_key"],
    **_PURCHASE_LAYOUT,
    filtered_by=["purchase_key"],
)

PRODUCT_PERFORMANCE = Table(
    "mart_category_product_performance",
    MARTS,
    [*PRODUCT_METRICS, *PRODUCT_GROWTH, "growth_trend", "performance_category"],
    key=PRODUCT_MONTH_KEY,
    dated_by="make_date(year, month, 1)",
    sorted_by=["item_category", "item_key"],
)

CUSTOMER_SUMMARY = Table(
    "mart_customer_summary",
    MARTS,
    """
    customer_key days_since_first_purchase days_since_last_purchase total_purchases first_purchase_date
    last_purchase_date customer_lifetime_days customer_segment customer_value_segment
    total_revenue total_basket_value total_service_fees total_courier_fees total_fees avg_order_value
    avg_basket_value total_items_purchased avg_items_per_order total_items_on_promotion
    total_promotion_discounts purchases_with_promotions promotion_usage_percentage
    items_on_promotion_percentage discount_savings_percentage avg_fees_as_percent_of_basket
    """.split(),
    key=["customer_key"],
    sorted_by=["customer_key"],
)

CUSTOMER_MONTHS = Table(
    "mart_customer_monthly_metrics",
    MARTS,
    """
    customer_key year month quarter month_start_date month_end_date cohort_year cohort_month cohort_month_label
    first_purchase_date months_since_first_purchase purchases_this_month revenue_this_month
    basket_value_this_month items_purchased_this_month items_on_promotion_this_month
    promotion_discount_this_month purchases_with_promotions_this_month service_fees_this_month
    courier_fees_this_month avg_order_value_this_month avg_basket_value_this_month is_first_month
    all_items_on_promotion_first_month has_promotion_items_first_month promotion_only_purchase_first_month
    promotion_usage_percentage_first_month
    """.split(),
    key=CUSTOMER_MONTH_KEY,
    dated_by="month_start_date",
    sorted_by=["customer_key"],
)

CUSTOMER_HISTORY = Table(
    "mart_customer_monthly_summary",
    MARTS,
    [
        *CUSTOMER_MONTHS.columns,
        *"""
        total_purchases_till_date total_revenue_till_date total_basket_value_till_date total_items_till_date
        total_items_on_promotion_till_date total_promotion_discount_till_date
        total_purchases_with_promotions_till_date total_service_fees_till_date total_courier_fees_till_date
        promotion_usage_percentage_till_date items_on_promotion_percentage_till_date
        discount_savings_percentage_till_date customer_segment_at_end_of_month
        """.split(),
    ],
    key=CUSTOMER_MONTH_KEY,
    dated_by="month_start_date",
    bucketed_by="customer_key",
    sorted_by=["customer_key"],
)
