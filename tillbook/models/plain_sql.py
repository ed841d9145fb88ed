"""Reference SQL (DuckDB dialect) for the models, over views named after the raw tables.

The queries favour clarity and correctness over performance. Tests compare the Spark results against them.
"""


def ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL for an exact ratio rounded to two places, using integers because DuckDB divides decimals as doubles."""
    n, d = (
        f"(({operand})::DECIMAL(30, 6) * 1000000)::HUGEINT"
        for operand in (numerator, denominator)
    )
    hundredths = f"(200 * abs({n}) + abs({d})) // nullif(2 * abs({d}), 0)"
    return f"((sign({n}) * sign({d}) * ({hundredths}))::DECIMAL(36, 0) * 0.01)"


def segment_sql(recency: str, frequency: str) -> str:
    """Build the CASE expression that assigns a buyer's segment."""
    return f"""CASE WHEN {recency} > 90 THEN 'other'
                    WHEN {frequency} = 1 THEN 'Needs Attention'
                    WHEN {frequency} < 5 OR {recency} > 30 THEN 'Repeat Customer'
                    ELSE 'Frequency Recent Customer' END"""


LINE_VALUE_SQL = "quantity * unit_price::DECIMAL(24, 2)"

STAGED_CUSTOMERS_SQL = "FROM shop_customers"
STAGED_PRODUCTS_SQL = "FROM shop_products"
STAGED_ORDERS_SQL = "FROM shop_orders"
STAGED_LINES_SQL = "FROM shop_order_items"
STAGED_PAYMENTS_SQL = "FROM shop_payments"
STAGED_RATES_SQL = "FROM exchange_rates"
STAGED_SPEND_SQL = "SELECT * EXCLUDE (amount_ngn, loaded_at), amount_ngn AS marketing_spend_ngn FROM marketing_spend"

ENRICHED_LINES_SQL = f"""
SELECT line.*, (SELECT product_name FROM shop_products WHERE product_id = line.product_id) AS product_name,
       {LINE_VALUE_SQL} AS item_total_ngn
FROM shop_order_items line"""

ORDER_TOTALS_SQL = f"""
SELECT order_id, sum({LINE_VALUE_SQL}) AS order_total_ngn, sum(quantity)::BIGINT AS total_items,
       count(DISTINCT product_id) AS distinct_products
FROM shop_order_items GROUP BY ALL"""

ORDER_FACT_SQL = f"""
SELECT shop_orders.*, coalesce(sum({LINE_VALUE_SQL}), 0) AS order_total_ngn,
       coalesce(sum(quantity), 0)::BIGINT AS total_items, count(DISTINCT product_id) AS distinct_products
FROM shop_orders LEFT JOIN shop_order_items USING (order_id) GROUP BY ALL"""

CUSTOMER_360_SQL = f"""
SELECT shop_customers.*, count(order_id) AS total_orders, coalesce(sum(order_total_ngn), 0) AS lifetime_value_ngn,
       coalesce(avg(order_total_ngn), 0) AS average_order_value_ngn,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM shop_customers LEFT JOIN ({ORDER_FACT_SQL}) USING (customer_id) GROUP BY ALL"""

PRODUCT_PERFORMANCE_SQL = f"""
SELECT shop_products.*, coalesce(sum(quantity), 0)::BIGINT AS unit_sold, count(DISTINCT order_id) AS number_of_orders,
       coalesce(sum({LINE_VALUE_SQL}), 0) AS sales_value_ngn
FROM shop_products LEFT JOIN shop_order_items USING (product_id) GROUP BY ALL"""


def _revenue_by_period_sql(period: str) -> str:
    return f"""
    SELECT {period} AS order_date, count(DISTINCT order_id) AS total_orders,
           count(DISTINCT customer_id) AS unique_customers,
           coalesce(sum({LINE_VALUE_SQL}), 0) AS order_value_ngn, order_value_ngn / total_orders AS average_order_value_ngn,
           coalesce(sum(quantity), 0)::BIGINT AS total_items
    FROM shop_orders LEFT JOIN shop_order_items USING (order_id) GROUP BY 1"""


DAILY_REVENUE_SQL = _revenue_by_period_sql("order_date::DATE")
REVENUE_BY_TIMESTAMP_SQL = _revenue_by_period_sql("order_date")

MONTHLY_GROWTH_SQL = f"""
WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS month, sum(total_orders)::BIGINT AS total_orders,
           sum(order_value_ngn) AS revenue_ngn
    FROM ({DAILY_REVENUE_SQL}) GROUP BY ALL)
SELECT this.*, prior.revenue_ngn AS previous_month_revenue_ngn,
       {ratio_sql("100 * (this.revenue_ngn - prior.revenue_ngn)", "prior.revenue_ngn")} AS revenue_growth_pct
FROM months this ASOF LEFT JOIN months prior ON this.month > prior.month"""

RFM_SEGMENTS_SQL = f"""
SELECT customer_id, max(order_date) AS last_order_date,
       (DATE '2026-12-31' - last_order_date::DATE)::INT AS recency_days,
       count(*) AS frequency, sum(order_total_ngn) AS monetary_value_ngn,
       {segment_sql("recency_days", "frequency")} AS customer_segment
FROM ({ORDER_FACT_SQL}) GROUP BY customer_id"""

SPEND_EFFICIENCY_SQL = f"""
sum(clicks)::BIGINT AS total_clicks, sum(conversions)::BIGINT AS total_conversions, sum(amount_ngn) AS total_spend_ngn,
{ratio_sql("total_spend_ngn", "total_clicks")} AS cost_per_click,
{ratio_sql("total_spend_ngn", "total_conversions")} AS cost_per_conversion,
{ratio_sql("100 * total_conversions", "total_clicks")} AS conversion_rate_pct"""

CAMPAIGN_PERFORMANCE_SQL = f"""
SELECT campaign_id, campaign_name, channel, {SPEND_EFFICIENCY_SQL} FROM marketing_spend GROUP BY 1, 2, 3"""
