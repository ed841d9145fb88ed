"""Reference SQL for the reports (DuckDB dialect), used by the tests to validate the Spark results.

The queries rely on whole-partition windows and self-joins, so they are only suitable for small datasets.
"""

from tillbook.models.plain_sql import (
    CUSTOMER_360_SQL,
    DAILY_REVENUE_SQL,
    LINE_VALUE_SQL,
    MONTHLY_GROWTH_SQL,
    ORDER_FACT_SQL,
    PRODUCT_PERFORMANCE_SQL,
    RFM_SEGMENTS_SQL,
    SPEND_EFFICIENCY_SQL,
    ratio_sql,
    segment_sql,
)

_MONTH = "date_trunc('month', order_date)::DATE"
_SALES_RANK_ORDER_BY = "ORDER BY sales_value_ngn DESC, product_id"
_ORDER_DAYS = """
SELECT unnest(generate_series(min(order_date)::DATE, max(order_date)::DATE, INTERVAL 1 DAY))::DATE AS day
FROM shop_orders"""

REVENUE_OVERVIEW_SQL = f"""
SELECT order_date, daily.total_orders, unique_customers, order_value_ngn, month, revenue_ngn AS month_revenue_ngn,
       revenue_growth_pct
FROM ({DAILY_REVENUE_SQL}) daily JOIN ({MONTHLY_GROWTH_SQL}) ON month = {_MONTH}"""

REVENUE_TREND_SQL = f"""
WITH series AS (
    SELECT day, coalesce(total_orders, 0) AS orders, coalesce(order_value_ngn, 0) AS revenue
    FROM ({_ORDER_DAYS}) LEFT JOIN ({DAILY_REVENUE_SQL}) ON day = order_date)
SELECT this.day AS order_date, this.orders AS total_orders, this.revenue AS order_value_ngn,
       sum(past.revenue) FILTER (this.day - past.day < 7) AS revenue_7d_ngn,
       sum(past.revenue) FILTER (this.day - past.day < 28) AS revenue_28d_ngn,
       sum(past.revenue) FILTER (last_day(this.day) = last_day(past.day)) AS month_to_date_ngn,
       sum(past.revenue) FILTER (this.day - past.day = 364) AS year_ago_ngn
FROM series this JOIN series past ON past.day <= this.day GROUP BY ALL"""

REVENUE_BY_LOCATION_SQL = f"""
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS grain, state, city,
       count(DISTINCT account.customer_id) AS customers, count(DISTINCT fact.customer_id) AS buyers,
       count(order_id) AS total_orders, coalesce(sum(order_total_ngn), 0) AS lifetime_value_ngn,
       coalesce(sum(order_total_ngn) FILTER (status = 'cancelled'), 0) AS cancelled_value_ngn
FROM shop_customers account LEFT JOIN ({ORDER_FACT_SQL}) fact USING (customer_id) GROUP BY ROLLUP (state, city)"""

SALES_CUBE_SQL = f"""
SELECT grouping(month, category, state, status)::INT AS rolled_up, month, category, state, status,
       sum(quantity)::BIGINT AS unit_sold, count(DISTINCT order_id) AS number_of_orders,
       sum({LINE_VALUE_SQL}) AS sales_value_ngn
FROM shop_order_items JOIN (SELECT *, {_MONTH} AS month FROM shop_orders) USING (order_id)
LEFT JOIN shop_products USING (product_id) LEFT JOIN shop_customers USING (customer_id)
GROUP BY CUBE (month, category, state, status) HAVING count(*) > 0"""

SEGMENT_SUMMARY_SQL = f"""
SELECT coalesce(customer_segment, 'No Orders') AS customer_segment, count(*) AS customers,
       sum(total_orders)::BIGINT AS total_orders, sum(lifetime_value_ngn) AS lifetime_value_ngn,
       avg(lifetime_value_ngn) AS average_lifetime_value_ngn
FROM ({CUSTOMER_360_SQL}) LEFT JOIN ({RFM_SEGMENTS_SQL}) USING (customer_id) GROUP BY 1"""

COHORT_RETENTION_SQL = f"""
WITH cohorts AS (
    SELECT customer_id, min({_MONTH}) AS cohort_month, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM shop_orders GROUP BY customer_id)
SELECT cohort_month, date_diff('month', cohort_month, {_MONTH})::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_buyers, {ratio_sql("100 * active_buyers", "cohort_size")} AS retention_pct,
       sum(order_total_ngn) AS revenue_ngn,
       sum(revenue_ngn) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_revenue_ngn
FROM ({ORDER_FACT_SQL}) JOIN cohorts USING (customer_id) GROUP BY 1, 2, 3"""

ORDER_SEQUENCE_SQL = f"""
SELECT order_id, customer_id, order_date, order_total_ngn, row_number() OVER history AS order_number,
       (order_date::DATE - lag(order_date::DATE) OVER history)::INT AS days_since_previous,
       sum(order_total_ngn) OVER history AS value_to_date_ngn
FROM ({ORDER_FACT_SQL}) WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)"""

SEGMENT_MIGRATION_SQL = f"""
WITH ends AS (
    SELECT last_day(unnest(generate_series(min({_MONTH}), DATE '2026-12-01', INTERVAL 1 MONTH))) AS month_end
    FROM shop_orders),
states AS (
    SELECT customer_id, month_end, {segment_sql("month_end - max(order_date)::DATE", "count(*)")} AS to_segment
    FROM ends JOIN shop_orders ON order_date::DATE <= month_end GROUP BY 1, 2),
moves AS (
    SELECT *, lag(to_segment, 1, 'No Orders') OVER (PARTITION BY customer_id ORDER BY month_end) AS from_segment
    FROM states)
SELECT month_end, from_segment, to_segment, count(*) AS customers FROM moves GROUP BY ALL"""

QUINTILE_SCORES_SQL = f"""
SELECT customer_id, recency_days, frequency, monetary_value_ngn,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary_value_ngn) - 1) // count(*) OVER ())::INT AS m_score
FROM ({RFM_SEGMENTS_SQL})"""

IDENTITY_GROUPS_SQL = rf"""
WITH RECURSIVE forms AS (
    SELECT customer_id,
           nullif(trim(regexp_replace(lower(COLUMNS('full_name|email|city|state')), '[ \t-\r]+', ' ', 'g'), ' '), '')
    FROM shop_customers),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM forms a JOIN forms b USING (email)
    UNION SELECT a.customer_id, b.customer_id FROM forms a JOIN forms b USING (full_name, city, state)),
reach AS (
    SELECT customer_id, customer_id AS reached FROM shop_customers
    UNION SELECT customer_id, other FROM reach JOIN links ON reached = one)
SELECT customer_id, person_id, count(*) OVER person AS accounts,
       (sum(total_orders) OVER person)::BIGINT AS person_orders,
       sum(lifetime_value_ngn) OVER person AS person_value_ngn
FROM (SELECT customer_id, min(reached) AS person_id FROM reach GROUP BY 1) JOIN ({CUSTOMER_360_SQL}) USING (customer_id)
WINDOW person AS (PARTITION BY person_id)"""

TOP_SELLERS_SQL = f"""
SELECT (row_number() OVER ({_SALES_RANK_ORDER_BY}))::INT AS sales_rank, * EXCLUDE (price, stock_qty)
FROM ({PRODUCT_PERFORMANCE_SQL}) QUALIFY sales_rank <= 10"""

CATEGORY_BREAKDOWN_SQL = f"""
SELECT *, {ratio_sql("100 * sales_value_ngn", "sum(sales_value_ngn) OVER ()")} AS sales_share_pct
FROM (SELECT category, count(*) AS products, sum(unit_sold)::BIGINT AS unit_sold,
             sum(sales_value_ngn) AS sales_value_ngn
      FROM ({PRODUCT_PERFORMANCE_SQL}) GROUP BY 1)"""

CATEGORY_LEADERS_SQL = f"""
SELECT *, (row_number() OVER (PARTITION BY month, category {_SALES_RANK_ORDER_BY}))::INT AS sales_rank
FROM (SELECT {_MONTH} AS month, category, product_id, product_name, sum(quantity)::BIGINT AS unit_sold,
             sum({LINE_VALUE_SQL}) AS sales_value_ngn
      FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id) GROUP BY ALL)
QUALIFY sales_rank <= 3"""

ABC_CLASSES_SQL = f"""
SELECT product_id, sales_value_ngn, sales_rank,
       if(total > 0, {ratio_sql("100 * so_far", "total")}, NULL) AS cumulative_share_pct,
       CASE WHEN total <= 0 THEN 'C' WHEN so_far - sales_value_ngn < 0.8 * total THEN 'A'
            WHEN so_far - sales_value_ngn < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT *, row_number() OVER ({_SALES_RANK_ORDER_BY}) AS sales_rank, sum(sales_value_ngn) OVER ({_SALES_RANK_ORDER_BY}) AS so_far,
             sum(sales_value_ngn) OVER () AS total
      FROM ({PRODUCT_PERFORMANCE_SQL}))"""

STOCK_COVER_SQL = f"""
SELECT product_id, stock_qty, coalesce(sum(quantity) FILTER (order_date >= '2026-12-02'), 0)::BIGINT AS units_30d,
       max(order_date)::DATE AS last_sold_date,
       if(units_30d > 0, {ratio_sql("30::BIGINT * stock_qty", "units_30d")}, NULL) AS days_of_cover
FROM shop_products
LEFT JOIN (FROM shop_order_items JOIN shop_orders USING (order_id) WHERE order_date < '2027-01-01') USING (product_id)
GROUP BY 1, 2"""

PAIR_AFFINITY_SQL = """
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM shop_order_items))
SELECT a.product_id AS product_a, b.product_id AS product_b, a.orders AS orders_a, b.orders AS orders_b,
       count(*) AS orders_together, count(*) / orders_a AS confidence_a_to_b, count(*) / orders_b AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT order_id) FROM held) / (orders_a * orders_b) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 3"""

AFFINITY_GROUPS_SQL = f"""
WITH RECURSIVE pairs AS (
    FROM ({PAIR_AFFINITY_SQL}) WHERE 20 * orders_together >= orders_a + orders_b - orders_together
    AND product_a IN (SELECT product_id FROM shop_products) AND product_b IN (SELECT product_id FROM shop_products)),
edges AS (SELECT product_a AS one, product_b AS other FROM pairs UNION SELECT product_b, product_a FROM pairs),
reach AS (
    SELECT product_id, product_id AS reached FROM shop_products
    UNION SELECT other, reached FROM reach JOIN edges ON product_id = one WHERE reached < other)
SELECT product_id, min(reached) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM edges WHERE one = product_id) AS links
FROM reach GROUP BY product_id"""

BUNDLES_SQL = """
WITH RECURSIVE held AS (SELECT DISTINCT order_id, product_id FROM shop_order_items),
sets AS (
    SELECT order_id, [product_id] AS members FROM held
    UNION ALL
    SELECT order_id, list_append(members, product_id) FROM sets JOIN held USING (order_id)
    WHERE product_id > members[-1] AND len(members) < 5 QUALIFY count(*) OVER (PARTITION BY members, product_id) >= 10)
SELECT array_to_string(members, ',') AS bundle, len(members)::INT AS bundle_size, count(*) AS number_of_orders
FROM sets WHERE len(members) > 1 GROUP BY members"""

CHANNEL_EFFICIENCY_SQL = f"""
SELECT channel, count(DISTINCT campaign_id) AS campaigns, {SPEND_EFFICIENCY_SQL} FROM marketing_spend GROUP BY 1"""

RETURN_BY_MONTH_SQL = f"""
SELECT month, coalesce(sum(spend), 0) AS spend_ngn, coalesce(sum(revenue), 0) AS revenue_ngn,
       count(customer_id) AS new_buyers,
       {ratio_sql("revenue_ngn", "spend_ngn")} AS revenue_per_spend,
       {ratio_sql("spend_ngn", "new_buyers")} AS cost_per_new_buyer
FROM (SELECT date_trunc('month', spend_date)::DATE AS month, amount_ngn AS spend FROM marketing_spend
      UNION ALL BY NAME SELECT {_MONTH} AS month, order_total_ngn AS revenue FROM ({ORDER_FACT_SQL})
      UNION ALL BY NAME SELECT min({_MONTH}) AS month, customer_id FROM shop_orders GROUP BY customer_id)
GROUP BY month"""

SPEND_SPIKES_SQL = """
SELECT campaign_id, this.spend_date, this.amount_ngn, count(*)::INT AS history_days,
       median(past.amount_ngn::DECIMAL(13, 3)) AS median_amount_ngn
FROM marketing_spend this JOIN marketing_spend past USING (campaign_id)
WHERE this.spend_date - past.spend_date BETWEEN 1 AND 14 GROUP BY 1, 2, 3
HAVING history_days >= 5 AND median_amount_ngn > 0 AND this.amount_ngn > 3 * median_amount_ngn"""

PAYMENT_METHODS_SQL = f"""
SELECT {_MONTH} AS month, method, count(*) AS attempts, count(*) FILTER (pay.status = 'successful') AS successful,
       count(*) FILTER (pay.status = 'failed') AS failed, count(*) FILTER (pay.status = 'refunded') AS refunded,
       coalesce(sum(amount) FILTER (pay.status = 'successful'), 0) AS collected_ngn,
       {ratio_sql("100 * successful", "attempts")} AS success_rate_pct,
       median((epoch_us(paid_at) - epoch_us(order_date)) / 6e7) FILTER (pay.status = 'successful')
           AS median_minutes_to_pay
FROM shop_payments pay JOIN shop_orders USING (order_id) GROUP BY 1, 2"""

LATEST_OBSERVATIONS_SQL = """
SELECT *, count(*) OVER instant AS observations, count(DISTINCT rate) OVER instant AS distinct_rates FROM exchange_rates
WINDOW instant AS (PARTITION BY base_currency, quote_currency, fetched_at) QUALIFY id = max(id) OVER instant"""

_POSITIVE_RATES = "SELECT *, make_timestamp(epoch_us(fetched_at)) AS utc FROM exchange_rates WHERE rate > 0"

RATE_CALENDAR_SQL = f"""
WITH closes AS (
    SELECT base_currency, quote_currency, utc::DATE AS rate_date, count(*) AS seen, last(rate ORDER BY utc, id) AS rate
    FROM ({_POSITIVE_RATES}) GROUP BY ALL),
days AS (
    SELECT base_currency, quote_currency,
           unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY))::DATE AS rate_date
    FROM closes GROUP BY 1, 2),
filled AS (
    SELECT days.*, rate AS closing_rate, (days.rate_date - closes.rate_date)::INT AS age_days,
           if(age_days = 0, seen, 0) AS observations,
           lag(rate) OVER (PARTITION BY base_currency, quote_currency ORDER BY days.rate_date) AS previous
    FROM days ASOF JOIN closes USING (base_currency, quote_currency, rate_date))
SELECT * EXCLUDE (previous), {ratio_sql("100 * (closing_rate - previous)", "previous")} AS change_pct FROM filled"""

ORDERS_IN_USD_SQL = f"""
WITH known AS (
    FROM ({_POSITIVE_RATES}) WHERE base_currency = 'USD' AND quote_currency = 'NGN'
    QUALIFY id = max(id) OVER (PARTITION BY utc))
SELECT order_id, order_date, order_total_ngn, id AS rate_id, rate, {ratio_sql("order_total_ngn", "rate")} AS order_total_usd
FROM ({ORDER_FACT_SQL}) ASOF LEFT JOIN known ON order_date >= utc"""

# Exact baselines for validating the approximate reports.

EXACT_BUYERS_PER_PERIOD_SQL = """
SELECT grain,
       if(grain = 'all', (SELECT min(order_date) FROM shop_orders), date_trunc(unit, order_date))::DATE AS period_start,
       count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers
FROM (SELECT *, unnest(['day', 'month', 'year', 'all']) AS grain, unnest(['day', 'month', 'year', 'day']) AS unit
      FROM shop_orders)
GROUP BY ALL"""

EXACT_ROLLING_BUYERS_SQL = f"""
SELECT day AS activity_date, count(*) FILTER (order_date::DATE = day) AS total_orders,
       count(DISTINCT customer_id) FILTER (order_date::DATE > day - 30) AS buyers_30d,
       count(DISTINCT customer_id) AS buyers_90d
FROM ({_ORDER_DAYS}) LEFT JOIN shop_orders ON order_date::DATE BETWEEN day - 89 AND day GROUP BY 1"""

EXACT_CATEGORY_REACH_SQL = f"""
SELECT category, {_MONTH} AS month, count(*) AS line_count, count(DISTINCT order_id) AS number_of_orders,
       count(DISTINCT customer_id) AS unique_customers
FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id) GROUP BY ALL"""

SORTED_ORDER_VALUES_SQL = f"""
SELECT {_MONTH} AS month, list(order_total_ngn ORDER BY order_total_ngn) AS totals FROM ({ORDER_FACT_SQL}) GROUP BY 1"""

GROWTH_BRIDGE_SQL = f"""
WITH placed AS (SELECT order_id, date_trunc('month', order_date)::DATE AS sold_in FROM shop_orders),
months AS (
    SELECT sold_in AS month, lag(sold_in) OVER (ORDER BY sold_in) AS previous_month
    FROM (SELECT DISTINCT sold_in FROM placed) QUALIFY previous_month IS NOT NULL),
compared AS (
    SELECT month, previous_month, category, sum(if(sold_in = month, quantity, 0)) AS units,
           sum(quantity) - units AS old_units, sum(if(sold_in = month, {LINE_VALUE_SQL}, 0)) AS worth,
           sum({LINE_VALUE_SQL}) - worth AS old_worth, units * (100 * old_worth)::HUGEINT AS cents,
           if(units > 0 AND old_units > 0, sign(cents) * ((2 * abs(cents) + old_units) // (2 * old_units)), NULL)
               ::DECIMAL(30, 0) * 0.01 AS restated
    FROM shop_order_items JOIN placed USING (order_id) LEFT JOIN shop_products USING (product_id)
    JOIN months ON sold_in IN (month, previous_month) GROUP BY month, previous_month, category, product_id)
SELECT month, category, previous_month, sum(worth) AS revenue_ngn, sum(old_worth) AS previous_revenue_ngn,
       coalesce(sum(worth - restated), 0) AS price_effect_ngn,
       coalesce(sum(restated - old_worth), 0) AS volume_effect_ngn,
       revenue_ngn - previous_revenue_ngn - price_effect_ngn - volume_effect_ngn AS assortment_effect_ngn
FROM compared GROUP BY 1, 2, 3"""
