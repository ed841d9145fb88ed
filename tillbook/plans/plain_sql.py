"""Reference SQL (DuckDB dialect) for the batch jobs. The tests compare job results against these queries."""

from tillbook.ingest.plain_sql import (
    VALIDATED_RESPONSES_SQL,
    PRICED_LINES_SQL,
    TYPED_RECORDS_SQL,
    LATEST_SHEET_ROWS_SQL,
)
from tillbook.models import plain_sql as models
from tillbook.models.plain_sql import LINE_VALUE_SQL
from tillbook.quality.plain_sql import EXPORT_VIOLATIONS_CTES
from tillbook.reports import plain_sql as reports
from tillbook.schemas import CORE_TABLES

EXPORT_TOTALS_SQL = f"""
WITH kept_orders AS (FROM shop_orders SEMI JOIN shop_customers USING (customer_id)),
kept_lines AS (SELECT count(*) AS n, coalesce(sum({LINE_VALUE_SQL}), 0) AS total
               FROM ({PRICED_LINES_SQL}) SEMI JOIN kept_orders USING (order_id))
SELECT 'shop_customers' AS table_name, count(*) AS row_count,
       count(*) FILTER (full_name = '') + count(*) FILTER (email IS NULL) + count(*) FILTER (coalesce(city, '') = '')
       + count(*) FILTER (coalesce(state, '') = '') AS empty_fields, 0::DECIMAL(38, 2) AS value_ngn
FROM shop_customers
UNION ALL SELECT 'shop_products', count(*), count(*) FILTER (product_name = '') + count(*) FILTER (category = ''),
                 coalesce(sum(price), 0) FROM shop_products
UNION ALL SELECT 'shop_orders', count(*), count(*) FILTER (status = ''), 0 FROM kept_orders
UNION ALL SELECT 'shop_order_items', n, 0, total FROM kept_lines
UNION ALL SELECT 'shop_payments', count(*), count(*) FILTER (status NOT IN ('paid', 'shipped', 'delivered')),
                 (SELECT total FROM kept_lines) FROM kept_orders"""

CUSTOMERS_READ_BACK_SQL = """
SELECT customer_id, nullif(COLUMNS('full_name|email|city|state'), ''), signup_date FROM shop_customers"""

RELOAD_LOG_SQL = f"""
WITH {EXPORT_VIOLATIONS_CTES},
sound AS (SELECT load_date FROM loads EXCEPT SELECT load_date FROM faults),
verdicts AS (
    SELECT loads.*, count(DISTINCT record_id) AS faulty_records, load_date IN (FROM sound) AS accepted,
           (SELECT max(sound.load_date) FROM sound WHERE sound.load_date <= loads.load_date) AS stored_load
    FROM loads LEFT JOIN faults USING (load_date, table_name) GROUP BY 1, 2, 3)
SELECT verdicts.* EXCLUDE (stored_load), count(stored.load_date) AS rows_stored,
       coalesce(sum(coalesce(price, {LINE_VALUE_SQL}, amount)), 0) AS stored_value_ngn
FROM verdicts LEFT JOIN ({TYPED_RECORDS_SQL}) stored
ON stored.load_date = stored_load AND stored.table_name = verdicts.table_name GROUP BY ALL"""

QUARANTINE_LOG_SQL = f"""
WITH RECURSIVE {EXPORT_VIOLATIONS_CTES},
parents AS (
    SELECT pointers.record_id AS child, held.record_id AS record_id
    FROM pointers JOIN (FROM fields WHERE is_id) held USING (load_date, column_name, value)),
aside AS (SELECT record_id FROM faults UNION SELECT child FROM aside JOIN parents USING (record_id))
SELECT loads.*, count(record_id) FILTER (record_id IN (SELECT record_id FROM faults)) AS faulty_records,
       count(record_id) FILTER (record_id IN (FROM aside)) - faulty_records AS dependent_records,
       count(record_id) FILTER (record_id NOT IN (FROM aside)) AS rows_loaded
FROM loads LEFT JOIN records USING (load_date, table_name) GROUP BY 1, 2, 3"""

UPSERTED_SPEND_SQL = f"""
WITH winners AS (SELECT * EXCLUDE (response_id, row_no) FROM ({LATEST_SHEET_ROWS_SQL}))
FROM marketing_spend ANTI JOIN winners USING (campaign_id, spend_date) UNION ALL BY NAME FROM winners"""

NEW_OBSERVATIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY received_at, response_id) AS id, judged.base_currency, 'NGN' AS quote_currency, rate,
       fetched_at, 'rates.example' AS source
FROM rate_responses JOIN ({VALIDATED_RESPONSES_SQL}) judged USING (response_id) WHERE accepted"""

EXTENDED_RATE_HISTORY_SQL = f"""
SELECT *, false AS is_new FROM exchange_rates
UNION ALL SELECT * REPLACE (id + (SELECT greatest(max(id), 0) FROM exchange_rates) AS id), true
    FROM ({NEW_OBSERVATIONS_SQL})"""

# Each model's name, query and first monetary column.
_MARTS = [
    ("fct_orders", models.ORDER_FACT_SQL, "order_total_ngn"),
    ("mart_customer_360", models.CUSTOMER_360_SQL, "lifetime_value_ngn"),
    ("mart_product_performance", models.PRODUCT_PERFORMANCE_SQL, "sales_value_ngn"),
    ("mart_daily_revenue", models.DAILY_REVENUE_SQL, "order_value_ngn"),
    ("mart_monthly_revenue_growth", models.MONTHLY_GROWTH_SQL, "revenue_ngn"),
    ("mart_rfm_customer_segmentation", models.RFM_SEGMENTS_SQL, "monetary_value_ngn"),
    ("mart_marketing_performance", models.CAMPAIGN_PERFORMANCE_SQL, "total_spend_ngn"),
]
_VIEWS = [
    ("stg_customers", models.STAGED_CUSTOMERS_SQL, "NULL"),
    ("stg_products", models.STAGED_PRODUCTS_SQL, "NULL"),
    ("stg_orders", models.STAGED_ORDERS_SQL, "NULL"),
    ("stg_order_items", models.STAGED_LINES_SQL, "NULL"),
    ("stg_payments", models.STAGED_PAYMENTS_SQL, "NULL"),
    ("stg_exchange_rate", models.STAGED_RATES_SQL, "NULL"),
    ("stg_marketing_spend", models.STAGED_SPEND_SQL, "marketing_spend_ngn"),
    ("int_order_items_enriched", models.ENRICHED_LINES_SQL, "item_total_ngn"),
    ("int_order_totals", models.ORDER_TOTALS_SQL, "order_total_ngn"),
]

# A build raises on key failures, so any report it returns has none.
BUILD_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS model, count(*) AS row_count, 0::BIGINT AS key_failures,
               sum({value_column}::DECIMAL(38, 2)) AS value_ngn FROM ({query})"""
    for name, query, value_column in _VIEWS + _MARTS
)

_RELOADED_TABLES = ", ".join(
    f"{table.name} AS (SELECT {', '.join(table.columns)} FROM reloaded WHERE table_name = '{table.name}')"
    for table in CORE_TABLES
)


def _post_load_sql(query: str) -> str:
    return f"""
WITH reloaded AS (FROM ({TYPED_RECORDS_SQL})
    WHERE load_date = (SELECT max(load_date) FROM ({RELOAD_LOG_SQL}) WHERE accepted)),
upserted AS ({UPSERTED_SPEND_SQL}), extended AS ({EXTENDED_RATE_HISTORY_SQL})
FROM (WITH {_RELOADED_TABLES}, marketing_spend AS (FROM upserted), exchange_rates AS (FROM extended) {query})"""


REFRESHED_BUILD_REPORT_SQL = _post_load_sql(BUILD_REPORT_SQL)

REFRESHED_DASHBOARDS_SQL = _post_load_sql(f"""
SELECT 'report_revenue_overview' AS report, order_date::VARCHAR AS item, total_orders AS item_count,
       order_value_ngn AS value_ngn, revenue_growth_pct AS ratio FROM ({reports.REVENUE_OVERVIEW_SQL})
UNION ALL SELECT 'report_customer_insights', customer_segment, customers, lifetime_value_ngn, NULL
    FROM ({reports.SEGMENT_SUMMARY_SQL})
UNION ALL SELECT 'report_top_sellers', product_id::VARCHAR, unit_sold, sales_value_ngn, NULL
    FROM ({reports.TOP_SELLERS_SQL})
UNION ALL SELECT 'report_category_breakdown', category, unit_sold, sales_value_ngn, sales_share_pct
    FROM ({reports.CATEGORY_BREAKDOWN_SQL})
UNION ALL SELECT 'report_channel_roi', channel, total_conversions, total_spend_ngn, cost_per_conversion
    FROM ({reports.CHANNEL_EFFICIENCY_SQL})""")

# A change event is a load in which an id has new values or is missing. Each version is valid until the next event.
ROW_VERSIONS_SQL = f"""
WITH {EXPORT_VIOLATIONS_CTES},
contents AS (
    SELECT load_date, table_name, record_id, (any_value(value) FILTER (is_id))::BIGINT AS row_id,
           list(value ORDER BY column_name) AS content
    FROM fields GROUP BY 1, 2, 3 HAVING row_id IS NOT NULL),
events AS (
    FROM (SELECT DISTINCT table_name, row_id FROM contents) JOIN loads USING (table_name)
    LEFT JOIN contents USING (load_date, table_name, row_id)
    WHERE record_id IS NULL OR record_id NOT IN (SELECT record_id FROM faults)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY table_name, row_id ORDER BY load_date))
SELECT table_name, row_id, (count(record_id) OVER life)::INT AS version_no, load_date AS valid_from,
       lead(load_date) OVER life AS valid_to, lead(if(record_id IS NULL, 'deleted', 'changed')) OVER life AS end_reason,
       record_id
FROM events WINDOW life AS (PARTITION BY table_name, row_id ORDER BY load_date) QUALIFY record_id IS NOT NULL"""

DELIVERED_TOTALS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS model, count(*) AS row_count, sum({value_column}) AS value_ngn,
               coalesce(sum(nulls), 0)::BIGINT AS null_cells
        FROM (SELECT {value_column}, list_sum(list_value(UNPACK(if(COLUMNS(*) IS NOT DISTINCT FROM NULL, 1, 0)))) AS nulls
            FROM ({query}))"""
    for name, query, value_column in _MARTS
)

MONTHLY_CONTROL_TOTALS_SQL = f"""
SELECT date_trunc('month', order_date)::DATE AS month, count(is_order) AS total_orders, count(sold) AS line_count,
       coalesce(sum(sold), 0) AS line_value_ngn, count(amount) AS payment_count,
       coalesce(sum(amount), 0) AS payment_value_ngn
FROM (SELECT order_id, true AS is_order FROM shop_orders
      UNION ALL BY NAME SELECT order_id, {LINE_VALUE_SQL} AS sold FROM shop_order_items
      UNION ALL BY NAME SELECT order_id, amount FROM shop_payments)
LEFT JOIN shop_orders USING (order_id) GROUP BY 1"""
