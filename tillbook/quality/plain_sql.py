"""Reference SQL (DuckDB dialect) for the quality queries, used by the tests to verify the Spark results.

The rules are intentionally duplicated here so that the tests catch mistakes in the schema declarations.
"""

from tillbook.ingest.plain_sql import EXPORT_FIELDS_CTE
from tillbook.models.plain_sql import LINE_VALUE_SQL, ORDER_FACT_SQL
from tillbook.schemas import CORE_TABLES, RAW_TABLES

COLUMN_PROFILES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, {position} AS column_position,
           count(*) AS row_count,
           count(*) FILTER ({field.name} IS NULL) AS null_count, count(DISTINCT {field.name}) AS distinct_count,
           {f"max(length({field.name}))" if field.type == "string" else "NULL"}::INT AS max_length
    FROM {table.name}"""
    for table in RAW_TABLES
    for position, field in enumerate(table.fields, start=1)
)

# Shared CTEs: every load and table combination, foreign key values, and all violations.
EXPORT_VIOLATIONS_CTES = f"""
{EXPORT_FIELDS_CTE},
loads AS (
    SELECT load_date, table_name, count(record_id) AS records_read
    FROM (SELECT DISTINCT load_date, unnest({[table.name for table in CORE_TABLES]}) AS table_name FROM export_records)
    LEFT JOIN records USING (load_date, table_name) GROUP BY ALL),
pointers AS (FROM fields WHERE NOT is_id AND column_name IN ('customer_id', 'order_id', 'product_id')
    AND value IS NOT NULL),
faults AS (
    SELECT *, 'not_null' AS fault FROM fields
    WHERE text IS NULL AND column_name NOT IN ('email', 'city', 'state', 'paid_at')
    UNION ALL SELECT *, 'type' FROM fields WHERE text IS NOT NULL AND value IS NULL
    UNION ALL SELECT *, 'length' FROM fields WHERE length(text) > MAP {{
        'full_name': 120, 'email': 150, 'city': 80, 'state': 80, 'product_name': 150, 'category': 80,
        'status': 20, 'method': 30}}[column_name]
    UNION ALL SELECT *, 'accepted_values' FROM fields WHERE NOT list_contains(MAP {{
        'shop_orders.status': ['pending', 'paid', 'shipped', 'delivered', 'cancelled'],
        'shop_payments.method': ['card', 'bank_transfer', 'ussd', 'cash_on_delivery'],
        'shop_payments.status': ['pending', 'successful', 'failed', 'refunded']}}[table_name || '.' || column_name],
        text)
    UNION ALL SELECT *, 'range' FROM fields WHERE try_cast(value AS DECIMAL(12, 2)) < MAP {{
        'price': 0, 'stock_qty': 0, 'quantity': 1, 'unit_price': 0, 'amount': 0}}[column_name]
    UNION ALL SELECT *, 'unique' FROM fields WHERE (is_id OR column_name = 'email') AND value IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY load_date, table_name, column_name, value) > 1
    UNION ALL SELECT *, 'foreign_key' FROM pointers ANTI JOIN (FROM fields WHERE is_id)
        USING (load_date, column_name, value)
    UNION ALL SELECT record_id, load_date, table_name, '*', false, csv_text, NULL, 'shape' FROM records
        WHERE NOT well_formed)"""


def _violations_sql(violation_types: str, *extra_columns: str) -> str:
    columns = ", ".join(
        ["record_id", "load_date", "table_name", "column_name", *extra_columns]
    )
    return f"WITH {EXPORT_VIOLATIONS_CTES} SELECT {columns} FROM faults WHERE fault IN ({violation_types})"


MISSING_VALUES_SQL = _violations_sql("'not_null'")
UNACCEPTED_VALUES_SQL = _violations_sql("'accepted_values'", "text AS bad_value")
OUT_OF_RANGE_SQL = _violations_sql(
    "'range'", "try_cast(value AS DECIMAL(12, 2)) AS bad_value"
)
OUT_OF_BOUNDS_SQL = _violations_sql(
    "'shape', 'length', 'type'", "fault", "text AS bad_value"
)
ORPHAN_RECORDS_SQL = _violations_sql(
    "'foreign_key'", "try_cast(value AS BIGINT) AS missing_id"
)

DUPLICATE_KEYS_SQL = f"""
WITH {EXPORT_VIOLATIONS_CTES}
SELECT load_date, table_name, column_name, value AS key_value, count(*) AS occurrences,
       min(record_id) AS first_record_id
FROM faults WHERE fault = 'unique' GROUP BY ALL"""

VIOLATION_SUMMARY_SQL = f"""
WITH {EXPORT_VIOLATIONS_CTES}, checks AS (
    SELECT *, unnest(['shape', 'not_null', 'type', 'length', 'accepted_values', 'range', 'unique',
           'foreign_key']) AS fault
    FROM loads)
SELECT load_date, table_name, fault, records_read, count(DISTINCT record_id) AS failed_records,
       failed_records = 0 AS passed,
       load_date NOT IN (SELECT load_date FROM faults) AS load_passed
FROM checks LEFT JOIN faults USING (load_date, table_name, fault) GROUP BY 1, 2, 3, 4"""

CHANGES_BETWEEN_LOADS_SQL = f"""
WITH {EXPORT_VIOLATIONS_CTES}, contents AS (
    SELECT record_id, load_date, table_name, max(value) FILTER (is_id) AS id,
           list(value ORDER BY column_name) AS content
    FROM fields GROUP BY 1, 2, 3 HAVING count(text) = count(value) AND id IS NOT NULL),
versions AS (FROM contents QUALIFY record_id = max(record_id) OVER (PARTITION BY load_date, table_name, id)),
steps AS (
    SELECT load_date, table_name, lag(load_date) OVER (PARTITION BY table_name ORDER BY load_date) AS previous_load_date
    FROM loads QUALIFY previous_load_date IS NOT NULL),
paired AS (
    SELECT steps.*, id, max(content) FILTER (versions.load_date = steps.load_date) AS later,
           max(content) FILTER (versions.load_date = previous_load_date) AS earlier
    FROM steps LEFT JOIN versions USING (table_name) GROUP BY ALL)
SELECT load_date, table_name, previous_load_date, count(later) FILTER (earlier IS NULL) AS inserted,
       count(earlier) FILTER (later IS NULL) AS deleted,
       count(later) FILTER (earlier IS NOT NULL AND later IS DISTINCT FROM earlier) AS changed,
       count(later) FILTER (later IS NOT DISTINCT FROM earlier) AS unchanged
FROM paired GROUP BY ALL"""

MISSING_REFERENCES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS table_name, '{column}' AS column_name, {column} AS missing_id, count(*) AS orphan_rows,
           min({primary_key}) AS first_row_id
    FROM {child} ANTI JOIN {parent} USING ({column}) GROUP BY ALL"""
    for child, primary_key, column, parent in [
        ("shop_orders", "order_id", "customer_id", "shop_customers"),
        ("shop_order_items", "order_item_id", "order_id", "shop_orders"),
        ("shop_order_items", "order_item_id", "product_id", "shop_products"),
        ("shop_payments", "payment_id", "order_id", "shop_orders"),
    ]
)

DUPLICATE_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_date, status, order_total_ngn, min(order_id) OVER instant AS first_order_id,
       count(*) OVER instant AS copies
FROM ({ORDER_FACT_SQL}) WINDOW instant AS (PARTITION BY customer_id, order_date) QUALIFY order_id > first_order_id"""

RATE_OUTLIERS_SQL = """
WITH dated AS (SELECT *, make_timestamp(epoch_us(fetched_at))::DATE AS day FROM exchange_rates),
usual AS (
    SELECT base_currency, quote_currency, day, median(median(rate::DECIMAL(16, 8))) OVER nearby AS usual_rate
    FROM dated WHERE rate > 0 GROUP BY 1, 2, 3
    WINDOW nearby AS (PARTITION BY base_currency, quote_currency ORDER BY day
                      RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY FOLLOWING))
SELECT * EXCLUDE (day)
FROM dated LEFT JOIN usual USING (base_currency, quote_currency, day)
WHERE rate <= 0 OR rate > 3 * usual_rate OR 3 * rate < usual_rate"""

FRESHNESS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, min(day) FILTER (is_past) AS first_day,
           max(day) FILTER (is_past) AS last_day, (DATE '2026-12-31' - last_day)::INT AS days_behind,
           last_day - first_day + 1 - count(DISTINCT day) FILTER (is_past) AS missing_days,
           count(*) FILTER (NOT is_past) AS future_rows
    FROM (SELECT make_timestamp(epoch_us({column}))::DATE AS day, day <= '2026-12-31' AS is_past FROM {table})"""
    for table, column in [
        ("shop_customers", "signup_date"),
        ("shop_orders", "order_date"),
        ("shop_payments", "paid_at"),
        ("marketing_spend", "spend_date"),
        ("exchange_rates", "fetched_at"),
    ]
)

REVENUE_RECONCILIATION_SQL = f"""
WITH gaps AS (
    SELECT coalesce(sum({LINE_VALUE_SQL}), 0) AS line_value_ngn,
           coalesce(sum({LINE_VALUE_SQL}) FILTER (order_date IS NULL), 0) AS no_order,
           coalesce(sum({LINE_VALUE_SQL}) FILTER (order_date IS NOT NULL AND signup_date IS NULL), 0) AS no_customer,
           coalesce(sum({LINE_VALUE_SQL}) FILTER (price IS NULL), 0) AS no_product,
           unnest(['int_order_totals', 'fct_orders', 'mart_daily_revenue', 'mart_monthly_revenue_growth',
                   'mart_rfm_customer_segmentation', 'mart_customer_360', 'mart_product_performance']) AS model
    FROM shop_order_items LEFT JOIN shop_orders USING (order_id) LEFT JOIN shop_customers USING (customer_id)
    LEFT JOIN shop_products USING (product_id))
SELECT model, line_value_ngn, if(model IN ('int_order_totals', 'mart_product_performance'), 0,
       no_order) AS unknown_order_ngn,
       if(model = 'mart_customer_360', no_customer, 0) AS unknown_customer_ngn,
       if(model = 'mart_product_performance', no_product, 0) AS unknown_product_ngn,
       line_value_ngn - unknown_order_ngn - unknown_customer_ngn - unknown_product_ngn AS model_value_ngn,
       0.00 AS unexplained_ngn
FROM gaps"""

PAYMENT_RECONCILIATION_SQL = f"""
SELECT order_id, fact.status AS order_status,
       if(fact.status IN ('paid', 'shipped', 'delivered'), order_total_ngn, 0) AS expected_ngn,
       count(*) FILTER (pay.status = 'successful') AS successful_payments,
       coalesce(sum(amount) FILTER (pay.status = 'successful'), 0) AS paid_ngn,
       coalesce(sum(amount) FILTER (pay.status = 'refunded'), 0) AS refunded_ngn,
       paid_ngn - expected_ngn AS difference_ngn,
       ['underpaid', 'matched', 'overpaid'][2 + sign(difference_ngn)] AS verdict
FROM ({ORDER_FACT_SQL}) fact FULL JOIN shop_payments pay USING (order_id) GROUP BY 1, 2, 3"""
