"""Reference SQL (DuckDB dialect) for the ingestion steps, used by the tests to verify the Spark results."""

from tillbook.ingest.exports import CORE_COLUMN_TYPES
from tillbook.ingest.sheets import SHEET_COLUMNS
from tillbook.schemas import CORE_TABLES

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TYPE_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "decimal": "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": f"{_DATE_PATTERN} {_TIME_PATTERN}([.][0-9]{{1,6}})?",
}


def try_parse_sql(text_expr: str, data_type: str) -> str:
    """Build a SQL expression that parses ``text_expr`` as ``data_type``, returning null if it is unparseable."""
    if data_type == "string":
        return text_expr
    pattern = _TYPE_PATTERNS[data_type.partition("(")[0]]
    is_valid_format = f"regexp_full_match({text_expr}, ' *{pattern} *') AND trim({text_expr}) NOT LIKE '0000-%'"
    return f"if({is_valid_format}, try_cast(trim({text_expr}) AS {data_type.removesuffix('_ntz')}), NULL)"


_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",\\r\\n]*),'
_DECLARED_COLUMNS = ", ".join(
    f"('{table.name}', {table.columns})" for table in CORE_TABLES
)
_PARSE_VALUE_CASES = " ".join(
    f"WHEN '{name}' THEN {try_parse_sql('text', data_type)}::VARCHAR"
    for name, data_type in CORE_COLUMN_TYPES.items()
)

# CTEs: `records` has one row per data record; `fields` has one row per field of each well-formed record.
EXPORT_FIELDS_CTE = f"""
records AS (
    SELECT record_id, load_date, table_name, csv_text, names,
           regexp_extract_all(csv_text || ',', '{_CSV_FIELD_PATTERN}', 1) AS cells,
           regexp_full_match(csv_text || ',', '({_CSV_FIELD_PATTERN})+') AND len(cells) = len(names) AS well_formed
    FROM export_records JOIN (VALUES {_DECLARED_COLUMNS}) declared (table_name, names) USING (table_name)
    WHERE record_no > 1),
fields AS (
    SELECT record_id, load_date, table_name, column_name, column_name = names[1] AS is_id,
           nullif(if(cell ^@ '"', replace(cell[2:-2], '""', '"'), cell), '') AS text,
           CASE column_name {_PARSE_VALUE_CASES} END AS value
    FROM (SELECT *, unnest(names) AS column_name, unnest(cells) AS cell FROM records WHERE well_formed))"""

_TYPED_COLUMNS = ", ".join(
    f"(max(value) FILTER (column_name = '{name}'))::{data_type.removesuffix('_ntz')} AS {name}"
    for name, data_type in CORE_COLUMN_TYPES.items()
)

TYPED_RECORDS_SQL = f"""
WITH {EXPORT_FIELDS_CTE}
SELECT load_date, table_name, {_TYPED_COLUMNS} FROM fields
GROUP BY record_id, load_date, table_name HAVING count(text) = count(value)"""

_GRIDS_CTE = """
documents AS (
    SELECT DISTINCT response_id, sheet_name, received_at, if(json_valid(body), body, NULL) -> '$.values' AS grid_json
    FROM sheet_responses),
grids AS (
    SELECT * EXCLUDE (grid_json), if(
        json_array_length(grid_json) > 0 AND list_distinct(json_type(grid_json, '$[*]')) = ['ARRAY']
        AND list_has_all(['VARCHAR'], json_type(grid_json, '$[*][*]')), try_cast(grid_json AS VARCHAR[][]),
            NULL) AS grid
    FROM documents)"""

_NAMED_CELLS = ", ".join(
    f"[cell FOR cell, place IN cells IF header[place] = '{name}'][-1] AS {name}"
    for name in SHEET_COLUMNS
)

MAPPED_SHEET_ROWS_SQL = f"""
WITH {_GRIDS_CTE}
SELECT response_id, row_no::INT AS row_no, len(cells)::INT AS cell_count, {_NAMED_CELLS}
FROM (SELECT response_id, grid[1] AS header, unnest(grid[2:]) AS cells, unnest(range(1, len(grid))) AS row_no
    FROM grids)"""

GRID_METADATA_SQL = f"""
WITH {_GRIDS_CTE}
SELECT response_id, sheet_name, received_at, grid IS NOT NULL AS readable,
       (len(grid) - 1)::INT AS row_count, len(grid[1])::INT AS column_count,
       if(readable, array_to_string([name FOR name IN {SHEET_COLUMNS} IF name NOT IN grid[1]], ','),
       NULL) AS missing_columns,
       array_to_string([name FOR name, place IN grid[1]
                        IF name NOT IN {SHEET_COLUMNS} AND place = list_position(grid[1], name)],
                        ',') AS unknown_columns
FROM grids"""

VALIDATED_SHEET_ROWS_SQL = f"""
WITH typed AS (
    SELECT response_id, row_no, campaign_id, campaign_name, channel, {try_parse_sql("spend_date", "date")} AS day,
           {try_parse_sql("amount_ngn", "decimal(12,2)")} AS amount, {try_parse_sql("clicks", "int")} AS click_count,
           {try_parse_sql("conversions", "int")} AS conversion_count,
           coalesce(length(campaign_id) <= 20 AND length(campaign_name) <= 150 AND length(channel) <= 50
                    AND day IS NOT NULL AND amount IS NOT NULL
                        AND (click_count IS NOT NULL OR coalesce(clicks, '') = '')
                    AND (conversion_count IS NOT NULL OR coalesce(conversions, '') = ''), false) AS accepted
    FROM ({MAPPED_SHEET_ROWS_SQL}))
SELECT * RENAME (day AS spend_date, amount AS amount_ngn, click_count AS clicks, conversion_count AS conversions)
FROM typed WHERE accepted
UNION ALL BY NAME SELECT response_id, row_no, accepted FROM typed WHERE NOT accepted"""

SHEET_LOAD_REPORT_SQL = f"""
WITH {_GRIDS_CTE}, judged AS (
    SELECT *, row_number() OVER (PARTITION BY response_id, campaign_id, spend_date) AS nth
    FROM ({VALIDATED_SHEET_ROWS_SQL}))
SELECT response_id, sheet_name, received_at, grid IS NOT NULL AS readable, count(row_no) AS rows_found,
       count(*) FILTER (accepted) AS rows_loaded, count(*) FILTER (NOT accepted) AS rows_skipped,
       count(*) FILTER (accepted AND nth = 2) AS repeated_keys
FROM grids LEFT JOIN judged USING (response_id) GROUP BY ALL"""

LATEST_SHEET_ROWS_SQL = f"""
SELECT * EXCLUDE (accepted)
FROM ({VALIDATED_SHEET_ROWS_SQL}) JOIN (SELECT DISTINCT response_id, received_at AS loaded_at FROM sheet_responses)
    USING (response_id)
WHERE accepted
QUALIFY row_number() OVER (PARTITION BY campaign_id, spend_date
    ORDER BY loaded_at DESC, response_id DESC, row_no DESC) = 1"""

SPEND_CHANGES_SQL = f"""
SELECT campaign_id, spend_date, if(old.loaded_at IS NULL, 'insert', 'update') AS change_type, response_id, row_no,
       old.amount_ngn AS old_amount_ngn, new.amount_ngn AS new_amount_ngn,
       new.amount_ngn - coalesce(old.amount_ngn, 0) AS amount_change_ngn
FROM ({LATEST_SHEET_ROWS_SQL}) new LEFT JOIN marketing_spend old USING (campaign_id, spend_date)
WHERE {" OR ".join(f"old.{name} IS DISTINCT FROM new.{name}" for name in SHEET_COLUMNS)}"""

_PAYLOADS_SQL = """
SELECT DISTINCT response_id, base_currency, received_at, if(json_valid(body), body, NULL) AS document,
       document ->> '$.result' AS result, document ->> '$.time_last_update_utc' AS time_last_update_utc,
       if(json_type(document, '$.rates') = 'OBJECT', document -> '$.rates', NULL) AS rates
FROM rate_responses"""

ALL_RATES_SQL = f"""
SELECT response_id, base_currency, result, time_last_update_utc, quote_currency,
       {try_parse_sql("quote", "decimal(14,6)")} AS rate
FROM (SELECT *, unnest(json_keys(rates)) AS quote_currency, unnest(rates ->> '$.*') AS quote,
             generate_subscripts(json_keys(rates), 1) AS place FROM ({_PAYLOADS_SQL}))
QUALIFY place = max(place) OVER (PARTITION BY response_id, quote_currency)"""

VALIDATED_RESPONSES_SQL = f"""
WITH judged AS (
    SELECT response_id, payload.base_currency, rate, trim(payload.time_last_update_utc, ' ') AS stated,
           coalesce(payload.time_last_update_utc, '') = '' AS used_fallback,
           CASE WHEN used_fallback THEN received_at
                WHEN regexp_full_match(stated,
                    '[A-Za-z]{{3}}, [0-9]{{2}} [A-Z][a-z]{{2}} [0-9]{{4}} {_TIME_PATTERN} [+-][0-9]{{4}}')
                THEN try_strptime(stated[6:], '%d %b %Y %H:%M:%S %z')
                WHEN regexp_full_match(stated, '{_DATE_PATTERN}T{_TIME_PATTERN}([.][0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
                THEN try_cast(stated AS TIMESTAMPTZ) END AS fetched_at,
           coalesce(payload.result = 'success', false) AND rate IS NOT NULL AND fetched_at IS NOT NULL
           AND length(payload.base_currency) <= 3 AS accepted
    FROM ({_PAYLOADS_SQL}) payload LEFT JOIN (FROM ({ALL_RATES_SQL}) WHERE quote_currency = 'NGN') USING (response_id))
SELECT * EXCLUDE (stated) FROM judged WHERE accepted
UNION ALL BY NAME SELECT response_id, base_currency, accepted FROM judged WHERE NOT accepted"""

PLACEHOLDER_EMAILS_SQL = """
SELECT customer_id, full_name, format('{}{}@example.com', translate(lower(full_name), ' ', '.'),
       customer_id) AS derived_email
FROM shop_customers"""

PRICED_LINES_SQL = """
SELECT order_item_id, order_id, product_id, quantity, price AS unit_price FROM shop_order_items JOIN shop_products
       USING (product_id)"""
