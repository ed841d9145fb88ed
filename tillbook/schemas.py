"""Schemas and constraints for the shop's tables.

Readers, loads and validation checks are all derived from these definitions, so each constraint is declared once.
"""

from __future__ import annotations

from dataclasses import dataclass

# Sentinel for columns that default to the load timestamp.
LOAD_TIME = object()

RATE_PROVIDER = "rates.example"

# Accepted values for the status and method columns.
ORDER_STATUSES = ("pending", "paid", "shipped", "delivered", "cancelled")
PAYMENT_METHODS = ("card", "bank_transfer", "ussd", "cash_on_delivery")
PAYMENT_STATUSES = ("pending", "successful", "failed", "refunded")

# Order statuses for which payment should have been received.
SETTLED_ORDER_STATUSES = ("paid", "shipped", "delivered")


@dataclass(frozen=True)
class Field:
    """A column and its constraints. For a foreign key, ``references`` names the parent table."""

    name: str
    type: str
    required: bool = True
    max_length: int | None = None
    unique: bool = False
    accepted: tuple[str, ...] = ()
    minimum: int | None = None
    references: str | None = None
    default: object = None


@dataclass(frozen=True)
class Table:
    """A table definition: name, primary key and columns in storage order."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        """The primary key, followed by each column with a unique constraint."""
        return [self.key, *((field.name,) for field in self.fields if field.unique)]

    @property
    def references(self) -> list[Field]:
        """The foreign key columns."""
        return [field for field in self.fields if field.references]


CUSTOMERS = Table(
    "shop_customers",
    key=("customer_id",),
    fields=(
        Field("customer_id", "bigint"),
        Field("full_name", "string", max_length=120),
        Field("email", "string", required=False, max_length=150, unique=True),
        Field("city", "string", required=False, max_length=80),
        Field("state", "string", required=False, max_length=80),
        Field("signup_date", "date"),
    ),
)

PRODUCTS = Table(
    "shop_products",
    key=("product_id",),
    fields=(
        Field("product_id", "bigint"),
        Field("product_name", "string", max_length=150),
        Field("category", "string", max_length=80),
        Field("price", "decimal(10,2)", minimum=0),
        Field("stock_qty", "int", minimum=0, default=0),
    ),
)

ORDERS = Table(
    "shop_orders",
    key=("order_id",),
    fields=(
        Field("order_id", "bigint"),
        Field("customer_id", "bigint", references=CUSTOMERS.name),
        Field("order_date", "timestamp_ntz"),
        Field("status", "string", max_length=20, accepted=ORDER_STATUSES),
    ),
)

ORDER_ITEMS = Table(
    "shop_order_items",
    key=("order_item_id",),
    fields=(
        Field("order_item_id", "bigint"),
        Field("order_id", "bigint", references=ORDERS.name),
        Field("product_id", "bigint", references=PRODUCTS.name),
        Field("quantity", "int", minimum=1),
        Field("unit_price", "decimal(10,2)", minimum=0),
    ),
)

PAYMENTS = Table(
    "shop_payments",
    key=("payment_id",),
    fields=(
        Field("payment_id", "bigint"),
        Field("order_id", "bigint", references=ORDERS.name),
        Field("method", "string", max_length=30, accepted=PAYMENT_METHODS),
        Field("amount", "decimal(10,2)", minimum=0),
        Field("status", "string", max_length=20, accepted=PAYMENT_STATUSES),
        Field("paid_at", "timestamp_ntz", required=False),
    ),
)

MARKETING_SPEND = Table(
    "marketing_spend",
    key=("campaign_id", "spend_date"),
    fields=(
        Field("campaign_id", "string", max_length=20),
        Field("campaign_name", "string", max_length=150),
        Field("channel", "string", max_length=50),
        Field("spend_date", "date"),
        Field("amount_ngn", "decimal(12,2)"),
        Field("clicks", "int", required=False),
        Field("conversions", "int", required=False),
        Field("loaded_at", "timestamp", default=LOAD_TIME),
    ),
)

EXCHANGE_RATES = Table(
    "exchange_rates",
    key=("id",),
    fields=(
        Field("id", "bigint"),
        Field("base_currency", "string", max_length=3),
        Field("quote_currency", "string", max_length=3),
        Field("rate", "decimal(14,6)"),
        Field("fetched_at", "timestamp", default=LOAD_TIME),
        Field("source", "string", max_length=60, default=RATE_PROVIDER),
    ),
)

# One row per CSV record in a nightly export of the core tables. Record 1 of each file is its header.
EXPORT_RECORDS = Table(
    "export_records",
    key=("record_id",),
    fields=(
        Field("record_id", "bigint"),
        Field("load_date", "date"),
        Field("table_name", "string"),
        Field("file_name", "string"),
        Field("record_no", "int"),
        Field("csv_text", "string"),
    ),
)

# One row per fetch of a marketing spreadsheet. A response may be delivered more than once.
SHEET_RESPONSES = Table(
    "sheet_responses",
    key=("response_id",),
    fields=(
        Field("response_id", "bigint"),
        Field("sheet_name", "string"),
        Field("received_at", "timestamp"),
        Field("body", "string", required=False),
    ),
)

# One row per response from the exchange-rate provider. A response may be delivered more than once.
RATE_RESPONSES = Table(
    "rate_responses",
    key=("response_id",),
    fields=(
        Field("response_id", "bigint"),
        Field("base_currency", "string"),
        Field("received_at", "timestamp"),
        Field("body", "string", required=False),
    ),
)

# In dependency order: parent tables come before the tables that reference them.
CORE_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS)
RAW_TABLES = (*CORE_TABLES, MARKETING_SPEND, EXCHANGE_RATES)
LANDED_TABLES = (EXPORT_RECORDS, SHEET_RESPONSES, RATE_RESPONSES)


def table_named(name: str) -> Table:
    """Look up a raw or landed table definition by name."""
    tables = {table.name: table for table in (*RAW_TABLES, *LANDED_TABLES)}
    if name not in tables:
        raise ValueError(f"unknown table {name!r}; the tables are {', '.join(tables)}")
    return tables[name]
