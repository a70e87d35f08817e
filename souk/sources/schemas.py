"""Declared schemas and integrity rules of the nine store tables.

Every rule the store enforces is kept here as data, so the loaders, the
quality checks and the CSV readers all work from one definition.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LONG = T.LongType()
_INT = T.IntegerType()
_STR = T.StringType()
_DATE = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "categories": _struct(("category_id", _LONG), ("category_name", _STR)),
    "customers": _struct(
        ("customer_id", _LONG),
        ("full_name", _STR),
        ("email", _STR),
        ("city", _STR),
        ("country", _STR),
        ("signup_date", _DATE),
    ),
    "sellers": _struct(
        ("seller_id", _LONG),
        ("business_name", _STR),
        ("email", _STR),
        ("city", _STR),
        ("country", _STR),
        ("joined_date", _DATE),
        ("rating", T.DecimalType(3, 2)),
    ),
    "products": _struct(
        ("product_id", _LONG),
        ("seller_id", _LONG),
        ("category_id", _LONG),
        ("product_name", _STR),
        ("price", T.DecimalType(10, 2)),
        ("stock_quantity", _INT),
        ("created_at", _DATE),
    ),
    "shop_orders": _struct(
        ("order_id", _LONG),
        ("customer_id", _LONG),
        ("order_date", T.TimestampNTZType()),
        ("order_status", _STR),
        ("payment_method", _STR),
        ("total_amount", T.DecimalType(12, 2)),
    ),
    "order_items": _struct(
        ("order_item_id", _LONG),
        ("order_id", _LONG),
        ("product_id", _LONG),
        ("seller_id", _LONG),
        ("quantity", _INT),
        ("unit_price", T.DecimalType(10, 2)),
        ("line_total", T.DecimalType(12, 2)),
    ),
    "commissions": _struct(
        ("commission_id", _LONG),
        ("order_item_id", _LONG),
        ("seller_id", _LONG),
        ("commission_rate", T.DecimalType(5, 2)),
        ("commission_amount", T.DecimalType(10, 2)),
    ),
    "reviews": _struct(
        ("review_id", _LONG),
        ("product_id", _LONG),
        ("customer_id", _LONG),
        ("rating", T.ByteType()),
        ("review_text", _STR),
        ("review_date", _DATE),
    ),
    "item_returns": _struct(
        ("return_id", _LONG),
        ("order_item_id", _LONG),
        ("return_reason", _STR),
        ("return_date", _DATE),
        ("refund_amount", T.DecimalType(10, 2)),
    ),
}

# Parents before children: the order in which tables load and validate.
LOAD_ORDER: tuple[str, ...] = (
    "categories",
    "customers",
    "sellers",
    "products",
    "shop_orders",
    "order_items",
    "commissions",
    "reviews",
    "item_returns",
)

# The primary key of every table is its first column.
PRIMARY_KEYS: dict[str, str] = {name: SCHEMAS[name].fieldNames()[0] for name in LOAD_ORDER}

# Tables whose stored rows are copies of each other whenever they share a
# primary key. For these, keeping one row per key is the same as keeping the
# distinct rows, and it lets later joins on the key reuse the partitioning.
KEY_IDENTIFIES_ROW: frozenset[str] = frozenset(
    {"categories", "sellers", "products", "order_items", "commissions", "item_returns"}
)

# Columns that may hold NULL; every other column is required.
NULLABLE: dict[str, frozenset[str]] = {
    "customers": frozenset({"city", "country"}),
    "sellers": frozenset({"city", "country", "rating"}),
    "reviews": frozenset({"review_text"}),
    "item_returns": frozenset({"return_reason"}),
}


def required_columns(table: str) -> list[str]:
    allowed = NULLABLE.get(table, frozenset())
    return [c for c in SCHEMAS[table].fieldNames() if c not in allowed]


# Declared maximum lengths of text columns, in characters.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "categories": {"category_name": 80},
    "customers": {"full_name": 100, "email": 150, "city": 80, "country": 80},
    "sellers": {"business_name": 120, "email": 150, "city": 80, "country": 80},
    "products": {"product_name": 150},
    "reviews": {"review_text": 500},
    "item_returns": {"return_reason": 200},
}

# Values that must be unique regardless of letter case.
UNIQUE_IGNORING_CASE: tuple[tuple[str, str], ...] = (
    ("customers", "email"),
    ("sellers", "email"),
    ("categories", "category_name"),
)

# (child table, column, parent table); the parent key is the parent's first column.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("products", "seller_id", "sellers"),
    ("products", "category_id", "categories"),
    ("shop_orders", "customer_id", "customers"),
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "sellers"),
    ("commissions", "order_item_id", "order_items"),
    ("commissions", "seller_id", "sellers"),
    ("reviews", "product_id", "products"),
    ("reviews", "customer_id", "customers"),
    ("item_returns", "order_item_id", "order_items"),
)

# Allowed order statuses and payment methods, compared trimmed and lower-cased.
ORDER_STATUSES: tuple[str, ...] = ("placed", "shipped", "delivered", "cancelled", "returned")
PAYMENT_METHODS: tuple[str, ...] = ("card", "upi", "netbanking", "cod", "wallet")
ENUMS: dict[tuple[str, str], tuple[str, ...]] = {
    ("shop_orders", "order_status"): ORDER_STATUSES,
    ("shop_orders", "payment_method"): PAYMENT_METHODS,
}

# Review ratings must lie in this inclusive range.
RATING_RANGE: tuple[int, int] = (1, 5)

# Declared column defaults, filled where a value is missing.
DEFAULTS: dict[tuple[str, str], object] = {
    ("products", "stock_quantity"): 0,
    ("shop_orders", "order_status"): "placed",
}

# The platform's commission rate, a fraction of the line total.
COMMISSION_RATE = "0.12"
