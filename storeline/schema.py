"""The store's declared schema and rules.

Six entity tables, the stock alert log and six request feeds. Ids are 64-bit,
money is decimal(10,2), percentages decimal(5,2) on a 0-100 scale, times are
timestamps without zone. The rule lists below are what the integrity checks
enforce; the raw feeds are allowed to break them.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
PERCENT = T.DecimalType(5, 2)
WIDE_MONEY = T.DecimalType(38, 2)
EXACT_AMOUNT = T.DecimalType(38, 6)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


L, S, I, B = T.LongType(), T.StringType(), T.IntegerType(), T.BooleanType()

ENTITY_SCHEMAS: dict[str, T.StructType] = {
    "categories": _struct(("category_id", L), ("category_name", S), ("description", S),
                          ("parent_category_id", L)),
    "customers": _struct(("customer_id", L), ("first_name", S), ("last_name", S), ("email", S),
                         ("phone", S), ("address", S), ("city", S), ("state", S),
                         ("zip_code", S), ("created_at", TS), ("is_active", B)),
    "products": _struct(("product_id", L), ("product_name", S), ("category_id", L),
                        ("price", MONEY), ("stock_qty", I), ("sku", S), ("description", S),
                        ("is_active", B), ("created_at", TS)),
    "shop_orders": _struct(("order_id", L), ("customer_id", L), ("order_date", TS),
                           ("status", S), ("total_amount", MONEY), ("ship_address", S),
                           ("ship_city", S), ("ship_state", S), ("ship_zip", S), ("notes", S)),
    "order_items": _struct(("order_item_id", L), ("order_id", L), ("product_id", L),
                           ("quantity", I), ("unit_price", MONEY), ("discount", PERCENT)),
    "reviews": _struct(("review_id", L), ("product_id", L), ("customer_id", L), ("rating", I),
                       ("review_text", S), ("review_date", TS)),
}

STOCK_ALERTS_SCHEMA = _struct(("alert_id", L), ("product_id", L), ("product_name", S),
                              ("stock_qty", I), ("alert_time", TS))

FEED_SCHEMAS: dict[str, T.StructType] = {
    "order_requests": _struct(("request_id", L), ("request_ts", TS), ("customer_id", L),
                              ("product_id", L), ("quantity", I)),
    "status_updates": _struct(("request_id", L), ("request_ts", TS), ("order_id", L),
                              ("new_status", S)),
    "stock_changes": _struct(("request_id", L), ("request_ts", TS), ("product_id", L),
                             ("value", I)),
    "incoming_items": _struct(("request_id", L), ("request_ts", TS), ("order_id", L),
                              ("product_id", L), ("quantity", I), ("unit_price", MONEY),
                              ("discount", PERCENT)),
    "removal_requests": _struct(("request_id", L), ("request_ts", TS), ("action", S),
                                ("customer_id", L), ("product_id", L)),
    "price_quotes": _struct(("quote_id", L), ("product_id", L), ("discount_pct", PERCENT)),
}

ALL_SCHEMAS = {**ENTITY_SCHEMAS, "stock_alerts": STOCK_ALERTS_SCHEMA, **FEED_SCHEMAS}

ENTITY_TABLES = list(ENTITY_SCHEMAS)

# First column of each entity table: its primary key and the row id in violation lists.
PRIMARY_KEYS = {name: schema.fields[0].name for name, schema in ENTITY_SCHEMAS.items()}

# Columns declared NOT NULL, besides the primary keys.
REQUIRED_COLUMNS = {
    "customers": ["first_name", "last_name", "email"],
    "categories": ["category_name"],
    "products": ["product_name", "category_id", "price", "stock_qty", "sku"],
    "shop_orders": ["customer_id", "status", "total_amount"],
    "order_items": ["order_id", "product_id", "quantity", "unit_price"],
    "reviews": ["product_id", "customer_id", "rating"],
}

# Declared maximum text lengths, in UTF-16 code units.
MAX_LENGTHS = {
    "customers": {"first_name": 50, "last_name": 50, "email": 100, "phone": 20,
                  "address": 200, "city": 50, "state": 50, "zip_code": 10},
    "categories": {"category_name": 100, "description": 500},
    "products": {"product_name": 200, "sku": 50, "description": 1000},
    "shop_orders": {"status": 20, "ship_address": 200, "ship_city": 50, "ship_state": 50,
                    "ship_zip": 10, "notes": 500},
    "reviews": {"review_text": 1000},
}

# Unique keys besides the primary keys; text keys compare ignoring case and trailing spaces.
UNIQUE_TEXT_KEYS = {"customers": ["email"], "categories": ["category_name"], "products": ["sku"]}

# Parent links: (child table, child column, parent table).
FOREIGN_KEYS = [
    ("categories", "parent_category_id", "categories"),
    ("products", "category_id", "categories"),
    ("shop_orders", "customer_id", "customers"),
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
    ("reviews", "product_id", "products"),
    ("reviews", "customer_id", "customers"),
]

# The order statuses the store accepts, compared in lower case without trailing spaces.
ORDER_STATUSES = ["pending", "processing", "shipped", "delivered", "cancelled"]

# Loyalty tier thresholds on spend: Silver, Gold, Platinum.
TIER_THRESHOLDS = (500, 1000, 2000)
TIERS = ["Bronze", "Silver", "Gold", "Platinum"]

LOW_STOCK_THRESHOLD = 5

VIOLATION_SCHEMA = _struct(("table_name", S), ("row_id", L), ("rule", S))
