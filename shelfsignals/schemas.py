"""Explicit schemas of the engine's tables.

Streaming sources need them, and batch reads use them so a file with an
extra or reordered column still reads as the declared table.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampType()
STR = T.StringType()
PRICE = T.DecimalType(10, 2)
BOOL = T.BooleanType()
DBL = T.DoubleType()
INT = T.IntegerType()
LONG = T.LongType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The observation history: one product seen in one store at one time.
HISTORY_KEY = ("observed_at", "platform_name", "store_id", "product_id")
HISTORY = _struct(
    ("observed_at", TS), ("effective_at", TS), ("platform_name", STR), ("store_id", STR),
    ("product_id", STR), ("product_name", STR), ("category", STR), ("brand_name", STR),
    ("listed_price", PRICE), ("discount_price", PRICE), ("stock_status", BOOL),
    ("parent_ticker", STR), ("timestamp", TS), ("price_index_value", T.DecimalType(10, 2)),
    ("daily_drift_velocity", T.DecimalType(10, 4)),
)
HISTORY_BASE_COLUMNS = [f.name for f in HISTORY.fields[:12]]
LATE_COLUMNS = ("timestamp", "price_index_value", "daily_drift_velocity")

# The 11 analysis columns of history.
ANALYSIS_COLUMNS = ["observed_at", "platform_name", "store_id", "product_id", "product_name",
                    "category", "brand_name", "listed_price", "discount_price",
                    "stock_status", "parent_ticker"]

# Hot and cold price tiers share one layout.
PRICES_KEY = ("timestamp", "platform_name", "store_id", "product_id")
PRICES = _struct(
    ("timestamp", TS), ("store_id", STR), ("parent_ticker", STR), ("platform_name", STR),
    ("product_id", STR), ("product_name", STR), ("listed_price", PRICE),
    ("discount_price", PRICE), ("category", STR), ("brand_name", STR), ("stock_status", BOOL),
)
PRICE_COLUMNS = [f.name for f in PRICES.fields]

# Product records extracted from landed storefront responses.
LANDED = _struct(
    ("run_ts", TS), ("platform_name", STR), ("zone", STR), ("payload_seq", INT),
    ("ordinal", INT), ("source_store_id", STR), ("product_id", STR), ("product_name", STR),
    ("brand_name", STR), ("category", STR), ("listed_price", DBL), ("discount_price", DBL),
    ("stock_status", BOOL),
)
FETCH_KEY = ("run_ts", "platform_name", "zone")

# Captured storefront responses.
PAYLOADS = _struct(
    ("run_ts", TS), ("platform_name", STR), ("zone", STR), ("payload_seq", INT),
    ("status", INT), ("content_type", STR), ("payload", STR),
)

TICKER_RULES = _struct(("tier", INT), ("priority", INT), ("pattern", STR), ("ticker", STR))
ZONES = _struct(("name", STR), ("latitude", DBL), ("longitude", DBL), ("city", STR), ("zone", STR))
HOTSPOTS = _struct(("city", STR), ("name", STR), ("lat", DBL), ("lng", DBL))
DENSITY = _struct(("cell_x", LONG), ("cell_y", LONG), ("density", DBL))
SCAN_POINTS = _struct(("point_id", LONG), ("source", STR), ("latitude", DBL), ("longitude", DBL),
                      ("lat", DBL), ("lng", DBL))

# Side outputs.
QUARANTINE = _struct(("rejected_at", TS), ("product_id", STR), ("product_name", STR),
                     ("reason", STR), ("batch_id", STR))
QUARANTINE_COLUMNS = ["rejected_at", "product_id", "product_name", "reason"]
ERRORS = _struct(("run_ts", TS), ("platform_name", STR), ("zone", STR), ("payload_seq", INT),
                 ("store_id", STR), ("status_code", STR), ("reason", STR))

TABLES = {
    "history": HISTORY,
    "prices": PRICES,
    "cold_prices": PRICES,
    "landed_products": LANDED,
    "payloads": PAYLOADS,
    "ticker_rules": TICKER_RULES,
    "zones": ZONES,
    "hotspots": HOTSPOTS,
    "density": DENSITY,
    "scan_points": SCAN_POINTS,
}
