"""Landed product records: stamping, de-duplication, ticker resolution and validation.

A landed record is one product extracted from one captured response of a
fetch (run_ts, platform_name, zone). Before it may enter history it is
stamped with the canonical store id, resolved to a parent ticker, and
checked in a fixed order: required fields, price bounds, then a robust
z-score against the product's stored prices. The first failing check is the
row's quarantine reason.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsignals import schemas
from shelfsignals.operators.history import CURRENT_HISTORY_CTE
from shelfsignals.operators.rule_index import first_matches
from shelfsignals.session import reliable_checkpoint

FETCH = list(schemas.FETCH_KEY)
LANDED_ID = ["run_ts", "platform_name", "zone", "payload_seq", "ordinal"]

# Price bounds of the selling price, in rupees: floor is exclusive of 0, ceiling inclusive.
PRICE_FLOOR = 0.0
PRICE_CEILING = 5000.0
# Robust z-score test: minimum stored prices, minimum spread and the z limit.
OUTLIER_MIN_ROWS = 3
OUTLIER_MIN_STD = 0.05
OUTLIER_Z = 3.0

# White space as Python's str.strip() sees it: Unicode white space plus the
# four ASCII separator controls.
_WS = r"[\s\x{1C}-\x{1F}]"


def unicode_strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, rf"(?U)^{_WS}+|{_WS}+$", "")


def stamp_observations(landed: DataFrame) -> DataFrame:
    """Canonical store id ``<platform slug>_<zone>``; observed and effective time = run start."""
    slug = F.replace(F.lower(F.col("platform_name")), F.lit(" "), F.lit("_"))
    return (landed
            .withColumn("store_id", F.concat(slug, F.lit("_"), F.col("zone")))
            .withColumn("observed_at", F.col("run_ts"))
            .withColumn("effective_at", F.col("run_ts")))


def dedupe_products(landed: DataFrame) -> DataFrame:
    """First occurrence of each product id within a fetch; null ids all kept.

    First means the lowest (payload_seq, ordinal), then product_name,
    listed_price and discount_price, nulls first; the remaining columns
    settle rows tied on all of those, so the pick is deterministic.
    """
    order = [F.col(c).asc_nulls_first() for c in
             ("payload_seq", "ordinal", "product_name", "listed_price", "discount_price",
              "brand_name", "category", "stock_status", "source_store_id")]
    w = Window.partitionBy(*FETCH, "product_id").orderBy(*order)
    named = landed.where(F.col("product_id").isNotNull()).withColumn("_rank", F.row_number().over(w))
    # Rows without an id are all kept, so they need no ranking in one common group.
    return named.where(F.col("_rank") == 1).drop("_rank").unionByName(
        landed.where(F.col("product_id").isNull()))


def default_labels(df: DataFrame) -> DataFrame:
    """A null or empty brand becomes 'Unknown', a null or empty category 'General'."""
    def fill(c, default):
        return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(default)).otherwise(F.col(c))
    return (df.withColumn("brand_name", fill("brand_name", "Unknown"))
            .withColumn("category", fill("category", "General")))


#: A rule table of up to so many rules becomes one expression; a longer one is searched through an index.
MAX_COMPILED_RULES = 10_000


def compile_ticker_rules(rules: DataFrame, limit: int = MAX_COMPILED_RULES):
    """The rule table as ordered ``(tier, priority, pattern, ticker)`` tuples, if it has at most ``limit`` rules.

    Neighbouring rules of one tier and ticker become one alternation, which keeps their order and
    keeps the expression short. A longer table is returned as it is.
    """
    rules = rules.select("tier", "priority", "pattern", "ticker").distinct()
    rows = rules.limit(limit + 1).collect()
    if len(rows) > limit:
        return rules
    rows.sort(key=lambda r: (r.tier, r.priority))
    compiled = []
    for (tier, ticker), same in groupby(rows, key=lambda r: (r.tier, r.ticker)):
        same = list(same)
        compiled.append((tier, same[0].priority, "|".join(f"(?:{r.pattern})" for r in same), ticker))
    return compiled


def rule_ticker(rules, brand: Column, name: Column) -> Column:
    """``struct<ticker>`` of the first rule hit, or null: brand prefix rules, then product-name rules.

    A null or empty brand counts as 'Unknown'. Brand and name are trimmed
    of Unicode white space; matching ignores case and treats word
    boundaries and spaces as Unicode.
    """
    brand_clean, name_clean = searched_brand(brand), unicode_strip(name)
    expr = None
    for tier, _priority, pattern, ticker in rules:
        if tier == 1:
            cond = (brand_clean != "") & brand_clean.rlike(f"(?iU)^(?:{pattern})")
        elif tier == 2:
            cond = (name_clean.isNotNull() & (name_clean != "")
                    & name_clean.rlike(f"(?iU)(?:{pattern})"))
        else:
            continue
        cond = F.coalesce(cond, F.lit(False))
        hit = F.struct(F.lit(ticker).cast("string").alias("ticker"))
        expr = F.when(cond, hit) if expr is None else expr.when(cond, hit)
    return F.lit(None).cast("struct<ticker:string>") if expr is None else expr


def ticker_expression(rules, brand: Column, name: Column, platform: Column,
                      store: Column) -> Column:
    """The ticker of the first rule hit, else that of the platform."""
    return _or_platform(rule_ticker(rules, brand, name), platform, store)


def _or_platform(hit: Column, platform: Column, store: Column) -> Column:
    return F.coalesce(hit, F.struct(platform_ticker(platform, store).alias("ticker")))["ticker"]


def searched_brand(brand: Column) -> Column:
    """The brand as the rules see it: trimmed, and 'Unknown' if null or empty."""
    return unicode_strip(F.when(brand.isNull() | (brand == ""), F.lit("Unknown")).otherwise(brand))


def platform_ticker(platform: Column, store: Column) -> Column:
    """The ticker of the storefront's own company, for products that no rule names."""
    plat = F.lower(F.coalesce(platform, F.lit("")))
    st = F.lower(F.coalesce(store, F.lit("")))
    return (F.when(plat.contains("blinkit") | st.contains("blinkit") | st.contains("grofers"), F.lit("ZOMATO"))
            .when(plat.contains("swiggy") | st.contains("swiggy"), F.lit("SWIGGY"))
            .otherwise(F.lit("UNLISTED")))


def look_up_tickers(stamped: DataFrame, rules: DataFrame) -> DataFrame:
    """:func:`resolve_ticker` for rule tables of any length.

    Each distinct brand and product name is searched once, and the rows are joined with the results.
    """
    rows = stamped.withColumns({"_brand": searched_brand(F.col("brand_name")), "_name": unicode_strip(F.col("product_name"))})
    found = []
    for tier, column in ((1, "_brand"), (2, "_name")):
        texts = rows.where(F.col(column) != "").select(F.col(column).alias("text"))
        hits = first_matches(texts, rules.where(F.col("tier") == tier), at_start=tier == 1)
        rows = rows.join(hits.select(F.col("text").alias(column), F.col("ticker").alias(f"_ticker{tier}")), column, "left")
        found.append(F.col(f"_ticker{tier}"))
    own = platform_ticker(F.col("platform_name"), F.col("store_id"))
    resolved = rows.withColumn("parent_ticker", F.coalesce(*found, own))
    return resolved.select(*stamped.drop("parent_ticker").columns, "parent_ticker")


def resolve_ticker(stamped: DataFrame, rules) -> DataFrame:
    """Add ``parent_ticker`` to stamped landed rows using ``rules`` from :func:`compile_ticker_rules`."""
    if isinstance(rules, DataFrame):
        return look_up_tickers(stamped, rules)
    return stamped.withColumn("parent_ticker", ticker_expression(
        rules, F.col("brand_name"), F.col("product_name"), F.col("platform_name"),
        F.col("store_id")))


def resolve_stored_tickers(stored: DataFrame, rules) -> DataFrame:
    """:func:`resolve_ticker` for stored rows, in which the same products recur day after day.

    Each distinct pair of brand and product name is searched once, and the rows are joined with the results.
    """
    if isinstance(rules, DataFrame):
        return look_up_tickers(stored, rules)
    names = stored.select(F.col("brand_name").alias("_brand"), F.col("product_name").alias("_name")).distinct()
    hits = reliable_checkpoint(names.withColumn("_hit", rule_ticker(rules, F.col("_brand"), F.col("_name"))))
    same = F.col("brand_name").eqNullSafe(F.col("_brand")) & F.col("product_name").eqNullSafe(F.col("_name"))
    ticker = _or_platform(F.col("_hit"), F.col("platform_name"), F.col("store_id"))
    return stored.join(hits, same, "left").withColumn("parent_ticker", ticker).drop("_brand", "_name", "_hit")


def required_reason(df: DataFrame) -> Column:
    """The first failing required-field check, or null."""
    def missing(c):
        return F.col(c).isNull(), F.lit(f"Null or missing mandatory field: {c}")
    checks = [missing("product_name"), missing("store_id"), missing("discount_price"),
              missing("parent_ticker"),
              (unicode_strip(F.col("product_name")) == "", F.lit("Empty product_name")),
              (unicode_strip(F.col("store_id")) == "", F.lit("Empty store_id")),
              (unicode_strip(F.col("parent_ticker")) == "", F.lit("Empty parent_ticker")),
              (F.col("product_id").isNull() | (F.col("product_id") == ""),
               F.lit("Empty product_id")),
              (F.isnan(F.col("discount_price")), F.lit("Price must be a valid float"))]
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr


def bounds_reason(price: Column) -> Column:
    """'Price floor violation' at or below 0, 'Price ceiling violation' above 5000, else null."""
    return (F.when(price <= PRICE_FLOOR, F.lit("Price floor violation"))
            .when(price > PRICE_CEILING, F.lit("Price ceiling violation")))


def valid_price(price: Column) -> Column:
    return price.isNotNull() & ~F.isnan(price)


# Half-width of the quantile pair whose mean is the sketch median: below 1 / (2 n) for every
# group the sketch still holds exactly, so small groups get the exact median.
SKETCH_MEDIAN_HALF_WIDTH = 1e-6


def outlier_baseline(history: DataFrame, approximate: bool = False,
                     accuracy: int = 10000) -> DataFrame:
    """Per product: stored price count, median and population standard deviation.

    The exact median aggregates a value-to-count map per product, merged
    across map tasks, so a product polled all day costs memory in its
    distinct prices, not its rows. ``approximate`` uses a quantile sketch
    instead (rank error ``1 / accuracy``) and takes the mean of the sketch
    quantiles just below and just above one half, which is the exact
    median (mean of the two middle values) while the sketch still holds
    every value, and a stored-price estimate beyond that.
    """
    price = F.col("discount_price").cast("double")
    if approximate:
        h = SKETCH_MEDIAN_HALF_WIDTH
        pair = F.percentile_approx(price, [0.5 - h, 0.5 + h], accuracy)
        median = (F.element_at(pair, 1) + F.element_at(pair, 2)) / 2.0
    else:
        median = F.median(price)
    return (history.where(F.col("discount_price").isNotNull())
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("hist_rows"),
                 median.cast("double").alias("hist_median"),
                 F.stddev_pop(price).alias("hist_std")))


def of_products(history: DataFrame, landed: DataFrame) -> DataFrame:
    """The rows of ``history`` whose product occurs in ``landed``.

    Product id is part of the history key, so the test moves below the choice of current versions.
    """
    return history.join(landed.select("product_id").distinct(), "product_id", "left_semi")


def price_outliers(landed: DataFrame, baseline: DataFrame) -> DataFrame:
    """z-score of each landed price against its product's stored prices.

    The test applies with at least 3 stored prices and a spread above 0.05;
    ``is_outlier`` when ``z > 3``. The baseline side has one row per product,
    so a hot product only skews the landed side, which adaptive execution
    splits.
    """
    price = F.col("discount_price")
    rows = landed.where(F.col("product_id").isNotNull() & valid_price(price))
    joined = rows.join(baseline, "product_id", "left")
    applies = ((F.col("hist_rows") >= OUTLIER_MIN_ROWS) & (F.col("hist_std") > OUTLIER_MIN_STD))
    z = F.when(applies, F.abs(price - F.col("hist_median")) / F.col("hist_std"))
    return (joined.withColumn("z", z)
            .withColumn("is_outlier", F.coalesce(F.col("z") > OUTLIER_Z, F.lit(False)))
            .withColumn("hist_rows", F.coalesce(F.col("hist_rows"), F.lit(0)).cast("bigint")))


def split_quarantine(checked: DataFrame, baseline: DataFrame) -> DataFrame:
    """Route each stamped, resolved row: ``reason`` is the first failing check.

    Order: required fields, price bounds, then the z-score outlier test.
    """
    price = F.col("discount_price")
    tagged = checked.withColumn("_required", required_reason(checked))
    tagged = tagged.withColumn(
        "_bounds", F.when(valid_price(price), bounds_reason(price)))
    applies = ((F.col("hist_rows") >= OUTLIER_MIN_ROWS) & (F.col("hist_std") > OUTLIER_MIN_STD))
    z = F.abs(price - F.col("hist_median")) / F.col("hist_std")
    outlier = (F.col("product_id").isNotNull() & valid_price(price) & applies & (z > OUTLIER_Z))
    joined = tagged.join(baseline, "product_id", "left")
    reason = F.coalesce(F.col("_required"), F.col("_bounds"),
                        F.when(outlier, F.lit("Z-Score outlier violation")))
    return (joined.withColumn("reason", reason)
            .withColumn("route", F.when(F.col("reason").isNull(), F.lit("valid"))
                        .otherwise(F.lit("quarantine")))
            .drop("_required", "_bounds", "hist_rows", "hist_median", "hist_std"))


def require_valid_rows(routed: DataFrame) -> DataFrame:
    """Fail the query when no row is routed as valid."""
    any_valid = routed.where(F.col("route") == "valid").exists()
    return routed.where(F.coalesce(
        F.assert_true(any_valid, F.lit("no landed row passed validation")).isNull(),
        F.lit(True)))


# Reference queries (DuckDB dialect).
STAMP_OBSERVATIONS_SQL = """SELECT run_ts, platform_name, zone, payload_seq, ordinal, product_id, source_store_id,
       replace(lower(platform_name), ' ', '_') || '_' || zone AS store_id,
       run_ts AS observed_at, run_ts AS effective_at
FROM landed_products"""

DEDUPE_PRODUCTS_SQL = """SELECT * EXCLUDE (_rank) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY run_ts, platform_name, zone, product_id
    ORDER BY payload_seq NULLS FIRST, ordinal NULLS FIRST, product_name NULLS FIRST,
             listed_price NULLS FIRST, discount_price NULLS FIRST, brand_name NULLS FIRST,
             category NULLS FIRST, stock_status NULLS FIRST,
             source_store_id NULLS FIRST) AS _rank
  FROM landed_products)
WHERE product_id IS NULL OR _rank = 1"""

CHECK_PRICE_BOUNDS_SQL = """SELECT run_ts, platform_name, zone, payload_seq, ordinal, product_id, discount_price,
       CASE WHEN discount_price <= 0 THEN 'Price floor violation'
            WHEN discount_price > 5000 THEN 'Price ceiling violation' END AS reason
FROM landed_products WHERE discount_price IS NOT NULL AND NOT isnan(discount_price)"""

OUTLIER_BASELINE_CTE = f"""{CURRENT_HISTORY_CTE},
outlier_baseline AS (
  SELECT product_id, count(*) AS hist_rows,
         quantile_cont(CAST(discount_price AS DOUBLE), 0.5) AS hist_median,
         stddev_pop(CAST(discount_price AS DOUBLE)) AS hist_std
  FROM current_history WHERE discount_price IS NOT NULL GROUP BY product_id)"""

OUTLIER_BASELINE_SQL = f"""WITH {OUTLIER_BASELINE_CTE}
SELECT * FROM outlier_baseline"""

PRICE_OUTLIERS_SQL = f"""WITH {OUTLIER_BASELINE_CTE},
scored AS (
  SELECT l.run_ts, l.platform_name, l.zone, l.payload_seq, l.ordinal, l.product_id, l.discount_price,
         coalesce(b.hist_rows, 0) AS hist_rows,
         CASE WHEN b.hist_rows >= 3 AND b.hist_std > 0.05
              THEN abs(l.discount_price - b.hist_median) / b.hist_std END AS z
  FROM landed_products l LEFT JOIN outlier_baseline b USING (product_id)
  WHERE l.product_id IS NOT NULL AND l.discount_price IS NOT NULL AND NOT isnan(l.discount_price))
SELECT *, coalesce(z > 3, false) AS is_outlier FROM scored"""
