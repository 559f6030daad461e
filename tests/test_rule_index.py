"""Rule tables of any length resolve tickers as the compiled expression does."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfsignals.operators import quality, rule_index
from shelfsignals.sources.tables import read_table

from .conftest import data_root

PATTERNS = ["amul", "a+mul", "go?ld", r"lotus\s+valley", "vanya|vellum", r"\bghee\b", "(red|blue) tea", "(?:x(?:y|z)){2}",
            "[kt]ea", "caf[eé]s?", r"7\.5", r"\d+ ?kg", "ab{0,2}c", "x|", "istanbul", "straße", "οδός", "मधुर", "ok.?a",
            r"\p{L}{9}", "(?x) a b ", r"\x41B", "a{2}", "q", "(un)?known", r"tea\+"]
TEXTS = ["AMUL gold", "aaamul", "Lotus \u2003 Valley", "vellum", "ghee", "gheeta", "Red tea", "xyxz", "kea", "CAFÉ", "7.5", "7x5",
         "12KG", "ac", "abbc", "abbbc", "İstanbul", "STRASSE", "STRAßE", "ΟΔΌΣ", "मधुर चीनी", "OKA", "ok-a", "abcdefghi", "ab", "aa",
         "Q", "known", "tea+", "tea", "  ", "zzz", "\u212aea", "gld", "x", "line\nbreak amul"]


@pytest.mark.parametrize("at_start", [True, False])
def test_index_misses_no_match(spark, at_start):
    texts = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    rules = spark.createDataFrame([(i, p, p) for i, p in enumerate(PATTERNS)], "priority int, pattern string, ticker string")
    every_pair = texts.join(F.broadcast(rules)).where(
        F.rlike("text", F.concat(F.lit("(?iU)" + "^" * at_start + "(?:"), "pattern", F.lit(")")))).collect()
    # Each rule in turn comes first, so that no other hides what it finds.
    for first in range(0, len(PATTERNS), 6):
        turned = rules.withColumn("priority", F.pmod(F.col("priority") - first, F.lit(len(PATTERNS))))
        want = {}
        for r in sorted(every_pair, key=lambda r: -((r.priority - first) % len(PATTERNS))):
            want[r.text] = r.ticker
        assert {r.text: r.ticker for r in rule_index.first_matches(texts, turned, at_start).collect()} == want


def test_required_letters_of_patterns(spark):
    rows = spark.createDataFrame([(p,) for p in PATTERNS], "pattern string").select(
        "pattern", rule_index.required_grams(F.col("pattern")).alias("grams")).collect()
    grams = {r.pattern: r.grams for r in rows}
    assert grams["vanya|vellum"] == [["VAN", "ANY", "NYA"], ["VEL", "ELL", "LLU", "LUM"]]
    assert grams["go?ld"] == [["LD"]]
    assert grams["(red|blue) tea"] == [[" TE", "TEA"]]
    assert grams["(?x) a b "] == grams[r"\x41B"] == grams[r"\p{L}{9}"] == [[""]]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_the_compiled_rules(spark, scale):
    root = data_root(scale)
    rules = read_table(spark, root, "ticker_rules")
    rows = quality.stamp_observations(read_table(spark, root, "landed_products"))
    compiled = quality.resolve_ticker(rows, quality.compile_ticker_rules(rules))
    indexed = quality.resolve_ticker(rows, quality.compile_ticker_rules(rules, limit=3))
    assert indexed.columns == compiled.columns
    assert sorted(map(repr, indexed.collect())) == sorted(map(repr, compiled.collect()))


def test_a_hundred_thousand_rules(spark):
    """Made-up rules, one per invented brand; the few that hit are found without collecting the table."""
    rules = spark.range(100_000).select(F.lit(1).alias("tier"), F.col("id").cast("int").alias("priority"),
                                        F.concat(F.lit("maker "), F.hex(F.xxhash64("id"))).alias("pattern"),
                                        F.concat(F.lit("T"), "id").alias("ticker"))
    brands = rules.where("priority % 20000 = 7").select(F.lower("pattern").alias("brand_name"), F.lit("x").alias("product_name"),
                                                        F.lit("Zepto").alias("platform_name"), F.lit("s").alias("store_id"))
    compiled = quality.compile_ticker_rules(rules)
    assert not isinstance(compiled, list)
    got = {r.parent_ticker for r in quality.resolve_ticker(brands, compiled).collect()}
    assert got == {f"T{n}" for n in range(7, 100_000, 20_000)}
