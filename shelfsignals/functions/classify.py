"""Column rules that classify categories and store ids.

Every rule is an ordered list of (label, substrings) tested against the
lower-cased value; the first label with a matching substring wins. The
rules compile to one CASE WHEN chain that stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Staple sector of a product category; anything else (null and empty too) is "Other".
SECTOR_RULES = (
    ("Dairy & Bread", ("dairy", "milk", "bread", "egg")),
    ("Fruits & Vegetables", ("fruit", "veg")),
    ("Groceries", ("grocery", "staple", "oil", "grain", "rice")),
)
SECTORS = tuple(label for label, _ in SECTOR_RULES)
OTHER = "Other"

# Scan zone of a store id: neighbourhoods first, then city-level fallbacks.
ZONE_RULES = (
    ("Indiranagar", ("ind",)),
    ("HSR Layout", ("hsr",)),
    ("Lower Parel", ("lpr", "parel")),
    ("Andheri West", ("and",)),
    ("Gurugram Phase 3", ("gur",)),
    ("Saket", ("sak",)),
    ("Bangalore", ("blr", "bangalore")),
    ("Mumbai", ("bom", "mumbai")),
    ("Delhi-NCR", ("del", "delhi")),
)

# City of a store id.
CITY_RULES = (
    ("Bangalore", ("blr", "bangalore", "hsr", "ind")),
    ("Mumbai", ("bom", "mumbai", "lpr", "and")),
    ("Delhi-NCR", ("del", "delhi", "gur", "sak")),
)
CITIES = tuple(label for label, _ in CITY_RULES)

# The zones the dashboard's velocity view focuses on.
TARGET_ZONES = ("Indiranagar", "HSR Layout", "Lower Parel")


def first_substring_rule(value: Column, rules, default: str = OTHER) -> Column:
    """Label of the first rule with a substring of ``lower(value)``; ``default`` otherwise."""
    lowered = F.lower(value)
    expr = None
    for label, needles in rules:
        cond = None
        for needle in needles:
            hit = lowered.contains(needle)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    # A null value makes every test null, so it falls through to the default.
    return expr.otherwise(F.lit(default))


def staple_sector(category: Column | str = "category") -> Column:
    return first_substring_rule(_col(category), SECTOR_RULES)


def store_zone(store_id: Column | str = "store_id") -> Column:
    return first_substring_rule(_col(store_id), ZONE_RULES)


def store_city(store_id: Column | str = "store_id") -> Column:
    return first_substring_rule(_col(store_id), CITY_RULES)


def observed_date(ts: Column | str = "observed_at") -> Column:
    """Calendar date of a timestamp in the session zone (UTC for this engine)."""
    return F.to_date(_col(ts))


def sql_case(column: str, rules, default: str = OTHER) -> str:
    """The same rule as a SQL CASE expression, for reference queries."""
    parts = []
    for label, needles in rules:
        tests = " OR ".join(f"contains(lower({column}), '{n}')" for n in needles)
        parts.append(f"WHEN {tests} THEN '{label}'")
    return "CASE " + " ".join(parts) + f" ELSE '{default}' END"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
