"""Ordered pattern rules over many texts, through an index of the letters that a rule's matches must contain.

Testing every text against every rule costs their product. Most patterns, however, contain plain text
that each of their matches has to contain too. A rule is therefore filed under three letters of such text,
those that the fewest rules could be filed under, and a text is tested only against the rules filed under
letters that it has. Rules and texts stay in Spark tables of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stands between pieces of plain text in a pattern.
_CUT = "\u0001"
# Constructs whose plain text can't be told from the pattern's letters alone: numbered or named
# characters, quoted runs, back references and switches such as (?x).
_OPAQUE = r"\\[xuNcQEk0-9]|\(\?[a-zA-Z-]"
# In turn: property classes, other escapes, character sets, and innermost groups, each with a quantifier;
# then letters that may be absent, repetitions, and single marks.
_QUANTIFIER = r"(?:[?*+]|\{[0-9,]*\})*"
_STEPS = [r"\\[pP](?:\{[^}]*\}|.)" + _QUANTIFIER, r"\\." + _QUANTIFIER, r"\[[^\]]*\]" + _QUANTIFIER,
          *[r"\([^()]*\)" + _QUANTIFIER] * 6, r"[^\x01](?:[?*]|\{[0-9,]*\})" + _QUANTIFIER, r"[+.^$]+"]


def folded(text: Column) -> Column:
    """``text`` with letters that match each other regardless of case made equal."""
    return F.replace(F.upper(F.lower(text)), F.lit("\u0307"), F.lit(""))


def grams(text: Column, size: int) -> Column:
    """All runs of ``size`` characters."""
    return F.when(F.char_length(text) >= size, F.transform(
        F.sequence(F.lit(1), F.char_length(text) - size + 1), lambda at: F.substring(text, at, F.lit(size)))
    ).otherwise(F.array().cast("array<string>"))


def required_grams(pattern: Column) -> Column:
    """For each alternative of a pattern, letters of which any match contains all: up to three in a row.

    An alternative without plain text, or a pattern that can't be read this way, gives an empty string.
    """
    plain = pattern
    for step in _STEPS:
        plain = F.regexp_replace(plain, F.lit(step), F.lit(_CUT))
    # What is left of a bracket belongs to a set or group nested too deeply.
    opaque = pattern.rlike(_OPAQUE) | plain.rlike(r"[\[\](){}\\]")

    def of_pieces(pieces: Column, size: int) -> Column:
        return F.flatten(F.transform(pieces, lambda piece: grams(piece, size)))

    def of_alternative(alternative: Column) -> Column:
        pieces = F.split(folded(alternative), _CUT)
        found = [of_pieces(pieces, size) for size in (3, 2, 1)]
        return (F.when(F.size(found[0]) > 0, found[0]).when(F.size(found[1]) > 0, found[1])
                .when(F.size(found[2]) > 0, found[2]).otherwise(F.array(F.lit(""))))

    return (F.when(opaque, F.array(F.array(F.lit(""))))
            .otherwise(F.transform(F.split(plain, r"\|"), of_alternative)))


def index_rules(rules: DataFrame) -> DataFrame:
    """``gram`` and the columns of ``rules``: each rule under one gram for every alternative of its ``pattern``."""
    alternatives = rules.select("*", F.posexplode(required_grams(F.col("pattern"))).alias("alternative", "grams"))
    choices = alternatives.select(*rules.columns, "alternative", F.explode("grams").alias("gram"))
    common = choices.groupBy("gram").agg(F.count(F.lit(1)).alias("filed"))
    chosen = (choices.join(common, "gram").groupBy(*rules.columns, "alternative")
              .agg(F.min(F.struct("filed", "gram")).alias("best")))
    return chosen.select(F.col("best.gram").alias("gram"), *rules.columns).distinct()


def first_matches(texts: DataFrame, rules: DataFrame, at_start: bool) -> DataFrame:
    """``text, ticker``: the ticker of the lowest ``priority`` among the rules that match each distinct ``text``.

    Matching ignores case and treats word boundaries and spaces as Unicode; with ``at_start`` a match must
    begin the text. Texts without a match give no row.
    """
    texts = texts.select("text").distinct()
    letters = folded(F.col("text"))
    keys = F.array_distinct(F.concat(grams(letters, 3), grams(letters, 2), grams(letters, 1), F.array(F.lit(""))))
    candidates = (texts.select("text", F.explode(keys).alias("gram"))
                  .join(index_rules(rules.select("priority", "pattern", "ticker").distinct()), "gram"))
    start = "^" if at_start else ""
    matched = candidates.where(F.rlike("text", F.concat(F.lit(f"(?iU){start}(?:"), "pattern", F.lit(")"))))
    return matched.groupBy("text").agg(F.min_by("ticker", F.struct("priority", "ticker")).alias("ticker"))
