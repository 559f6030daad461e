"""Secrets in text: fixed credential formats, and strings that look random letter by letter.

Two character Markov models, one of random strings and one of ordinary identifiers, are trained
from a labelled sample of the corpus itself. A long token is reported when the random model
explains it better by a clear log-likelihood ratio. Everything runs as column functions on a row.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsignals.llm.common import whole_text

#: Kind, pattern, and the group whose length (at least the last value) decides.
FORMATS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
KINDS = tuple(kind for kind, *_ in FORMATS) + ("random",)
#: Tokens as long as an assigned secret at least; all characters lie within WIDTH codes from FIRST.
TOKEN = r"[A-Za-z0-9+/_=-]{12,}"
FIRST, WIDTH = 43, 80
SPAN = "array<struct<start:bigint,kind:int,end:bigint,value:string>>"


#: Formats of dates and times in ordinary tokens, and characters that documents repeat as rules.
DATED = ("yyyy-MM-dd", "dd/MM/yyyy", "yyyy/MM/dd-HH", "yyyyMMdd_HHmmss", "MMM-dd-yyyy")
RULES = "-=_+/"


def _spans(text: Column, kind: int, pattern: str, group: int, least: int,
           keep: Callable[[Column], Column] | None = None) -> Column:
    """Code-point spans of all matches, from the lengths of the matches and the gaps between.

    Matches shorter than ``least`` or turned down by ``keep`` are left out before the spans are gathered.
    """
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), lambda g: F.char_length(g)).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPAN).alias("out"))

    def step(acc: Column, m: Column) -> Column:
        begin = acc["at"] + m["gap"]
        end = begin + F.coalesce(F.char_length(m["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        m["value"].alias("value"))
        wanted = F.char_length(m["value"]) >= least
        return F.struct(end.alias("at"), F.when(wanted if keep is None else wanted & keep(m["value"]),
                                                F.array_append(acc["out"], span))
                        .otherwise(acc["out"]).alias("out"))

    return (F.when(text.rlike(pattern), F.aggregate(found, start, step, lambda acc: acc["out"]))
            .otherwise(F.array().cast(SPAN)))


def _pairs(token: Column) -> Column:
    """Each two neighbouring characters of a token as one cell number."""
    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c) - FIRST)
    n = F.size(codes)
    return F.zip_with(F.slice(codes, 1, n - 1), F.slice(codes, 2, n - 1), lambda a, b: a * WIDTH + b)


def train_ratios(docs: DataFrame, sample_rows: int = 5000, smoothing: float = 5.0) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of every pair of characters.

    Trained on about ``sample_rows`` rows chosen by hash (all rows of a smaller table): values of
    the fixed formats are random strings. Ordinary are all-letter words of 8 or more, neighbouring words and
    numbers joined as identifiers and paths join them, dates, and rules such as dashes. What comes
    back to the driver is one count per label and pair, at most 2 * WIDTH**2 numbers. Pairs not
    seen fall back on how often their second character is; with no sample a model is uniform.
    """
    total = docs.count()
    part = docs.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20))
                       < math.ceil((1 << 20) * min(1.0, sample_rows / max(total, 1))))
    text = whole_text()
    secret = F.concat(*[F.regexp_extract_all(text, F.lit(p), F.lit(g)) for _, p, g, _ in FORMATS])
    plain = F.regexp_extract_all(text, F.lit(r"(?<![A-Za-z0-9+/_=-])[A-Za-z_]{8,}(?![A-Za-z0-9+/_=-])"),
                                 F.lit(0))
    phrases = F.regexp_extract_all(text, F.lit(r"(?<![^\s])(?:[A-Za-z]+|[0-9]+)(?: (?:[A-Za-z]+|[0-9]+)){1,3}(?![^\s])"),
                                   F.lit(0))
    joined = F.flatten(F.transform(phrases, lambda p: F.array(*[F.translate(p, " ", mark) for mark in "_-/"])))
    labelled = part.select(F.explode(F.array(
        F.struct(F.lit(1).alias("random"), F.filter(secret, lambda t: F.char_length(t) >= 12).alias("tokens")),
        F.struct(F.lit(0).alias("random"), F.concat(plain, joined, F.transform(joined, lambda t: F.upper(t))).alias("tokens")))).alias("s"))
    day = F.timestamp_seconds(F.lit(1_600_000_000) + F.col("id") * 100_003)
    dated = docs.sparkSession.range(2000).select(F.lit(0).alias("random"), F.explode(F.array(
        *[F.date_format(day, f) for f in DATED], *[F.lit(c * 12) for c in RULES])).alias("token"))
    tokens = labelled.select("s.random", F.explode("s.tokens").alias("token")).unionByName(dated)
    tokens = tokens.filter(~F.col("token").contains("."))
    counts = (tokens.select("random", F.explode(_pairs(F.col("token"))).alias("pair"))
              .groupBy("random", "pair").count().collect())
    letters = [k for k in range(WIDTH) if chr(FIRST + k).isalnum() or chr(FIRST + k) in "+/_=-"]
    logs = []
    # Random strings come in many alphabets, so half of their model is uniform.
    for label, uniform in ((1, 0.5), (0, 0.02)):
        cells = {r["pair"]: r["count"] for r in counts if r["random"] == label}
        after, before = [0.0] * WIDTH, [0.0] * WIDTH
        for pair, n in cells.items():
            before[pair // WIDTH] += n
            after[pair % WIDTH] += n
        total = sum(after)

        def chance(a: int, b: int) -> float:
            single = (after[b] + 1) / (total + len(letters))
            seen = (cells.get(a * WIDTH + b, 0) + smoothing * single) / (before[a] + smoothing)
            return uniform / len(letters) + (1 - uniform) * seen

        logs.append([math.log(chance(a, b)) for a in range(WIDTH) for b in range(WIDTH)])
    return [r - o for r, o in zip(*logs)]


def scan_secrets(docs: DataFrame, ratios: list[float], *keep: str, least: float = 12.0) -> DataFrame:
    """One row per row of ``docs``: the ``keep`` columns, ``base`` and ``spans``.

    Both are arrays of (start, kind, end, value) by start, then kind, an index into ``KINDS``;
    ``base`` has the fixed formats, ``spans`` also the tokens outside them whose log-likelihood
    ratio is at least ``least``. Null and empty texts have none.
    """
    text = F.col("whole")
    table = F.split(F.lit(",".join(f"{r:.3f}" for r in ratios)), ",").cast("array<double>")
    base = docs.select(*keep, whole_text().alias("whole")).withColumn("base", F.array_sort(F.concat(
        *[_spans(text, k, p, g, n) for k, (_, p, g, n) in enumerate(FORMATS)])))

    def ratio(token: Column) -> Column:
        return F.aggregate(_pairs(token), F.lit(0.0), lambda acc, p: acc + F.get(table, p))

    tokens = _spans(text, len(FORMATS), TOKEN, 0, 0, lambda value: ratio(value) >= least)
    random = F.filter(tokens, lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"])
                                                  & (t["start"] < b["end"])))
    return (base.withColumn("random", random)
            .select(*keep, "base", F.array_sort(F.concat("base", "random")).alias("spans")))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
