"""Licence notices found through a positional index of rare licence words.

Each template notice is indexed by its words' positions. A file's words that are rarest in the
index propose where a template could start; the template's other words are then looked up at the
positions this start implies, and a template counts only where its key phrase stands word by word.
All work is column functions on one row, so nothing is shuffled whatever the texts hold.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsignals.llm.common import ALNUM_WORD, lower_ascii, whole_text


@dataclass(frozen=True)
class Notice:
    """A licence notice as words, with the phrase that must stand in it unbroken."""

    label: str
    text: str
    key: str


#: Phrases whose every place is reported.
PHRASES = (
    Notice("cc-by", "cc by", "cc by"),
    Notice("gpl", "general public license", "general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
)

#: Opening or characteristic sentences of common licences, lower-case and without punctuation.
TEMPLATES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without "
                  "modification are permitted", "source and binary forms"),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license",
           "creative commons attribution"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "by sa"),
    Notice("cc0", "released under the creative commons zero public domain dedication",
           "creative commons zero"),
    Notice("gpl", "licensed under the gnu general public license version 3",
           "general public license"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose",
           "use copy modify and or distribute"),
    Notice("lgpl", "licensed under the gnu lesser general public license",
           "lesser general public license"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy",
           "permission is hereby granted free of charge"),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license",
           "mozilla public license"),
)


#: An indexed notice: its words with their places and IDF shares, the places of its rarest words,
#: and where its key phrase begins.
ENTRY = ("label string, postings array<struct<word: string, at: int, share: double>>, rare array<int>, "
         "key_at int, key array<string>")


def _index(notices: tuple[Notice, ...], rare_words: int) -> list[dict]:
    texts = [n.text.split() for n in notices]
    seen = Counter(w for words in texts for w in set(words))
    out = []
    for notice, words in zip(notices, texts):
        idf = [math.log(1 + len(texts) / seen[w]) for w in words]
        key = notice.key.split()
        out.append({
            "label": notice.label,
            "postings": [{"word": w, "at": k, "share": idf[k] / sum(idf)} for k, w in enumerate(words)],
            "rare": sorted(range(len(words)), key=lambda k: (-idf[k], k))[:rare_words],
            "key_at": next(k for k in range(len(words)) if words[k:k + len(key)] == key), "key": key})
    return out


def _literal(index: list[dict]) -> Column:
    return F.from_json(F.lit(json.dumps(index)), f"array<struct<{ENTRY}>>")


def _starts(words: Column, hits: Column, entry: Column) -> Column:
    """Where an entry would start by the hits of its rare words, and has its key phrase in place."""
    def by(place: Column) -> Column:
        word = F.get(entry["postings"], place)["word"]
        return F.transform(F.filter(hits, lambda h: h["word"] == word), lambda h: h["at"] - place)

    starts = F.array_distinct(F.flatten(F.transform(entry["rare"], by)))
    return F.filter(starts, lambda s: (s + entry["key_at"] >= 0) & (
        F.slice(words, F.greatest(s + entry["key_at"], F.lit(0)) + 1, F.size(entry["key"])) == entry["key"]))


def _coverage(words: Column, start: Column, entry: Column) -> Column:
    """IDF share of the entry's words that stand where ``start`` puts them."""
    return F.aggregate(entry["postings"], F.lit(0.0), lambda total, p: total + F.when(
        F.get(words, start + p["at"]) == p["word"], p["share"]).otherwise(0.0))


def scan_licences(docs: DataFrame, *keep: str, min_share: float = 0.7,
                  rare_words: int = 3) -> DataFrame:
    """One row per row of ``docs``: the ``keep`` columns and what licence text the file holds.

    ``n_words``; ``places`` (label and start word of every place of the base phrases);
    ``templates`` (label and share of each template with at least ``min_share`` of its IDF weight
    in place); ``score``, the largest share, 1 where a base phrase stands. Null and empty texts
    have no words and no finds; repeated rows are scanned alike.
    """
    phrases, templates = _index(PHRASES, 1), _index(TEMPLATES, rare_words)
    rare = sorted({e["postings"][k]["word"] for e in (*phrases, *templates) for k in e["rare"]})
    split = docs.select(*keep, F.regexp_extract_all(lower_ascii(whole_text()), F.lit(ALNUM_WORD),
                                                    F.lit(0)).alias("words"))
    words, hits = F.col("words"), F.col("hits")
    located = split.withColumn("hits", F.when(
        F.arrays_overlap(words, F.array(*map(F.lit, rare))),
        F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                 lambda h: h["word"].isin(rare))))
    places = F.flatten(F.transform(_literal(phrases), lambda e: F.transform(
        _starts(words, hits, e), lambda s: F.struct(e["label"].alias("label"), s.cast("long").alias("start")))))
    shares = F.transform(_literal(templates), lambda e: F.struct(e["label"].alias("label"), F.coalesce(
        F.array_max(F.transform(_starts(words, hits, e), lambda s: F.round(_coverage(words, s, e), 6))),
        F.lit(0.0)).alias("share")))
    found = located.select(
        *keep, F.size("words").cast("long").alias("n_words"),
        F.when(hits.isNotNull(), places).otherwise(F.array().cast("array<struct<label:string,start:bigint>>"))
         .alias("places"),
        F.when(hits.isNotNull(), F.filter(shares, lambda t: t["share"] >= min_share))
         .otherwise(F.array().cast("array<struct<label:string,share:double>>")).alias("templates"))
    return found.withColumn("score", F.when(F.size("places") > 0, 1.0).otherwise(
        F.coalesce(F.array_max("templates.share"), F.lit(0.0))))
