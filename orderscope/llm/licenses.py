"""Detect software and content licences in texts with ordered signature rules.

Each rule is a regular expression with a priority and a keyword. Only texts
that contain a rule's keyword meet its expression, and where detections
overlap the one of higher priority, then the longer one, stays.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm.spans import match_spans

# Licence families: label, keyword that every name contains, SPDX ids, names as a regular expression.
# All ids of a row begin alike. A family whose names have no word in common takes several rows.
FAMILIES = [
    ("mit", "mit", r"mit(?:-0)?", r"(?:the )?mit"),
    ("mit", "expat", r"expat", r"(?:the )?expat"),
    ("mit", "x11", r"x11", r"(?:the )?x11"),
    ("apache", "apache", r"apache-[12]\.[01]", r"(?:the )?apache(?: software)?"),
    ("gpl", "g", r"gpl-[123]\.0(?:-only|-or-later|\+)?", r"(?:the )?(?:gnu )?(?:gpl|general public)(?: ?v?[123])?"),
    ("lgpl", "l", r"lgpl-[23]\.[01](?:-only|-or-later|\+)?", r"(?:the )?(?:gnu )?(?:lgpl|(?:lesser|library) general public)"),
    ("agpl", "a", r"agpl-[13]\.0(?:-only|-or-later|\+)?", r"(?:the )?(?:gnu )?(?:agpl|affero general public)"),
    ("gfdl", "documentation", r"gfdl-1\.[123](?:-only|-or-later)?", r"(?:the )?(?:gnu )?free documentation"),
    ("bsd", "bsd", r"bsd-[0-4]-clause(?!-edl)[a-z-]*", r"(?:the )?(?:[0234]-clause |new |revised |simplified |modified )?bsd(?: [234]-clause)?"),
    ("isc", "isc", r"isc", r"(?:the )?isc"),
    ("mpl", "mozilla", r"mpl-[12]\.[01][a-z-]*", r"(?:the )?mozilla public"),
    ("epl", "eclipse", r"epl-[12]\.0", r"(?:the )?eclipse public"),
    ("edl", "eclipse", r"bsd-3-clause-edl", r"(?:the )?eclipse distribution"),
    ("cddl", "common development", r"cddl-1\.[01]", r"(?:the )?common development and distribution"),
    ("cpl", "common public", r"cpl-1\.0", r"(?:the )?common public"),
    ("cpal", "attribution", r"cpal-1\.0", r"(?:the )?common public attribution"),
    ("eupl", "european", r"eupl-1\.[012]", r"(?:the )?european union public"),
    ("artistic", "artistic", r"artistic-[12]\.0[a-z-]*", r"(?:the )?artistic"),
    ("zlib", "zlib", r"zlib", r"(?:the )?zlib(?:/libpng)?"),
    ("libpng", "libpng", r"libpng(?:-2\.0)?", r"(?:the )?libpng"),
    ("boost", "boost", r"bsl-1\.0", r"(?:the )?boost software"),
    ("unlicense", "unlicense", r"unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "want", r"wtfpl", r"(?:the )?do what the [a-z*]+ you want to public"),
    ("psf", "psf", r"psf-2\.0", r"(?:the )?psf"),
    ("psf", "python", r"python-2\.0[.0-9]*", r"(?:the )?python(?: software foundation)?"),
    ("php", "php", r"php-3\.0[1]?", r"(?:the )?php"),
    ("ruby", "ruby", r"ruby", r"(?:the )?ruby"),
    ("openssl", "openssl", r"openssl", r"(?:the )?openssl"),
    ("postgresql", "postgresql", r"postgresql", r"(?:the )?postgresql"),
    ("curl", "curl", r"curl", r"(?:the )?curl"),
    ("ofl", "font", r"ofl-1\.[01][a-z-]*", r"(?:the )?(?:sil )?open font"),
    ("ms-pl", "microsoft public", r"ms-pl", r"(?:the )?microsoft public"),
    ("ms-rl", "reciprocal", r"ms-rl", r"(?:the )?microsoft reciprocal"),
    ("osl", "open software", r"osl-[123]\.[01]", r"(?:the )?open software"),
    ("afl", "academic", r"afl-[123]\.[012]", r"(?:the )?academic free"),
    ("ecl", "educational", r"ecl-[12]\.0", r"(?:the )?educational community"),
    ("ncsa", "ncsa", r"ncsa", r"(?:the )?(?:university of illinois/)?ncsa"),
    ("upl", "universal", r"upl-1\.0", r"(?:the )?universal permissive"),
    ("blueoak", "blue oak", r"blueoak-1\.0\.0", r"(?:the )?blue oak model"),
    ("odbl", "database", r"odbl-1\.0", r"(?:the )?open (?:data commons open )?database"),
    ("odc-by", "open data commons", r"odc-by-1\.0", r"(?:the )?open data commons attribution"),
    ("cc0", "cc0", r"cc0-1\.0", r"(?:the )?(?:creative commons )?cc0(?: 1\.0)?(?: universal)?"),
    ("cc-by", "by", r"cc-by-[1-4]\.[05]", r"(?:the )?(?:creative commons |cc[ -])?cc?[ -]?by(?! ?-?(?:nc|nd|sa))(?:[ -][1-4]\.[05])?"),
    ("cc-by-sa", "sa", r"cc-by-sa-[1-4]\.[05]", r"(?:the )?(?:creative commons )?cc[ -]by[ -]sa(?:[ -][1-4]\.[05])?"),
    ("cc-by-nc", "nc", r"cc-by-nc-[1-4]\.[05]", r"(?:the )?(?:creative commons )?cc[ -]by[ -]nc(?![ -](?:nd|sa))(?:[ -][1-4]\.[05])?"),
    ("cc-by-nc-sa", "nc", r"cc-by-nc-sa-[1-4]\.[05]", r"(?:the )?(?:creative commons )?cc[ -]by[ -]nc[ -]sa(?:[ -][1-4]\.[05])?"),
    ("cc-by-nd", "nd", r"cc-by-nd-[1-4]\.[05]", r"(?:the )?(?:creative commons )?cc[ -]by[ -]nd(?:[ -][1-4]\.[05])?"),
    ("cc-by-nc-nd", "nc", r"cc-by-nc-nd-[1-4]\.[05]", r"(?:the )?(?:creative commons )?cc[ -]by[ -]nc[ -]nd(?:[ -][1-4]\.[05])?"),
    ("busl", "business", r"busl-1\.1", r"(?:the )?business source"),
    ("sspl", "server side", r"sspl-1\.0", r"(?:the )?server side public"),
    ("elastic", "elastic", r"elastic-2\.0", r"(?:the )?elastic"),
]
# What can be said with a family's id {id} or name {name}: priority (1 first), confidence, keyword, expression.
# {word} is the family's keyword, {stem} the beginning of its ids.
SIGNATURES = [
    (1, 1.0, "spdx-license-identifier", r"spdx-license-identifier: ?(?:{id})(?![a-z0-9])"),
    (2, 0.95, "{word}", r"(?:licensed|released|distributed|published|available|covered|provided|shared) under (?:the terms of )?{name}"
                      r"(?!\p{L})(?: licen[cs]e)?"),
    (3, 0.9, "{word}", r"(?<![\p{L}0-9]){name} licen[cs]e,? (?:version|v\.?) ?[0-9][0-9.]*[0-9]?"),
    (4, 0.8, "{word}", r"licen[cs]e: ?\"?{name}(?![a-z0-9])"),
    (4, 0.8, "{stem}", r"licen[cs]e: ?\"?(?:{id})(?![a-z0-9])"),
    (5, 0.6, "{word}", r"(?<![\p{L}0-9]){name} licen[cs]e(?!\p{L})"),
]
# Sentences, addresses and notices that name no licence by itself: label, priority, confidence, keyword, expression.
PHRASES = [
    ("mit", 1, 1.0, "permission is hereby granted", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("isc", 1, 1.0, "permission to use", r"permission to use, copy, modify, and/or distribute this software for any purpose"),
    ("bsd", 1, 1.0, "redistribution and use", r"redistribution and use in source and binary forms, with or without modification"),
    ("zlib", 1, 1.0, "altered source", r"altered source versions must be plainly marked as such"),
    ("boost", 1, 1.0, "machine-executable", r"machine-executable object code generated by a source language processor"),
    ("unlicense", 1, 1.0, "free and unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("gpl", 2, 0.9, "redistribute it and/or modify", r"you can redistribute it and/or modify it under the terms of the gnu general public"),
    ("lgpl", 2, 0.9, "redistribute it and/or modify", r"you can redistribute it and/or modify it under the terms of the gnu lesser general public"),
    ("apache", 2, 1.0, "apache.org/licenses", r"apache\.org/licenses/license-2\.0"),
    ("mit", 2, 1.0, "opensource.org/licenses/mit", r"opensource\.org/licenses/mit"),
    ("cc0", 2, 1.0, "creativecommons.org/publicdomain", r"creativecommons\.org/publicdomain/zero"),
    ("public-domain", 5, 0.7, "public domain", r"(?:in|into|to) the public domain"),
    ("proprietary", 6, 0.5, "all rights reserved", r"all rights reserved"),
]
# Every rule's expression contains one of these.
GATES = ("licen", "unlicense", " under ", "permission", "redistribut", "altered source", "machine-exec", "unencumbered",
         "creativecommons", "public domain", "rights reserved")
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
BASE_PHRASES = {"mit": ("mit", "license"), "apache": ("apache", "license"), "gpl": ("general", "public", "license")}


RULE = ("priority", "confidence", "label", "keyword", "form")


def rules() -> list[tuple[int, float, str, str, str]]:
    """All signature rules as (priority, confidence, label, keyword, expression), in order."""
    named = [(priority, confidence, label, keyword.replace("{word}", word).replace("{stem}", re.match("[a-z0-9-]*", ids)[0]),
              form.replace("{id}", ids).replace("{name}", name))
             for label, word, ids, name in FAMILIES for priority, confidence, keyword, form in SIGNATURES]
    return sorted(named + [(p, c, label, k, r) for label, p, c, k, r in PHRASES])


def count_words(text: Column) -> Column:
    """Number of runs of letters, digits and non-ASCII characters."""
    marks = F.length(F.regexp_replace(text, f"{GAP}*+{WORD}++{GAP}*+", "x"))
    return F.when(text.rlike(WORD), marks).otherwise(0).cast("long")


def base_places(text: Column) -> Column:
    """``array<struct<at, label>>``: where a base phrase's words stand one after the other."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.split(F.trim(F.regexp_replace(lower, f"{GAP}+", " ")), " ")

    def label(word: Column, i: Column) -> Column:
        found = F.lit(None).cast("string")
        for name, phrase in BASE_PHRASES.items():
            same = word == phrase[0]
            for k, other in enumerate(phrase[1:], 1):
                same = same & (F.get(words, i + k) == other)
            found = F.when(same, name).otherwise(found)
        return F.struct(i.cast("long").alias("at"), found.alias("label"))

    places = F.filter(F.transform(words, label), lambda p: p["label"].isNotNull())
    return F.when(F.contains(lower, F.lit("license")), places).otherwise(F.array().cast("array<struct<at:bigint,label:string>>"))


def detections(text: Column) -> Column:
    """Detections that remain in a normalised text: ``array<struct<priority, shorter, start, end, label, confidence>>``."""
    kind = "array<struct<priority:int,shorter:int,start:int,end:int,label:string,confidence:double>>"
    # One constant in place of thousands of column expressions keeps planning fast.
    table = F.from_json(F.lit(json.dumps([dict(zip(RULE, rule)) for rule in rules()])),
                        "array<struct<priority:int,confidence:double,label:string,keyword:string,form:string>>")

    def found(rule: Column) -> Column:
        return F.transform(match_spans(text, rule["form"]), lambda s: F.struct(
            rule["priority"].alias("priority"), (s["start"] - s["end"]).alias("shorter"), s["start"].alias("start"),
            s["end"].alias("end"), rule["label"].alias("label"), rule["confidence"].alias("confidence")))

    def keep(kept: Column, d: Column) -> Column:
        overlaps = F.exists(kept, lambda k: (k["start"] < d["end"]) & (d["start"] < k["end"]))
        return F.when(overlaps, kept).otherwise(F.concat(kept, F.array(d)))

    every = F.flatten(F.transform(F.filter(table, lambda r: F.contains(text, r["keyword"])), found))
    return F.aggregate(F.array_sort(every.cast(kind)), F.array().cast(kind), keep)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence labels of every document.

    Returns ``doc_id``, ``n_words``, the base phrases (``n_base`` places, first
    and last starting word, their labels), all ``labels`` with those of the
    signature rules, ``detections`` with places in the lower-cased text whose
    white space is single spaces, and ``score``: the confidence of the best
    detection, 0.5 if only a base phrase was found, 0 if nothing was. Null and
    empty texts have no words and no labels. Extra columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    gated = F.lit(False)
    for gate in GATES:
        gated = gated | F.contains("_lower", F.lit(gate))
    none = F.array().cast("array<struct<priority:int,shorter:int,start:int,end:int,label:string,confidence:double>>")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("_text"))
    rows = rows.withColumn("_lower", F.regexp_replace(F.lower("_text"), r"\s+", " "))
    rows = rows.select("doc_id", count_words(F.col("_text")).alias("n_words"), base_places(F.col("_text")).alias("places"),
                       F.when(gated, detections(F.col("_lower"))).otherwise(none).alias("found"))
    base = F.array_sort(F.array_distinct(F.col("places.label")))
    every = F.array_sort(F.array_distinct(F.concat(F.col("places.label"), F.col("found.label"))))
    return rows.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").alias("first_word"), F.array_max("places.at").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"), F.array_join(every, ",").alias("labels"),
        F.greatest(F.coalesce(F.array_max("found.confidence"), F.lit(0.0)), F.when(F.size("places") > 0, 0.5).otherwise(0.0)).alias("score"),
        F.transform("found", lambda d: F.struct(d["label"].alias("label"), d["start"].alias("start"), d["end"].alias("end"))).alias("detections"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document of ``folder``."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
