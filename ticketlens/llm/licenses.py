"""Scan texts for licences with ordered signature rules.

A rule is a pattern over a text's normalised words, with a keyword - the beginning of a word or words that
every match holds - that must occur for the pattern to be tried at all, and a priority. Where detections overlap, one that lies inside another of equal
or higher priority is suppressed: "released under the GNU General Public License version 3" is one
grant of that licence, and no mention of an earlier version.

Rules are data in an array expression. All of the work is done by built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.common import read

#: Phrases whose every place counts, whatever else is found there, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: SPDX identifiers in normalised words, and their labels. Creative Commons versions are left out.
SPDX = {
    name.replace("-", " ").replace(".", " ").lower(): name.lower()
    for name in (
        "MIT MIT-0 Apache-1.0 Apache-1.1 Apache-2.0 0BSD BSD-1-Clause BSD-2-Clause BSD-3-Clause BSD-4-Clause ISC Zlib MPL-1.0 MPL-1.1 MPL-2.0"
        " EPL-1.0 EPL-2.0 CPL-1.0 CDDL-1.0 CDDL-1.1 GPL-1.0 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0 AGPL-1.0 AGPL-3.0 GFDL-1.1 GFDL-1.2 GFDL-1.3"
        " CC0-1.0 CC-BY CC-BY-SA CC-BY-NC CC-BY-ND CC-BY-NC-SA CC-BY-NC-ND ODbL-1.0 Artistic-1.0 Artistic-2.0 OFL-1.0 OFL-1.1 WTFPL Unlicense"
        " EUPL-1.1 EUPL-1.2 OSL-3.0 AFL-3.0 MS-PL MS-RL NCSA PostgreSQL PSF-2.0 Python-2.0 UPL-1.0 BUSL-1.1 SSPL-1.0 Elastic-2.0"
    ).split()
} | {"bsl 1 0": "boost-1.0"}

#: Licence names in normalised words: label, keyword, pattern. "x 2 0" is "X 2.0".
NAMES = [
    ("mit", "mit ", "mit(?: license)?"),
    ("apache-1.1", "apache", "apache(?: software)? license(?: version)? 1(?: 1)?"),
    ("apache-2.0", "apache", "apache(?: software)?(?: license)?(?: version)? 2(?: 0)?"),
    ("apache", "apache", "apache(?: software)? license"),
    ("bsd-2-clause", "bsd", "(?:2 clause|simplified|freebsd) bsd(?: license)?|bsd 2 clause(?: license)?"),
    ("bsd-3-clause", "bsd", "(?:3 clause|new|modified|revised) bsd(?: license)?|bsd 3 clause(?: license)?"),
    ("bsd", "bsd", "bsd(?: style)?(?: license)?"),
    ("isc", "isc ", "isc(?: license)?"),
    ("zlib", "zlib", "zlib(?: libpng)?(?: license)?"),
    ("boost-1.0", "boost", "boost software license(?: version)?(?: 1 0)?"),
    ("mpl-1.1", "mozilla", "mozilla public license(?: version)? 1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license(?: version)?(?: 2 0)?"),
    ("mpl-1.1", "mpl", "mpl(?: version)? ?v?1 1"),
    ("mpl-2.0", "mpl", "mpl(?: version)? ?v?2(?: 0)?"),
    ("epl-1.0", "epl", "epl(?: license)?(?: version)? ?v?1(?: 0)?"),
    ("epl-2.0", "epl", "epl(?: license)?(?: version)? ?v?2(?: 0)?"),
    ("epl-1.0", "eclipse", "eclipse public license(?: version| v)? 1(?: 0)?"),
    ("epl-2.0", "eclipse", "eclipse public license(?: version| v)?(?: 2(?: 0)?)?"),
    ("cddl-1.0", "cddl", "cddl(?: version)?(?: ?v?1 0)?"),
    ("cddl-1.0", "common development", "common development and distribution license(?: version)?(?: 1 0)?"),
    ("lgpl-2.1", "gnu", "gnu (?:lesser|library) general public license(?: version| v)? 2(?: 1)?"),
    ("lgpl-3.0", "gnu", "gnu lesser general public license(?: version| v)? 3(?: 0)?"),
    ("lgpl", "gnu", "gnu (?:lesser|library) general public license"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl(?: version)? ?v?2(?: 1)?"),
    ("lgpl-3.0", "lgpl", "(?:gnu )?lgpl(?: version)? ?v?3(?: 0)?"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("agpl-3.0", "agpl", "(?:gnu )?agpl(?: version)?(?: ?v?3(?: 0)?)?"),
    ("agpl-3.0", "affero", "(?:gnu )?affero general public license(?: version| v)?(?: 3(?: 0)?)?"),
    ("gpl-2.0", "general public", "(?:gnu )?general public license(?: version| v)? 2(?: 0)?"),
    ("gpl-3.0", "general public", "(?:gnu )?general public license(?: version| v)? 3(?: 0)?"),
    ("gpl-2.0", "gpl", "(?:gnu )?gpl(?: version)? ?v?2(?: 0)?"),
    ("gpl-3.0", "gpl", "(?:gnu )?gpl(?: version)? ?v?3(?: 0)?"),
    ("gpl", "general public", "(?:gnu )?general public license"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("gfdl-1.3", "gnu free documentation", "gnu free documentation license(?: version)?(?: 1 \\\\d)?"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "cc by nc nd", "cc by nc nd(?: \\\\d \\\\d)?"),
    ("cc-by-nc-sa", "cc by nc sa", "cc by nc sa(?: \\\\d \\\\d)?"),
    ("cc-by-nc", "cc by nc", "cc by nc(?: \\\\d \\\\d)?"),
    ("cc-by-nd", "cc by nd", "cc by nd(?: \\\\d \\\\d)?"),
    ("cc-by-sa", "cc by sa", "cc by sa(?: \\\\d \\\\d)?"),
    ("cc-by", "cc by", "cc by(?: \\\\d \\\\d)?"),
    ("cc-by-nc-sa", "creative commons", "creative commons attribution non ?commercial share ?alike(?: \\\\d \\\\d)?"),
    ("cc-by-nc", "creative commons", "creative commons attribution non ?commercial(?: \\\\d \\\\d)?"),
    ("cc-by-sa", "creative commons", "creative commons attribution share ?alike(?: \\\\d \\\\d)?"),
    ("cc-by", "creative commons", "creative commons attribution(?: \\\\d \\\\d)?"),
    ("odbl-1.0", "open database", "open database license(?: 1 0)?"),
    ("artistic-2.0", "artistic", "artistic license(?: 2 0)?"),
    ("ofl-1.1", "open font", "(?:sil )?open font license(?: version)?(?: 1 1)?"),
    ("wtfpl", "wtfpl", "wtfpl(?: license)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("public-domain", "public domain", "public domain"),
    ("proprietary", "proprietary", "proprietary(?: and confidential)?"),
]
#: Sentences of the licences' own notices, in normalised words: label, keyword, pattern.
NOTICES = [
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("boost-1.0", "permission is hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("isc", "permission to use copy modify", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("apache-2.0", "you may not use this file", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "used to endorse", "names? of its contributors may be used to endorse or promote products"),
    ("bsd-4-clause", "all advertising materials", "all advertising materials mentioning features or use of this software must display"),
    ("gpl-2.0", "general public", "gnu general public license as published by the free software foundation (?:either )?version 2"),
    ("gpl-3.0", "general public", "gnu general public license as published by the free software foundation (?:either )?version 3"),
    ("lgpl-2.1", "general public", "gnu (?:lesser|library) general public license as published by the free software foundation (?:either )?version 2(?: 1)?"),
    ("lgpl-3.0", "general public", "gnu lesser general public license as published by the free software foundation (?:either )?version 3"),
    ("agpl-3.0", "affero", "gnu affero general public license as published by the free software foundation (?:either )?version 3"),
    ("mpl-2.0", "this source code form", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("zlib", "altered source versions", "altered source versions must be plainly marked as such"),
    ("unlicense", "free and unencumbered", "free and unencumbered software released into the public domain"),
    ("cc0-1.0", "waived all copyright", "waived all copyright and related or neighboring rights"),
    ("proprietary", "proprietary and confidential", "proprietary and confidential"),
    ("proprietary", "unauthorized copying", "unauthorized copying of this file via any medium is strictly prohibited"),
    ("artistic-2.0", "artistic license 2", "artistic license 2 0"),
]
#: Labels whose names are ordinary words, which alone tell of no licence.
ORDINARY = {"proprietary", "artistic-2.0"}
#: What denies a licence; such a detection has no label and suppresses the names inside it.
DENIALS = [
    (f"not {verb} under", f"not {verb} under (?:the )?(?:terms of the )?(?:\\\\S+ ){{0,6}}?(?:licen[cs]e|a?l?gpl|mpl|epl)(?: v?\\\\d(?: \\\\d)?)?")
    for verb in ("licensed", "released", "distributed", "available", "published", "provided", "shared")
]
#: Ways to name a licence, from the surest on: priority, words before the name. Surest of all are SPDX tags.
WAYS = [
    (2, "(?:dual )?licensed under (?:the )?(?:terms of the )?"),
    (2, "released (?:under|into) (?:the )?(?:terms of the )?"),
    (2, "distributed under (?:the )?(?:terms of the )?"),
    (2, "(?:made )?available under (?:the )?(?:terms of the )?"),
    (2, "(?:published|provided|shared) under (?:the )?(?:terms of the )?"),
    (2, "(?:subject to|governed by) (?:the )?(?:terms of the )?"),
    (3, ""),
]
#: How sure a priority is.
SURE = {1: 1.0, 2: 0.9, 3: 0.6}
TAG = "spdx license identifier "
_BREAK, _END = "\x01", "\x02"


def _rules() -> Column:
    quote = lambda s: "'" + s.replace("'", "''") + "'"
    # a bare name says little without the word "license", where it can have it: "mit" is German, too
    bare = lambda name: name.replace("(?: license)?", " license")
    rule = lambda keyword, pattern, label, priority, base="false": (
        f"named_struct('keyword', {quote(f' {keyword}')}, 'pattern', {quote(f' {pattern}(?= )')}, 'label', {quote(label)}, 'priority', {priority}, 'base', {base})"
    )
    rows = [rule(f"{TAG}{name}", f"{TAG}{name}", label, 1) for name, label in SPDX.items()]
    rows += [rule(keyword, f"{lead}(?:{name if lead else bare(name)})", label, priority) for priority, lead in WAYS for label, keyword, name in NAMES if lead or label not in ORDINARY]
    rows += [rule(keyword, pattern, label, 1) for label, keyword, pattern in NOTICES]
    rows += [rule(keyword, pattern, "", 1) for keyword, pattern in DENIALS]
    rows += [rule(f"{p} ", p, label, 3, "true") for p, label in PHRASES.items()]
    return F.expr(f"array({', '.join(rows)})")


def _spaces(s: Column) -> Column:
    return (F.length(s) - F.length(F.replace(s, F.lit(" "), F.lit("")))).cast("long")


def _places(words: Column, rule: Column) -> Column:
    """Detections of one rule: every match's first and last word. Each word has one space before it."""
    marked = F.split(F.regexp_replace(words, rule["pattern"], F.lit(_BREAK + "$0" + _END)), _BREAK)
    hit = lambda piece: F.struct(rule["priority"].alias("priority"), rule["label"].alias("label"), rule["base"].alias("base"))
    kind = "array<struct<first:bigint,last:bigint,priority:int,label:string,base:boolean>>"

    def step(state: Column, piece: Column) -> Column:
        n = _spaces(F.substring_index(piece, _END, 1))
        found = F.struct(state["at"].alias("first"), (state["at"] + n - 1).alias("last"), *(hit(piece)[k].alias(k) for k in ("priority", "label", "base")))
        out = F.when(piece.contains(_END), F.concat(state["out"], F.array(found))).otherwise(state["out"])
        return F.struct((state["at"] + _spaces(piece)).alias("at"), out.cast(kind).alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(kind).alias("out"))
    return F.aggregate(marked, start, step, lambda s: s["out"])


def license_detections(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``found``: all detections, and ``kept``: those not suppressed.

    A detection has ``first, last`` (its words, from 0), ``priority, label, base``. NULL and empty
    texts have no words. Words are compared without case.
    """
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")), F.lit(" "))
    keys = sorted({k for _, k, _ in NAMES + NOTICES} | {f"{p} " for p in PHRASES} | {TAG})
    df = docs.withColumn("_words", words)
    w = F.col("_words")
    some = w.rlike(f" (?:{'|'.join(keys)})")
    rules = F.filter(_rules(), lambda r: w.contains(r["keyword"]))
    found = F.flatten(F.transform(rules, lambda r: _places(w, r)))
    df = df.withColumn("found", F.when(some, found))
    df = df.withColumn("found", F.coalesce("found", F.array().cast(df.schema["found"].dataType)))
    # from left to right, long before short: how far the detections of each priority reach so far
    ordered = F.array_sort(
        F.filter("found", lambda d: ~d["base"]),
        lambda a, b: F.when(a["first"] != b["first"], F.sign(a["first"] - b["first"])).when(a["last"] != b["last"], F.sign(b["last"] - a["last"]))
        .otherwise(F.sign(a["priority"] - b["priority"])).cast("int"),
    )
    none = F.lit(-1).cast("long")

    def sweep(state: Column, d: Column) -> Column:
        reach = [state[f"r{k}"] for k in SURE]
        inside = F.lit(False)
        for k, r in zip(SURE, reach):
            inside = inside | ((d["priority"] >= k) & (r >= d["last"]))
        ends = [F.when(d["priority"] == k, F.greatest(r, d["last"])).otherwise(r).alias(f"r{k}") for k, r in zip(SURE, reach)]
        return F.struct(*ends, F.when(inside, state["out"]).otherwise(F.concat(state["out"], F.array(d))).alias("out"))

    start = F.struct(*(none.alias(f"r{k}") for k in SURE), F.array().cast(df.schema["found"].dataType).alias("out"))
    kept = F.aggregate(ordered, start, sweep, lambda s: s["out"])
    n = F.when(w == "  ", 0).otherwise(_spaces(w) - 1).cast("long")
    named = lambda a: F.filter(a, lambda d: d["label"] != "")
    return df.withColumns({"n_words": n, "found": named("found"), "kept": F.when(F.size("found") > 0, named(kept)).otherwise(F.col("found"))}).drop("_words")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, labels and how sure the surest is, for every document."""
    df = license_detections(read(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("found", lambda d: d["base"])
    names = lambda a: F.array_join(F.array_sort(F.array_distinct(F.transform(a, lambda d: d["label"]))), ",")
    sure = F.element_at(F.create_map(*(F.lit(x) for kv in SURE.items() for x in kv)), F.array_min(F.transform("kept", lambda d: d["priority"])))
    return df.select(
        "doc_id", "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda d: d["first"])).alias("first_word"),
        F.array_max(F.transform(base, lambda d: d["first"])).alias("last_word"),
        names(base).alias("base_labels"),
        names(F.concat(base, "kept")).alias("labels"),
        F.coalesce(sure, F.when(F.size(base) > 0, 0.5), F.lit(0.0)).alias("score"),
    )
