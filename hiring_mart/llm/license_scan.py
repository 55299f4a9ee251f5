"""Licence notices in documents, by ordered signature rules.

Texts are reduced to lower-case words between single blanks. A document whose
words include no rule's keyword is done; in the others every rule whose keyword
occurs is applied. Detections are intervals: one that lies within another of
the same or a higher priority is dropped, so "gnu general public license
version 3" does not also count as a licence of unknown version. All of this
runs as built-in column expressions.

The base phrases are counted at every place and always give their labels. Null
and empty texts have no words and no labels. An empty table gives an empty
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiring_mart.llm.work import id_and_text, read_documents

#: Phrases that are counted at every place, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, keyword (one or more whole words), and the words that name the licence.
NAMES = [
    ("agpl-3.0", "affero", r"(gnu )?affero general public licen[cs]e( version | v ?| )3( 0)?"),
    ("agpl", "affero", r"(gnu )?affero general public licen[cs]e"),
    ("lgpl-2.1", "lesser", r"(gnu )?lesser general public licen[cs]e( version | v ?| )2 1"),
    ("lgpl-3.0", "lesser", r"(gnu )?lesser general public licen[cs]e( version | v ?| )3( 0)?"),
    ("lgpl", "lesser", r"(gnu )?lesser general public licen[cs]e"),
    ("gpl-2.0", "public", r"(gnu )?general public licen[cs]e( version | v ?| )2( 0)?"),
    ("gpl-3.0", "public", r"(gnu )?general public licen[cs]e( version | v ?| )3( 0)?"),
    ("gpl", "public", r"gnu general public licen[cs]e"),
    ("apache-1.1", "apache", r"apache (software )?licen[cs]e( version | v ?| )1 1"),
    ("apache-2.0", "apache", r"apache (software )?licen[cs]e( version | v ?| )2( 0)?"),
    ("apache", "apache", r"apache (software )?licen[cs]e"),
    ("mit", "mit license", r"mit license"),  # "mit" alone is a common German word
    ("mit", "mit licence", r"mit licence"),
    ("bsd-2-clause", "bsd", r"(bsd 2 clause|simplified bsd)( licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"(bsd 3 clause|new bsd|modified bsd)( licen[cs]e)?"),
    ("bsd", "bsd", r"bsd licen[cs]e"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[cs]e( version | v ?| )1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[cs]e( version | v ?| )2( 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public licen[cs]e( version | v ?| )1( 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public licen[cs]e( version | v ?| )2( 0)?"),
    ("eupl-1.2", "european", r"european union public licen[cs]e( version | v ?| )1 2"),
    ("isc", "isc", r"isc licen[cs]e"),
    ("zlib", "zlib", r"zlib licen[cs]e"),
    ("bsl-1.0", "boost", r"boost software licen[cs]e( version | v ?| )1( 0)?"),
    ("artistic-2.0", "artistic", r"artistic licen[cs]e( version | v ?| )2( 0)?"),
    ("ofl-1.1", "font", r"(sil )?open font licen[cs]e( version | v ?| )1 1"),
    ("odbl-1.0", "database", r"open database licen[cs]e( version)?( 1 0)?"),
    ("unlicense", "unlicense", r"the unlicense"),
    ("cc0-1.0", "cc0", r"cc0( 1 0)?"),
    ("cc-by-nc-nd-4.0", "by nc nd", r"(cc|creative commons) by nc nd 4 0"),
    ("cc-by-nc-sa-4.0", "by nc sa", r"(cc|creative commons) by nc sa 4 0"),
    ("cc-by-nc-4.0", "by nc", r"(cc|creative commons) by nc 4 0"),
    ("cc-by-nd-4.0", "by nd", r"(cc|creative commons) by nd 4 0"),
    ("cc-by-sa-4.0", "by sa", r"(cc|creative commons) by sa 4 0"),
    ("cc-by-sa-3.0", "by sa", r"(cc|creative commons) by sa 3 0"),
    ("cc-by-4.0", "cc", r"cc by 4 0"),
    ("cc-by-3.0", "cc", r"cc by 3 0"),
    ("public-domain", "domain", r"public domain"),
]
#: What stands before a name, the rule's priority, and how sure a detection is.
FORMS = [
    (r"spdx licen[cs]e identifier ", 7, 1.0),
    (r"licen[cs]ed under (the |an |a )?(terms of the )?", 6, 0.95),
    (r"(released|distributed|published|available) under (the |an |a )?(terms of the )?", 5, 0.95),
    (r"(subject to|governed by|in accordance with) (the )?(terms of the )?", 4, 0.9),
    (r"(permitted|provided|offered|covered) (by|under) (the )?", 3, 0.85),
    (r"(see|read|accept|under) the ", 2, 0.75),
    (r"", 1, 0.6),
]
#: Identifiers as SPDX lists them; they count after "SPDX-License-Identifier". "-only" and "-or-later" may follow.
SPDX = """
0BSD AFL-2.1 AFL-3.0 AGPL-1.0 AGPL-3.0 Apache-1.0 Apache-1.1 Apache-2.0 APSL-2.0 Artistic-1.0 Artistic-1.0-Perl Artistic-2.0
BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause BSD-2-Clause-Patent BSD-3-Clause BSD-3-Clause-Clear BSD-4-Clause BSL-1.0 BUSL-1.1
CC-BY-1.0 CC-BY-2.0 CC-BY-2.5 CC-BY-3.0 CC-BY-4.0 CC-BY-SA-1.0 CC-BY-SA-2.0 CC-BY-SA-2.5 CC-BY-SA-3.0 CC-BY-SA-4.0
CC-BY-NC-2.0 CC-BY-NC-2.5 CC-BY-NC-3.0 CC-BY-NC-4.0 CC-BY-ND-3.0 CC-BY-ND-4.0 CC-BY-NC-SA-2.0 CC-BY-NC-SA-2.5
CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0 CC-BY-NC-ND-2.0 CC-BY-NC-ND-2.5 CC-BY-NC-ND-3.0 CC-BY-NC-ND-4.0 CC0-1.0 CDDL-1.0 CDDL-1.1
CDLA-Permissive-1.0 CDLA-Permissive-2.0 CDLA-Sharing-1.0 CECILL-2.0 CECILL-2.1 CECILL-B CECILL-C CPAL-1.0 CPL-1.0 curl ECL-2.0
EFL-2.0 Elastic-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 FTL GFDL-1.1 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 HPND ICU IJG
IPL-1.0 ISC LGPL-2.0 LGPL-2.1 LGPL-3.0 Libpng LPL-1.02 LPPL-1.3c MIT MIT-0 MPL-1.0 MPL-1.1 MPL-2.0 MS-PL MS-RL MulanPSL-2.0
NCSA NPL-1.1 ODbL-1.0 ODC-By-1.0 OFL-1.0 OFL-1.1 OLDAP-2.8 OpenSSL OSL-2.1 OSL-3.0 PDDL-1.0 PHP-3.0 PHP-3.01 PostgreSQL
PSF-2.0 Python-2.0 QPL-1.0 Ruby SISSL Sleepycat SSPL-1.0 TCL Unicode-3.0 Unicode-DFS-2016 Unlicense UPL-1.0 Vim W3C WTFPL X11
Xnet Zend-2.0 Zlib ZPL-2.0 ZPL-2.1
""".split()
#: Short names as people write them: label, keyword, words.
SHORT_NAMES = [
    ("agpl-3.0", "agplv3", r"agplv3( 0)?"),
    ("agpl-3.0", "agpl", r"agpl( version | v ?| )3( 0)?"),
    ("lgpl-2.1", "lgplv2", r"lgplv2 1"),
    ("lgpl-2.1", "lgpl", r"lgpl( version | v ?| )2 1"),
    ("lgpl-3.0", "lgplv3", r"lgplv3( 0)?"),
    ("lgpl-3.0", "lgpl", r"lgpl( version | v ?| )3( 0)?"),
    ("gpl-2.0", "gplv2", r"gplv2( 0)?"),
    ("gpl-2.0", "gpl", r"gpl( version | v ?| )2( 0)?"),
    ("gpl-2.0", "gpl2", r"gpl2"),
    ("gpl-3.0", "gplv3", r"gplv3( 0)?"),
    ("gpl-3.0", "gpl", r"gpl( version | v ?| )3( 0)?"),
    ("gpl-3.0", "gpl3", r"gpl3"),
    ("apache-2.0", "apache", r"apache( v ?| )2 0"),
    ("apache-2.0", "asl", r"asl 2 0"),
    ("mpl-1.1", "mpl", r"mpl( version | v ?| )1 1"),
    ("mpl-2.0", "mpl", r"mpl( version | v ?| )2( 0)?"),
    ("mpl-2.0", "mplv2", r"mplv2( 0)?"),
    ("epl-1.0", "epl", r"epl( version | v ?| )1 0"),
    ("epl-2.0", "epl", r"epl( version | v ?| )2 0"),
    ("eupl-1.2", "eupl", r"eupl( version | v ?| )1 2"),
    ("cddl-1.0", "cddl", r"cddl( version | v ?| )1 0"),
    ("bsd-2-clause", "bsd", r"(2|two) clause bsd( licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"(3|three) clause bsd( licen[cs]e)?"),
    ("bsd-4-clause", "bsd", r"((4|four) clause|original) bsd( licen[cs]e)?"),
    ("mit", "mit", r"(licensed under|released under|under the) (the )?mit( x11)?(?= (or|and|x11|licen[cs]ed?|terms) )"),
    ("wtfpl", "wtfpl", r"wtfpl"),
]
#: What follows "Creative Commons Attribution" in the titles of its licences.
CREATIVE_COMMONS = {
    "cc-by": "",
    "cc-by-sa": " share ?alike",
    "cc-by-nd": " no ?deriv(ative)?s?( works)?",
    "cc-by-nc": " non ?commercial",
    "cc-by-nc-sa": " non ?commercial share ?alike",
    "cc-by-nc-nd": " non ?commercial no ?deriv(ative)?s?( works)?",
}
_GNU = r"redistribute it and or modify it under the terms of the gnu {} as published by the free software foundation either version {}"
#: Phrases of the licences' own texts and notices: label, keyword, words.
TEXTS = [
    ("mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsl-1.0", "hereby granted", r"permission is hereby granted free of charge to any person or organi[sz]ation obtaining a copy of the software"),
    ("isc", "hereby granted", r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "hereby granted", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", r"neither the name of ([^ ]+ ){1,15}may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("gpl-2.0", "redistribute", _GNU.format("general public licen[cs]e", "2")),
    ("gpl-3.0", "redistribute", _GNU.format("general public licen[cs]e", "3")),
    ("lgpl-2.1", "redistribute", _GNU.format("lesser general public licen[cs]e", "2 1")),
    ("lgpl-3.0", "redistribute", _GNU.format("lesser general public licen[cs]e", "3")),
    ("agpl-3.0", "redistribute", _GNU.format("affero general public licen[cs]e", "3")),
    ("apache-2.0", "applicable law", r"unless required by applicable law or agreed to in writing software distributed under the licen[cs]e is distributed on an as is basis"),
    ("mpl-2.0", "source code form", r"this source code form is subject to the terms of the mozilla public licen[cs]e v 2 0"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("cc0-1.0", "waived", r"waived all copyright and related or neighbou?ring rights"),
    ("wtfpl", "public license", r"do what the fuck you want to public license"),
    ("ofl-1.1", "font software", r"this font software is licensed under the sil open font licen[cs]e version 1 1"),
]
_NOT_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def all_rules() -> list[tuple[str, str, str, int, float]]:
    """Label, keyword, pattern, priority and certainty of every rule."""
    found = [(label, keyword, before + name, priority, sure) for label, keyword, name in NAMES for before, priority, sure in FORMS]
    spdx = r"spdx licen[cs]e identifier "
    for identifier in SPDX:
        label = identifier.lower()
        words = label.replace("-", " ").replace(".", " ") + "( only| or later)?"
        found.append((label, "spdx", spdx + words, 7, 1.0))
        # Further licences of an expression such as "MIT OR Apache-2.0".
        found.append((label, "spdx", rf"(?<= {spdx}[a-z0-9 ]{{1,60}} (or|and) ){words}", 7, 1.0))
    found += [(*rule, 1, 0.7) for rule in SHORT_NAMES]
    for label, title in CREATIVE_COMMONS.items():
        name = f"creative commons attribution{title}"
        found.append((label, "creative commons", f"{name}( licen[cs]e)?", 6, 0.9))
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            number = version.replace(".", " ")
            end = rf"( licen[cs]e)?( version | v ?| ){number}( international| unported| generic)?( public)?( licen[cs]e)?"
            found.append((f"{label}-{version}", "creative commons", name + end, 6, 0.95))
    return found + [(*rule, 6, 0.95) for rule in TEXTS]


def bound(value: F.Column, use) -> F.Column:
    """``use`` applied to a value that is computed once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def word_line(text: F.Column) -> F.Column:
    """The words of a text with one blank between them."""
    return F.trim(F.regexp_replace(text, _NOT_WORDS, " "))


def rules() -> F.Column:
    """All rules by keyword, as a constant array."""
    by_keyword: dict[str, list[F.Column]] = {}
    for n, (label, keyword, pattern, priority, certainty) in enumerate(all_rules()):
        by_keyword.setdefault(keyword, []).append(F.struct(
            F.lit(n).alias("n"), F.lit(label).alias("label"), F.lit(f" {pattern}(?= )").alias("pattern"),
            F.lit(priority).alias("priority"), F.lit(certainty).alias("certainty"),
        ))
    return F.array(*[F.struct(F.lit(f" {k} ").alias("keyword"), F.array(*own).alias("rules")) for k, own in by_keyword.items()])


def detections(line: F.Column) -> F.Column:
    """Where each rule whose keyword occurs matches; ``line`` has a blank at both ends."""

    def places(rule: F.Column) -> F.Column:
        found = F.regexp_extract_all(line, rule["pattern"], F.lit(0))
        between = F.split(line, rule["pattern"], -1)
        # A match starts after all text between and all matches before it.
        start = lambda i: F.length(F.array_join(F.slice(between, 1, i + 1), "")) + F.length(F.array_join(F.slice(found, 1, i), ""))
        return F.transform(
            found,
            lambda match, i: F.struct(
                rule["n"].alias("n"), rule["label"].alias("label"), rule["priority"].alias("priority"),
                rule["certainty"].alias("certainty"), start(i).alias("start"), (start(i) + F.length(match)).alias("end"),
            ),
        )

    return F.flatten(F.transform(F.flatten(F.filter(rules(), lambda k: F.contains(line, k["keyword"]))["rules"]), places))


def not_contained(found: F.Column) -> F.Column:
    """Detections that do not lie within another one of at least their priority."""

    def covers(a: F.Column, b: F.Column) -> F.Column:
        longer = a["end"] - a["start"] > b["end"] - b["start"]
        first = (a["priority"] > b["priority"]) | longer | (a["n"] < b["n"])
        return (a["n"] != b["n"]) & (a["start"] <= b["start"]) & (a["end"] >= b["end"]) & (a["priority"] >= b["priority"]) & first

    return F.filter(found, lambda b: ~F.exists(found, lambda a: covers(a, b)))


def phrase_places(phrase: str):
    """A function from an array of words to the numbers of those at which the phrase starts."""
    first, *rest = phrase.split()

    def places(words: F.Column) -> F.Column:
        def here(i: F.Column) -> F.Column:
            out = F.get(words, i) == first
            for k, part in enumerate(rest, 1):
                out = out & (F.get(words, i + k) == part)
            return F.coalesce(out, F.lit(False))

        return F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)

    return places


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document its words, the base phrases' places and labels, all labels, the detections and a score."""
    keywords = sorted({rule[1] for rule in all_rules()} | set(PHRASES))
    lines = id_and_text(docs).select("doc_id", word_line(F.col("text")).alias("line"))
    n_words = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    counted = lines.select(
        "doc_id",
        F.when(F.col("line") == "", 0).otherwise(n_words).cast("long").alias("n_words"),
        # Documents without any keyword have nothing to detect.
        F.when(F.concat(F.lit(" "), F.lower("line"), F.lit(" ")).rlike(f" ({'|'.join(keywords)}) "), F.translate("line", _UPPER, _LOWER)).alias("line"),
    )
    padded = F.concat(F.lit(" "), "line", F.lit(" "))
    phrases = F.array(*[
        F.struct(F.lit(label).alias("label"), F.when(F.contains(padded, F.lit(f" {phrase} ")), bound(F.split("line", " "), phrase_places(phrase))).alias("at"))
        for phrase, label in PHRASES.items()
    ])
    found = counted.select(
        "doc_id", "n_words",
        F.when(F.col("line").isNotNull(), F.filter(phrases, lambda p: p["at"].isNotNull())).alias("base"),
        F.when(F.col("line").isNotNull(), bound(padded, detections)).alias("found"),
    )
    kept = found.select("doc_id", "n_words", "base", F.flatten("base.at").alias("at"), not_contained(F.col("found")).alias("found"))
    none = F.array().cast("array<string>")
    base_labels = F.coalesce("base.label", none)
    labels = F.array_union(base_labels, F.coalesce("found.label", none))
    return kept.select(
        "doc_id",
        "n_words",
        F.coalesce(F.when(F.size("at") > 0, F.size("at")), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("at").cast("long").alias("first_word"),
        F.array_max("at").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base_labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.greatest(
            F.coalesce(F.array_max("found.certainty"), F.lit(0.0)), F.when(F.size("at") > 0, 0.5).otherwise(0.0)
        ).cast("double").alias("score"),
        F.coalesce("found", F.array().cast(found.schema["found"].dataType)).alias("detections"),
    )


def license_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(read_documents(spark, source_dir)).drop("detections")
