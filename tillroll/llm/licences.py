"""Licence scans: known sentences first, then rules over their order.

Sentences are normalised to lower-case words and figures. Each known phrase in them gives
an identifier; rules are tried in order against the identifiers of a document and take
what they match, so a general rule never repeats a specific one. All of it is DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Identifier and phrase of known licence sentences, normalised.
SENTENCES = (
    ("apache2-under", "licensed under the apache license version 2.0"),
    ("apache2-title", "apache license version 2.0 january 2004"),
    ("as-is-basis", "distributed on an as is basis without warranties or conditions of any kind"),
    ("mit-under", "released under the mit license"),
    ("mit-under", "licensed under the mit license"),
    ("mit-title", "mit license"),
    ("mit-grant", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("notice-kept", "the above copyright notice and this permission notice shall be included in all copies"),
    ("no-warranty", "the software is provided as is without warranty of any kind"),
    ("isc-grant", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("isc-grant", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted"),
    ("isc-warranty", "the software is provided as is and the author disclaims all warranties"),
    ("bsd-grant", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-source", "redistributions of source code must retain the above copyright notice"),
    ("bsd-binary", "redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-names", "may be used to endorse or promote products derived from this software"),
    ("bsd-warranty", "this software is provided by the copyright holders and contributors as is"),
    ("agpl3", "gnu affero general public license version 3"),
    ("lgpl3", "gnu lesser general public license version 3"),
    ("lgpl21", "gnu lesser general public license version 2.1"),
    ("gpl3", "gnu general public license version 3"),
    ("gpl2", "gnu general public license version 2"),
    ("gpl-free", "redistribute it and or modify it under the terms of the gnu general public license"),
    ("agpl-free", "redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("lgpl-free", "redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("version3", "version 3 of the license"),
    ("version3", "version 3.0 of the license"),
    ("version3", "either version 3 or"),
    ("version21", "version 2.1 of the license"),
    ("version21", "either version 2.1 or"),
    ("version2", "version 2 of the license"),
    ("version2", "version 2.0 of the license"),
    ("version2", "either version 2 or"),
    ("version1", "version 1 of the license"),
    ("version1", "either version 1 or"),
    ("gplv3", "gplv3"),
    ("gplv2", "gplv2"),
    ("agplv3", "agplv3"),
    ("lgplv3", "lgplv3"),
    ("any-later", "or at your option any later version"),
    ("mpl2", "subject to the terms of the mozilla public license v. 2.0"),
    ("mpl2", "mozilla public license version 2.0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc0", "cc0 1.0 universal"),
    ("cc-by-nc4", "cc by nc 4.0"),
    ("cc-by-sa4", "cc by sa 4.0"),
    ("cc-by4", "cc by 4.0"),
    ("cc-by-sa4", "creative commons attribution sharealike 4.0"),
    ("cc-by-nc4", "creative commons attribution noncommercial 4.0"),
    ("cc-by4", "creative commons attribution 4.0"),
)

#: Licence and the identifiers that prove it, in the order in which the rules are tried.
RULES = (
    ("GPL-3.0-or-later", "gpl-free version3 any-later|(gpl-free )?gpl3 any-later"),
    ("GPL-2.0-or-later", "gpl-free version2 any-later|(gpl-free )?gpl2 any-later"),
    ("GPL-1.0-or-later", "gpl-free version1 any-later"),
    ("AGPL-3.0-or-later", "agpl-free version3 any-later|(agpl-free )?agpl3 any-later"),
    ("LGPL-3.0-or-later", "lgpl-free version3 any-later|(lgpl-free )?lgpl3 any-later"),
    ("LGPL-2.1-or-later", "lgpl-free version21 any-later|(lgpl-free )?lgpl21 any-later"),
    ("AGPL-3.0", "agpl3|agpl-free version3|agplv3 gplv3"),
    ("LGPL-3.0", "lgpl3|lgpl-free version3|lgplv3 gplv3"),
    ("LGPL-2.1", "lgpl21|lgpl-free version21"),
    ("GPL-3.0", "gpl3|gpl-free version3|gplv3"),
    ("GPL-2.0", "gpl2|gpl-free version2|gplv2"),
    ("GPL-1.0", "gpl-free version1"),
    ("Apache-2.0", "apache2-(under|title)( as-is-basis)?"),
    ("MIT", "(mit-title )?mit-grant notice-kept( no-warranty)?|mit-under( mit-title)?|mit-title"),
    ("ISC", "isc-grant( isc-warranty)?"),
    ("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-names( bsd-warranty)?"),
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary( bsd-warranty)?"),
    ("MPL-2.0", "mpl2"),
    ("Unlicense", "unlicense( no-warranty)?"),
    ("CC0-1.0", "cc0"),
    ("CC-BY-SA-4.0", "cc-by-sa4"),
    ("CC-BY-NC-4.0", "cc-by-nc4"),
    ("CC-BY-4.0", "cc-by4"),
)

def _tag(licence: str) -> str:
    return f"tag-{licence.lower()}"


#: Tags such as ``SPDX-License-Identifier: MIT``; of an expression with several licences the first counts.
TAGS = tuple((_tag(licence), f"spdx license identifier {licence.lower().replace('-', ' ')}") for licence, _ in RULES)
#: The tag of a version is also the beginning of the tag for later versions.
TAG_RULES = tuple((licence, f"({_tag(licence.removesuffix('-or-later'))} )?{_tag(licence)}" if licence.endswith("-or-later") else _tag(licence)) for licence, _ in RULES)

#: Every text with a known phrase has one of these, in lower case and before signs are taken out.
NEAR = r"licen[cs]e|gplv|either[^a-z0-9]+version|permission|redistribut|endorse|cc0|(as[^a-z0-9]+is|any[^a-z0-9]+later|public[^a-z0-9]+domain|creative[^a-z0-9]+commons|cc[^a-z0-9]+by)\b"
#: Every known phrase has one of these.
ANCHOR = "licen[cs]e|gplv|permi|redistribut|provided as is|provided by the|as is|version [123]|creative commons|cc0|cc by|public domain|option|endorse"
#: The "v." before a version number ends no sentence.
SENTENCE_END = r"(?<=[.!?;])(?<!\b[Vv]\.)\s+|\n\s*\n"


def _literal(rows: tuple[tuple[str, str], ...], first: str, second: str) -> Column:
    return F.array(*(F.struct(F.lit(a).alias(first), F.lit(b).alias(second)) for a, b in rows))


def _identifiers(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in text order."""
    words = F.transform(F.split(F.regexp_replace(text, r'["“”()*/#,|&$%<>-]+', " "), SENTENCE_END), lambda s: F.trim(
        F.regexp_replace(F.regexp_replace(F.regexp_replace(F.lower(s), "licence", "license"), r"[^a-z0-9.]+", " "), r"\.(?![0-9])(?! 2\.0)", "")))
    near = F.filter(words, lambda s: s.rlike(ANCHOR))
    known = _literal(SENTENCES + TAGS, "id", "phrase")

    def ids(sentence: Column) -> Column:
        placed = F.transform(known, lambda k: F.struct(F.instr(sentence, k["phrase"]).alias("at"), k["id"].alias("id")))
        return F.transform(F.array_sort(F.filter(placed, lambda p: p["at"] > 0)), lambda p: p["id"])

    return F.flatten(F.transform(near, ids))


def _licences(identifiers: Column) -> Column:
    """Licences whose rules match the identifiers; each match is taken out before the next rule."""
    start = F.struct(F.array_join(identifiers, " ").alias("left"), F.array().cast("array<string>").alias("found"))

    def step(state: Column, rule: Column) -> Column:
        pattern = F.concat(F.lit("(?<![a-z0-9.-])("), rule["pattern"], F.lit(")(?![a-z0-9.-])"))
        hit = F.regexp_like(state["left"], pattern)
        return F.when(hit, F.struct(F.regexp_replace(state["left"], pattern, F.lit(";")).alias("left"), F.array_append(state["found"], rule["licence"]).alias("found"))).otherwise(state)

    return F.aggregate(_literal(tuple((licence, f"{tag}|{rule}") for (licence, rule), (_, tag) in zip(RULES, TAG_RULES)), "licence", "pattern"), start, step, lambda state: state["found"])


def licences(docs: DataFrame) -> DataFrame:
    """doc_id, the licences found in the whole text and the sentences that prove them.

    Both arrays are empty for a null text or one without a known sentence. A licence is
    listed once however often it occurs; sentences without a matching rule stay visible
    in ``sentences``.
    """
    none = F.array().cast("array<string>")
    near = F.lower("text").rlike(NEAR)
    marked = docs.select("doc_id", F.when(near, _identifiers(F.col("text"))).otherwise(none).alias("sentences"))
    return marked.select("doc_id", F.when(F.size("sentences") > 0, _licences(F.col("sentences"))).otherwise(none).alias("licences"), "sentences")
