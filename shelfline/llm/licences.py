"""Recognise software and content licences from their sentences, in Spark expressions only."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a notice names what it licenses.
_STATED = "{{this|the} {project|software|work|program|library|package|module|file|code} is|} {licensed|released|distributed|available} under {the terms of|}"
#: GNU licences: identifier, name, version, date of the full text, and the licence's name in results.
_GNU = [
    ("gpl3", "general", "3", "29 june 2007", "GPL-3.0"),
    ("gpl2", "general", "2", "june 1991", "GPL-2.0"),
    ("lgpl3", "lesser general", "3", "29 june 2007", "LGPL-3.0"),
    ("lgpl21", "lesser general", "2.1", "february 1999", "LGPL-2.1"),
    ("lgpl2", "{library|lesser} general", "2", "june 1991", "LGPL-2.0"),
    ("agpl3", "affero general", "3", "19 november 2007", "AGPL-3.0"),
]
#: Creative Commons licences by their short and long names, and their versions.
_CC = {
    "by": "attribution", "by-sa": "attribution sharealike", "by-nc": "attribution noncommercial", "by-nd": "attribution {noderivatives|noderivs}",
    "by-nc-sa": "attribution noncommercial sharealike", "by-nc-nd": "attribution noncommercial {noderivatives|noderivs}",
}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _gnu_sentences(mark: str, name: str, version: str, date: str) -> dict[str, str]:
    licence, later = f"gnu {name} public license", "{or {at your option|} any later version|}"
    terms = "{this {program|library|software|file|package} is free software|} you {can|may} redistribute it and/or modify it under the terms {and conditions|} of"
    return {
        f"{terms} the {licence} as published by the free software foundation {{either|}} version {version} {{of the license|}} {later}": f"{mark}-notice",
        f"{terms} {{version {version} of the {licence}|the {licence} version {version}}} {later} as published by the free software foundation": f"{mark}-notice",
        f"{_STATED} the {licence} {{version|v|}} {{{version}|v{version}}} {{only|{later}}}": f"{mark}-grant",
        f"{licence} version {version} {date}": f"{mark}-title",
    }


#: Sentences that announce a licence, and their identifiers; where several fit, the first counts.
#: ``{a|b|}`` is one of a, b and nothing; ``*`` is a name of up to 20 words.
SENTENCES = {
    f'{_STATED} the apache license {{version|v|}} {{2.0|v2.0}} {{(the "license")|}}': "apache-grant",
    "you may not use this file except in compliance with the license": "apache-comply",
    "you may obtain a copy of the license at": "apache-copy",
    'unless required by applicable law or agreed to in writing, software distributed under the license is distributed on an "as is" basis, '
    "without warranties or conditions of any kind, either express or implied": "apache-as-is",
    "apache license version 2.0 january 2004": "apache-title",
    f"{_STATED} the mit license": "mit-grant",
    "{{the|} mit license {(mit)|}|} permission is hereby granted, free of charge, to any person obtaining a copy of this software {and associated documentation files "
    '(the "software"), to deal in the software without restriction, including without limitation the rights to use, copy, modify, merge, '
    "publish, distribute, sublicense, and/or sell copies of the software, and to permit persons to whom the software is furnished to do so, "
    "subject to the following conditions|}": "mit-permission",
    "the above copyright notice and this permission notice {(including the next paragraph)|} shall be included in all copies or substantial "
    "portions of the software": "mit-notice",
    'the software is provided "as is", without warranty of any kind {express or implied, including but not limited to the warranties of '
    "merchantability, fitness for a particular purpose {,|and} noninfringement|express or implied, including but not limited to the warranties "
    "of merchantability, fitness for a particular purpose, title and non-infringement|}": "as-is",
    "{this {code|software} is derived from software contributed to * by *|} redistribution and use in source and binary forms, with or without "
    "modification, are permitted {provided that the following conditions are met|}": "bsd-permission",
    "redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution": "bsd-binary",
    "neither the name of * nor the names of {its|the} contributors may be used to endorse or promote products derived from this software "
    "without specific prior written permission": "bsd-names",
    f"{_STATED} {{the|a|}} {{new|modified|simplified|2-clause|3-clause|}} bsd {{2-clause|3-clause|}} license": "bsd-grant",
    "permission to use, copy, modify, {and/or|and} distribute this software for any purpose with or without fee is hereby granted, provided "
    "that the above copyright notice and this permission notice appear in all copies": "isc-permission",
    "permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
    "redistribute it freely, subject to the following restrictions": "zlib-permission",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this source code form is subject to the terms of the mozilla public license, v. 2.0": "mpl-notice",
    "mozilla public license version 2.0": "mpl-title",
    **{sentence: mark for *gnu, _ in _GNU for sentence, mark in _gnu_sentences(*gnu).items()},
    "this program is free software": "gpl-free",
    **{f"{_STATED} {{the|a|}} {{cc {short}|creative commons {name}}} {version} {{international|unported|generic|united states|}} {{public|}} {{license|}}": f"cc-{short}-{version}"
       for short, name in _CC.items() for version in _CC_VERSIONS},
    f"{_STATED} {{the|a|}} {{cc0|creative commons {{cc0|zero}}}} {{1.0|}} {{universal|}} {{public domain dedication|}} {{license|}}": "cc0",
    "cc0 1.0 universal": "cc0",
    "to the extent possible under law, * {has|have} waived all copyright and related or neighboring rights to *": "cc0",
    f"{_STATED} the boost software license {{version|}} 1.0": "boost",
    "boost software license version 1.0 august 17th, 2003": "boost",
    'permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation '
    'covered by this license (the "software") to use, reproduce, display, distribute, execute, and transmit the software, and to prepare derivative '
    "works of the software, and to permit third-parties to whom the software is furnished to do so, all subject to the following": "boost",
    **{f"{{{{this program and the accompanying materials are made available under the terms of|{_STATED}}} the|}} eclipse public license {{version|v|}} "
       f"{{{version}|v{version}}} {{{{which {{accompanies this distribution, and|}}|and}} is available at *|}}": f"epl-{version}" for version in ("1.0", "2.0")},
    **{f"spdx-license-identifier: {name} {{with *|}}": mark for name, mark in {
        "apache-2.0": "apache-grant", "mit": "mit-grant", "{bsd-2-clause|bsd-3-clause}": "bsd-grant", "isc": "isc-grant", "zlib": "zlib-grant",
        "mpl-2.0": "mpl-grant", "unlicense": "unlicense", "cc0-1.0": "cc0", "bsl-1.0": "boost", "epl-1.0": "epl-1.0", "epl-2.0": "epl-2.0",
        **{f"cc-{short}-{version}": f"cc-{short}-{version}" for short in _CC for version in _CC_VERSIONS},
        **{f"{name} {{only|or-later|}}": f"{mark}-grant" for mark, *_, name in _GNU}}.items()},
    "all rights reserved": "reserved",
}
#: Software licences by the sentences that must follow one another; longer, more specific rules come first.
_SOFTWARE = [
    ("Apache-2.0", ("apache-grant", "apache-comply", "apache-copy")),
    ("Apache-2.0", ("apache-grant", "apache-comply")),
    ("Apache-2.0", ("apache-grant",)),
    ("Apache-2.0", ("apache-title",)),
    ("MIT", ("mit-grant", "mit-permission", "as-is")),
    ("MIT", ("mit-permission", "as-is")),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-permission",)),
    *[(name, sentences) for mark, *_, name in _GNU
      for sentences in (("gpl-free", f"{mark}-notice"), ("gpl-free", f"{mark}-grant"), (f"{mark}-notice",), (f"{mark}-grant",), (f"{mark}-title",))],
    ("BSD", ("bsd-permission",)),
    ("BSD", ("bsd-grant",)),
    *[(name, (f"{mark}-{kind}",)) for name, mark, kinds in (
        ("ISC", "isc", ("permission", "grant")), ("Zlib", "zlib", ("permission", "grant")), ("MPL-2.0", "mpl", ("notice", "grant", "title"))) for kind in kinds],
    *[(name, (mark,)) for name, mark in (("Unlicense", "unlicense"), ("BSL-1.0", "boost"), ("EPL-1.0", "epl-1.0"), ("EPL-2.0", "epl-2.0"))],
]
#: All rules. Rights reserved in the copyright line above a software licence are part of its notice.
RULES = [
    *[(name, ids) for name, rule in _SOFTWARE for ids in (("reserved", *rule), rule)],
    *[(f"CC-{short.upper()}-{version}", (f"cc-{short}-{version}",)) for short in _CC for version in _CC_VERSIONS],
    ("CC0-1.0", ("cc0",)),
    ("Proprietary", ("reserved",)),
]


def sentences(text: Column) -> Column:
    """The words of lower-case ``text``, each with a blank after it, or a line end where a line or sentence ends.

    Punctuation goes, and with it the comment marks of source code.
    """
    ended = F.regexp_replace(text, r"""[.!?:;]+["')\]]*(?=\s|\z)|\r|\n[ \t]*(?:dnl|rem)(?=\s)""", "\n")
    words = F.regexp_replace(ended, r"[^\p{L}\p{N}\n]+", " ")
    return F.regexp_replace(F.concat(F.lit("\n"), words, F.lit("\n")), r" ?\n[ \n]*", "\n")


def each_identifier(text: Column) -> Column:
    """Lower-case ``text`` with every licence of an SPDX expression on a line of its own."""
    mark = "spdx-license-identifier:"
    return F.when(F.contains(text, F.lit(mark)), F.regexp_replace(text, rf"(?<={mark}[^\n]{{0,200}})[ \t)]+(?:or|and)[ \t(]+", f"\n{mark} ")).otherwise(text)


def _pattern(sentence: str) -> str:
    """A regular expression for a known sentence in what ``sentences`` returns."""
    signs = {"{": "(?:", "}": ")", "|": "|", "*": r"(?:[^ \n]++[ \n]){1,20}?"}
    return "".join(signs.get(x, rf"{x}[ \n]") for x in re.findall(r"[{}|*]|[^\W_]+", sentence.lower()))


def _needed(sentence: str) -> str:
    """The longest word that a known sentence can't do without."""
    while (shorter := re.sub(r"\{[^{}]*\}", " ", sentence)) != sentence:
        sentence = shorter
    return max(re.findall(r"[^\W_]+", sentence.lower()), key=len, default="")


def find_licences(docs: DataFrame, text_col: str = "text", known: dict[str, str] | None = None,
                  rules: list[tuple[str, tuple[str, ...]]] | None = None) -> DataFrame:
    """Append licence_sentences (identifiers in text order) and licences (names, distinct, in rule order).

    ``known`` maps sentences to identifiers, in the notation of ``SENTENCES``. A
    known sentence must begin and end where a line or sentence does; it may be
    wrapped over lines and stand in comments, and case and punctuation don't
    matter. ``rules`` are tried in order, and sentences that one rule has used
    are no longer seen by later ones. A rule's sentences must follow one another
    with nothing but copyright lines between; repeats count once. Both
    parameters become part of the expression, so keep them to some hundred
    entries. Null and empty texts have empty arrays. Columns with these names
    are replaced. Texts are scanned where they are, without a shuffle.
    """
    known, rules = known or SENTENCES, rules or RULES
    by_mark: dict[str, list[str]] = {}
    for sentence, mark in known.items():
        by_mark.setdefault(mark, []).append(_pattern(sentence))
    whole = r"(?<=\n)(?:" + "|".join(map(_pattern, known)) + r")(?<=\n)"
    text = each_identifier(F.replace(F.lower(F.col(text_col)), F.lit("licence"), F.lit("license")))

    def name(found: Column) -> Column:
        return F.coalesce(*[F.when(found.rlike(rf"\A(?:{'|'.join(p)})\z"), F.lit(mark)) for mark, p in by_mark.items()])

    def marks(line: Column) -> Column:
        gaps = F.transform(F.split(F.regexp_replace(line, whole, "|"), r"\|", -1), lambda gap: F.when(gap.rlike(r"\A\n?(?:(?:copyright|c) [^\n]*\n(?:inc\n|ltd\n)?)*+\z"), "").otherwise("-"))
        found = F.transform(F.regexp_extract_all(line, F.lit(whole), F.lit(0)), name)
        return F.filter(F.flatten(F.zip_with(gaps, found, lambda gap, mark: F.array(gap, mark))), lambda m: m != "")

    # Most texts hold no word that a known sentence needs, which is cheap to see.
    some = text.rlike("|".join(sorted({_needed(s) for s in known})))
    out = docs.drop("licence_sentences", "licences").withColumn("_marks", F.coalesce(
        F.when(some, F.transform(F.array(sentences(text)), marks)[0]), F.array().cast("array<string>")))
    out = out.withColumn("licence_sentences", F.filter("_marks", lambda m: m != "-"))

    def use(state: Column, rule: Column) -> Column:
        hit = F.contains(state.left, rule["ids"])
        return F.struct(F.when(hit, F.replace(state.left, rule["ids"], F.lit("|-|"))).otherwise(state.left).alias("left"),
                        F.when(hit, F.array_union(state.names, F.array(rule["name"]))).otherwise(state.names).alias("names"))

    # Each mark stands between bars of its own, so that neighbours don't share one.
    listed = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f"|{i}|" for i in ids)).alias("ids")) for name, ids in rules])
    joined = F.regexp_replace(F.concat(F.lit("|"), F.array_join("_marks", "||"), F.lit("|")), r"(\|[^|]+\|)\1+", "$1")
    start = F.struct(joined.alias("left"), F.array().cast("array<string>").alias("names"))
    names = F.when(F.size("licence_sentences") > 0, F.aggregate(listed, start, use, lambda s: s.names))
    return out.withColumn("licences", F.coalesce(names, F.array().cast("array<string>"))).drop("_marks")
