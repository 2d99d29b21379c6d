"""Recognise licences by their sentences.

Each sentence of a text is normalised and looked up among known licence
sentences. The identifiers found, in order, are matched against rules: a
licence is declared where a rule's sentences follow each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Known sentences, as patterns over normalised text. Words are in lower case, without punctuation.
SENTENCES = {
    "mit-notice": r"(?:(?:this|the) (?:work|software|project|code|file) is )?(?:released|licensed|distributed|available) under the (?:terms of the )?mit licen[sc]e(?: and .{1,200})?|mit licensed",
    "apache-2-notice": r"(?:this (?:work|software|project|code|file) is )?licensed under the apache licen[sc]e version 2 0(?: the licen[sc]e)?",
    "apache-2-title": r"apache licen[sc]e version 2 0 january 2004(?: http.{1,80})?",
    "apache-2-comply": r"you may not use this file except in compliance with the licen[sc]e",
    "gpl-3-notice": r"(?:this (?:work|program|software|project|code|file) is )?(?:released|licensed|distributed) under the (?:terms of the )?gnu general public licen[sc]e version 3(?: 0)?",
    "gpl-2-notice": r"(?:this (?:work|program|software|project|code|file) is )?(?:released|licensed|distributed) under the (?:terms of the )?gnu general public licen[sc]e version 2(?: 0)?",
    "gpl-free-software": r"this program is free software you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e as published by the free software foundation either version (?P<version>[23]) of the licen[sc]e or at your option any later version",
    "agpl-free-software": r"this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public licen[sc]e as published by the free software foundation either version 3 of the licen[sc]e or at your option any later version",
    "gpl-no-warranty": r"this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    "lgpl-free-software": r"this (?:library|program|software) is free software you can redistribute it and or modify it under the terms of the gnu lesser general public licen[sc]e as published by the free software foundation either version (?:2 1|3) of the licen[sc]e or at your option any later version",
    "lgpl-notice": r"(?:this (?:work|library|software|project|code|file) is )?(?:released|licensed|distributed) under the (?:terms of the )?gnu lesser general public licen[sc]e version (?:2 1|3)(?: 0)?",
    "mpl-2-notice": r"this source code form is subject to the terms of the mozilla public licen[sc]e v 2 0",
    "bsd-redistribution": r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment",
    "as-is": r"(?:the|this) software is provided (?:by .{1,80} )?as is .{0,400}",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files .{0,400}",
    "mit-condition": r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "isc-grant": r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted .{0,200}",
    "epl-notice": r"(?:this program and the accompanying materials are )?made available under the terms of the eclipse public licen[sc]e (?:version |v ?)?(?P<eclipse>[12] 0)(?: .{1,200})?",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    "cc-notice": r"(?:this (?:work|text|page|article|content) is )?licensed under (?:a |the )?(?:cc|creative commons) (?P<terms>by(?: nc)?(?: sa| nd)?|attribution(?: non ?commercial)?(?: share ?alike| no ?deriv(?:ative)?s)?|zero|0)(?: (?P<number>[1-4] 0))?(?: international| unported)?(?: licen[sc]e)?",
    "spdx": r"spdx licen[sc]e identifier (?P<id>[a-z0-9 ]{2,40})",
}
#: Sentences that must follow each other, with other sentences between them at most; longer rules first.
RULES = [
    (("mit-grant", "mit-condition", "as-is"), "MIT"),
    (("isc-grant", "as-is"), "ISC"),
    (("bsd-redistribution", "bsd-advertising", "as-is"), "BSD"),
    (("bsd-redistribution", "as-is"), "BSD"),
    (("gpl-free-software", "gpl-no-warranty"), "GPL"),
    (("apache-2-notice", "apache-2-comply"), "Apache-2.0"),
    (("gpl-free-software",), "GPL"),
    (("agpl-free-software", "gpl-no-warranty"), "AGPL-3.0-or-later"),
    (("agpl-free-software",), "AGPL-3.0-or-later"),
    (("as-is", "zlib-grant"), "Zlib"),
    (("zlib-grant",), "Zlib"),
    (("unlicense",), "Unlicense"),
    (("epl-notice",), "EPL"),
    (("apache-2-title",), "Apache-2.0"),
    (("mit-grant",), "MIT"),
    (("mit-notice",), "MIT"),
    (("apache-2-notice",), "Apache-2.0"),
    (("gpl-3-notice",), "GPL-3.0"),
    (("gpl-2-notice",), "GPL-2.0"),
    (("lgpl-free-software",), "LGPL"),
    (("lgpl-notice",), "LGPL"),
    (("mpl-2-notice",), "MPL-2.0"),
    (("cc-notice",), "CC"),
    (("spdx",), "SPDX"),
]
#: How many unknown sentences may stand between two of a rule; the bare number of a clause is none.
GAP = 3
#: Every known sentence has one of these.
HINT = re.compile(r"licen[sc]e|permission|redistribut|without\s+any\s+warranty|as[\s-]+is|advertising|public\s+domain", re.IGNORECASE)
#: A sentence ends at a stop before white space, or at an empty line or a line that ends with one.
SENTENCE_END = re.compile(r"(?<=[.!?:;])\s+|\n\s*\n")
#: Behind these a known sentence may go on, over so many further stops at most.
GOES_ON, MOST_STOPS = re.compile(r"[:;]|\bv\.", re.IGNORECASE), 3
CLAUSE_NUMBER = re.compile(r"\W*(?:\d{1,2}|[a-z])[.):]*\W*", re.IGNORECASE)
#: The expression behind an SPDX tag, as written.
SPDX_ID = re.compile(r"identifier\W*?(\(*[\w.+-]*[\w+]\)*(?:\s+(?:AND|OR|WITH)\s+\(*[\w.+-]*[\w+]\)*)*)", re.IGNORECASE)
#: The written-out terms of Creative Commons licences and their short forms.
CC_TERMS = {"attribution": "by", "non ?commercial": "nc", "share ?alike": "sa", "no ?deriv(?:ative)?s": "nd"}
NOT_WORD = re.compile(r"[^a-z0-9]+")
KNOWN = re.compile("|".join(f"(?P<{name.replace('-', '_')}>{re.sub(r'[(][?]P<[a-z]+>', '(', p)})" for name, p in SENTENCES.items()))


class Known(NamedTuple):
    """A known sentence: its number in the text, its first and last place among what counts for GAP, and its words."""

    number: int
    first: int
    last: int
    name: str
    written: str
    plain: str


def known_sentences(text: str) -> list[Known]:
    """Every known sentence of a text, in order."""
    ends = [(m.start(), m.end()) for m in SENTENCE_END.finditer(text)]
    spans = list(zip([0, *(end for _, end in ends)], [*(start for start, _ in ends), len(text)]))
    places, place = [], -1
    for start, end in spans:
        place += not CLAUSE_NUMBER.fullmatch(text, start, end)
        places.append(place)
    found = []
    for number in range(len(spans)):
        for last, written in _readings(text, spans, number):
            plain = NOT_WORD.sub(" ", written.lower()).strip()
            if match := KNOWN.fullmatch(plain):
                name = next(n for n, v in match.groupdict().items() if v is not None).replace("_", "-")
                found.append(Known(number, places[number], places[last], name, written, plain))
                break
    return found


def _readings(text: str, spans: list[tuple[int, int]], number: int) -> Iterator[tuple[int, str]]:
    """What may be a known sentence from this one on, with the number of its last part.

    That is the sentence, each of its lines, and where it goes on behind its
    last mark, the longer sentence and the line that holds the mark.
    """
    start, end = spans[number]
    if HINT.search(text, start, end):
        yield number, text[start:end]
        if "\n" in text[start:end]:
            yield from ((number, line) for line in text[start:end].split("\n"))
    for last in range(number + 1, min(number + 1 + MOST_STOPS, len(spans))):
        stop = spans[last - 1][1]
        if not GOES_ON.fullmatch(text, max(start, stop - (2 if text[stop - 1 : stop] == "." else 1)), stop):
            break
        if HINT.search(text, start, spans[last][1]):
            yield last, text[start : spans[last][1]]
            line_end = text.find("\n", stop, spans[last][1])
            if line_end >= 0 or "\n" in text[start:stop]:
                yield last, text[max(start, text.rfind("\n", start, stop) + 1) : line_end if line_end >= 0 else spans[last][1]]


def declared_licences(text: str | None) -> list[dict]:
    """The licences that a text declares, in order; a sentence counts for one licence only."""
    found = known_sentences(text or "") if HINT.search(text or "") else []
    licences, at = [], 0
    while at < len(found):
        for names, licence in RULES:
            part = found[at : at + len(names)]
            near = all(b.first - a.last <= GAP + 1 for a, b in zip(part, part[1:]))
            if near and tuple(p.name for p in part) == names:
                licences.append({"licence": _named(licence, part[0]), "sentence": part[0].number, "rule": " ".join(names)})
                at += len(names)
                break
        else:
            at += 1
    return licences


def _named(licence: str, sentence: Known) -> str:
    """Complete the names of licences whose version or terms stand in the sentence."""
    said = {k: v for k, v in re.fullmatch(SENTENCES[sentence.name], sentence.plain).groupdict().items() if v}
    if "version" in said:
        return f"GPL-{said['version']}.0-or-later"
    if "eclipse" in said:
        return f"EPL-{said['eclipse'].replace(' ', '.')}"
    if "terms" in said:
        for words, short in CC_TERMS.items():
            said["terms"] = re.sub(words, short, said["terms"])
        terms = "CC0" if said["terms"] in ("0", "zero") else "CC-" + said["terms"].upper().replace(" ", "-")
        return terms + ("-" + said["number"].replace(" ", ".") if "number" in said else "")
    if "id" in said:
        return " ".join(SPDX_ID.search(sentence.written)[1].split())
    return licence


def with_licences(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``licences`` to every row: licence name, number of its first sentence and the rule met.

    NULL and empty texts have none. The same licence declared twice is listed
    twice. Other columns are kept; one called licences is replaced.
    """
    kept = docs.drop("licences")
    empty = F.array().cast("array<struct<licence:string,sentence:int,rule:string>>")
    result = kept.withColumn("licences", empty)
    return result.mapInArrow(partial(_scan, column=text_column), result.schema)


def _scan(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [declared_licences(text.as_py()) for text in batch.column(column)]
        at = batch.schema.get_field_index("licences")
        yield batch.set_column(at, "licences", pa.array(found, batch.schema.field(at).type))
