"""Licence statements found by ordered signature rules.

Common licences have rules for the wording of their own text.  Every licence below has rules for
its identifier tag, for a notice that grants it, for its name with the word licence, and for its
name alone.  Rules run on the text's words joined by
single spaces, and only where their keyword occurs.  Where detections overlap, one that lies
within a detection of an earlier kind of rule, or of a longer one of the same kind, is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keelson.llm.text import LETTERS, Words, batches, in_small_batches

#: Identifier, keyword, and name as a pattern over lower-case words ("2.0" reads "2 0").
LICENSES = [
    ("mit", "mit", r"(?:the )?mit"),
    ("mit-0", "mit", r"mit no attribution"),
    ("x11", "x11", r"x11"),
    ("apache-1.0", "apache", r"apache(?: software)? license (?:version )?1 0"),
    ("apache-1.1", "apache", r"apache(?: software)? license (?:version )?1 1"),
    ("apache-2.0", "apache", r"apache(?: software)?(?: license)? (?:version |v)?2 0|apache(?: software)? license (?:version |v)?2"),
    ("apache-2.0", "apache", r"apache(?: software)? (?:version |v)?2"),
    ("gpl-1.0", "general", r"(?:gnu )?general public license (?:version |v)?1(?: 0)?"),
    ("gpl-2.0", "general", r"(?:gnu )?general public license (?:as published by the free software foundation )?(?:either )?(?:version |v)?2(?: 0)?"),
    ("gpl-3.0", "general", r"(?:gnu )?general public license (?:as published by the free software foundation )?(?:either )?(?:version |v)?3(?: 0)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl (?:version |v)?2(?: 0)?|gplv2"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl (?:version |v)?3(?: 0)?|gplv3"),
    ("lgpl-2.0", "library", r"(?:gnu )?library general public license (?:version |v)?2(?: 0)?"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public license (?:version |v)?2 1"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public license (?:version |v)?3(?: 0)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl (?:version |v)?2 1|lgplv2 1"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl (?:version |v)?3(?: 0)?|lgplv3"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public license (?:version |v)?3(?: 0)?"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl (?:version |v)?3(?: 0)?|agplv3"),
    ("gfdl-1.2", "documentation", r"(?:gnu )?free documentation license version 1 2"),
    ("gfdl-1.3", "documentation", r"(?:gnu )?free documentation license version 1 3"),
    ("bsd-2-clause", "bsd", r"(?:2|two) clause bsd|simplified bsd|bsd 2 clause"),
    ("bsd-2-clause", "freebsd", r"freebsd"),
    ("bsd-3-clause", "bsd", r"(?:3|three) clause bsd|(?:new|revised|modified) bsd|bsd 3 clause"),
    ("bsd-4-clause", "bsd", r"(?:4|four) clause bsd|original bsd|bsd 4 clause"),
    ("0bsd", "bsd", r"zero clause bsd|0bsd|bsd zero clause"),
    ("isc", "isc", r"isc"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("bsl-1.0", "boost", r"boost software license(?: version)?(?: 1 0)?"),
    ("busl-1.1", "business", r"business source license(?: version)?(?: 1 1)?"),
    ("mpl-1.1", "mozilla", r"mozilla public license (?:version |v)?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public license (?:version |v)?2(?: 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public license (?:version |v)?1(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public license (?:version |v)?2(?: 0)?"),
    ("edl-1.0", "eclipse", r"eclipse distribution license(?: version)?(?: 1 0)?"),
    ("cddl-1.0", "cddl", r"cddl(?: version)?(?: 1 0)?"),
    ("cddl-1.0", "distribution", r"common development and distribution license(?: version)?(?: 1 0)?"),
    ("cpl-1.0", "common", r"common public license(?: version)?(?: 1 0)?"),
    ("eupl-1.2", "eupl", r"eupl(?: version)?(?: v)?(?: ?1 2)?"),
    ("eupl-1.2", "union", r"european union public licen[cs]e(?: version)?(?: 1 2)?"),
    ("osl-3.0", "open", r"open software license(?: version)?(?: 3 0)?"),
    ("afl-3.0", "academic", r"academic free license(?: version)?(?: 3 0)?"),
    ("artistic-1.0", "artistic", r"artistic license(?: version)? 1 0"),
    ("artistic-2.0", "artistic", r"artistic license(?: version)? 2 0"),
    ("ofl-1.1", "font", r"(?:sil )?open font license(?: version)?(?: 1 1)?"),
    ("psf-2.0", "python", r"python software foundation license(?: version)?(?: 2)?"),
    ("php-3.01", "php", r"php license(?: version)?(?: 3 01)?"),
    ("ruby", "ruby", r"ruby"),
    ("postgresql", "postgresql", r"postgresql"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)?"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    *[(f"cc-{kind}-{version}", key, rf"{start} {name} {version.replace('.', ' ')}(?: international| unported| generic)?")
      for version in ("2.0", "2.5", "3.0", "4.0")
      for key, start, names in (("cc", "cc", ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")),
                                ("commons", "creative commons", (
                                    "attribution", "attribution share ?alike", "attribution no ?deriv(?:ative)?s",
                                    "attribution non ?commercial", "attribution non ?commercial share ?alike",
                                    "attribution non ?commercial no ?deriv(?:ative)?s")))
      for kind, name in zip(("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"), names)],
    ("odbl-1.0", "database", r"open database license(?: version)?(?: 1 0)?"),
    ("odc-by-1.0", "commons", r"open data commons attribution license(?: version)?(?: 1 0)?"),
    ("pddl-1.0", "dedication", r"public domain dedication and license"),
]
_MIT = (r"permission is hereby granted free of charge to any person obtaining a copy(?: [^ ]+){1,12}? to deal (?:in|with) the software "
        r"without restriction(?: [^ ]+){1,45}? to do so")
_BSD = (r"redistribution and use in source and binary forms with or without modification are permitted(?: [^ ]+){1,90}? "
        r"materials provided with the distribution")
#: Identifier, keyword and wording of licence texts; a longer text that holds a shorter one wins.
TEXTS = [
    ("mit", "hereby", _MIT + r" subject to the following conditions"),
    ("mit-0", "hereby", _MIT + r"(?! subject)"),
    ("x11", "hereby", _MIT + r" subject to the following conditions(?: [^ ]+){1,160}? except as contained in this notice the name"),
    ("ncsa", "hereby", _MIT + r" subject to the following conditions(?: [^ ]+){0,2}? redistributions of source code"),
    ("bsl-1.0", "hereby", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software "
                          r"and accompanying documentation covered by this license"),
    ("bsd-2-clause", "redistribution", _BSD),
    ("bsd-3-clause", "redistribution", _BSD + r"(?: [^ ]+){1,40}? used to endorse or promote products"),
    ("bsd-4-clause", "redistribution", _BSD + r"(?: [^ ]+){0,2}? all advertising materials mentioning features or use of this software"
                                              r"(?: [^ ]+){1,80}? used to endorse or promote products derived"),
    ("isc", "hereby", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby "
                      r"granted provided that the above copyright notice"),
    ("0bsd", "hereby", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby "
                       r"granted(?! provided)"),
    ("postgresql", "hereby", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee "
                             r"and without a written agreement is hereby granted"),
    ("zlib", "freely", r"permission is granted to anyone to use this software for any purpose including commercial applications and to "
                       r"alter it and redistribute it freely"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
]
#: Kinds of rule in order, each with its confidence and its pattern around a licence's name.
KINDS = [
    ("tag", 1.0, r"spdx license identifier {tag}"),
    ("notice", 0.95, r"(?:licen[cs]ed|released|distributed|published|provided|available|redistributed) under (?:the )?(?:terms of )?(?:the )?(?:gnu )?(?:{name})(?: licen[cs]e)?"),
    ("name", 0.8, r"(?:{name}) licen[cs]e"),
    ("mention", 0.6, r"(?:{name})"),
]
#: Phrases that always count, whatever else is found around them.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]
#: Names that are common words or short enough to mean something else need more than a mention.
_ONLY_WITH_NOTICE = {"mit", "x11", "isc", "zlib", "ruby", "postgresql", "ncsa"}
#: The same for names of products with other meanings.
_PRODUCTS = {"freebsd", r"apache(?: software)? (?:version |v)?2"}
#: Software is also released or available under these, so a notice needs the word licence.
_PLATFORMS = {"x11", "ruby", "postgresql", "freebsd"}


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: bytes
    kind: int
    confidence: float
    pattern: re.Pattern


@lru_cache(maxsize=1)
def rules() -> list[Rule]:
    """All rules, the most telling kind first."""
    out = [Rule(label, keyword.encode(), -1, 1.0, re.compile(rf"(?<![^ ]){words}(?![^ ])".encode())) for label, keyword, words in TEXTS]
    for kind, (title, confidence, form) in enumerate(KINDS):
        for label, keyword, name in LICENSES:
            if title == "mention" and (label in _ONLY_WITH_NOTICE or name in _PRODUCTS):
                continue
            if title == "notice" and name in _PLATFORMS:
                name = rf"{name}(?= licen[cs]e)|(?<=licensed under ){name}|(?<=licensed under the ){name}"
            tag = re.sub("[^a-z0-9]+", " ", label) + "(?: only| or later)?"
            out.append(Rule(label, b"spdx" if title == "tag" else keyword.encode(), kind, confidence, re.compile(
                (r"(?<![^ ])" + form.format(tag=tag, name=name) + r"(?![^ ])").encode())))
    return out


@lru_cache(maxsize=1)
def _keywords() -> list[bytes]:
    """The keywords of all rules, each within one word; the fixed phrases hold some of them too."""
    return sorted({rule.keyword for rule in rules()})


@lru_cache(maxsize=1)
def _phrases() -> list[tuple[str, re.Pattern]]:
    return [(label, re.compile(rf"(?<![^ ]){words}(?![^ ])".encode())) for label, words in PHRASES]


def detect(words: bytes) -> tuple[list[tuple[int, int, str, float]], list[tuple[int, int, str]]]:
    """Detections after suppression, and all places of the fixed phrases, by position in
    ``words``, lower-case words joined by single spaces."""
    here = {x: x in words for x in _keywords()}
    found = [(rule.kind, m.start() - m.end(), m.start(), m.end(), rule.label, rule.confidence)
             for rule in rules() if here[rule.keyword] for m in rule.pattern.finditer(words)]
    # A detection goes if a better one holds it: if one that starts no later ends no earlier.  The furthest
    # end up to each start is kept in a binary indexed tree.
    kept: list[tuple[int, int, str, float]] = []
    place = {start: i + 1 for i, start in enumerate(sorted({x[2] for x in found}))}
    furthest = [-1] * (len(place) + 1)
    for _, _, start, end, label, confidence in sorted(found):
        at, reached = place[start], -1
        while at:
            reached, at = max(reached, furthest[at]), at & (at - 1)
        if reached < end:
            kept.append((start, end, label, confidence))
            at = place[start]
            while at < len(furthest):
                furthest[at], at = max(furthest[at], end), at + (at & -at)
    return kept, [(m.start(), m.end(), label) for label, pattern in _phrases() for m in pattern.finditer(words)]


def find_licenses(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``n_words``, and what its whole text states.

    ``phrases`` has the places of the fixed phrases and ``detections`` those of the rules, each as
    structs of first ``word`` (from 0), ``words`` and ``label``, detections with ``confidence`` too.
    A null text is empty.  Only ``doc_id`` and ``text`` are read.
    """
    place = [("word", pa.int64()), ("words", pa.int64()), ("label", pa.string())]
    kinds = pa.list_(pa.struct(place)), pa.list_(pa.struct([*place, ("confidence", pa.float64())]))

    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for at, raw in batches(part.column("text")):
                low = [x.lower() for x in raw]
                every = Words(low, LETTERS)
                places, detections = [], []
                for i, text in enumerate(low):
                    found: tuple[list, list] = [], []
                    if any(x in text for x in _keywords()):
                        a, b = every.bounds[i], every.bounds[i + 1]
                        data = every.data
                        words = b" ".join([data[s:e].tobytes() for s, e in zip(every.starts[a:b], every.ends[a:b])])
                        found = detect(words)
                        number = np.cumsum(np.frombuffer(words + b" ", np.uint8) == 32)
                        found = tuple([(int(number[s]), int(number[e - 1] - number[s]) + 1, *rest) for s, e, *rest in x]
                                      for x in found)
                    detections.append([dict(zip(("word", "words", "label", "confidence"), x)) for x in found[0]])
                    places.append([dict(zip(("word", "words", "label"), x)) for x in found[1]])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").slice(at, len(raw)), pa.array(np.diff(every.bounds).astype(np.int64)),
                     pa.array(places, kinds[0]), pa.array(detections, kinds[1])],
                    ["doc_id", "n_words", "phrases", "detections"])

    docs = in_small_batches(documents).select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    place_sql = "word: bigint, words: bigint, label: string"
    return docs.mapInArrow(scan, f"doc_id {kind}, n_words long, phrases array<struct<{place_sql}>>, "
                                 f"detections array<struct<{place_sql}, confidence: double>>")
