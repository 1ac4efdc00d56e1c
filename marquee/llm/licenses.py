"""License scan with ordered signature rules.

Rules are regular expressions over a text's words, in lower case with single
spaces.  Each rule belongs to a keyword, and only rules whose keyword occurs
are tried.  Where detections overlap, the one of higher priority wins, then the
longer one: what lies inside it, or crosses it, is dropped.  "Licensed under CC
BY-NC 4.0" is thus reported once, not as three licenses.  Basic phrases are
always reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words are runs of a-z, 0-9 and all characters beyond ASCII.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or c >= 97 and c <= 122 or c >= 128 else 32
              for c in range(256))

# Phrases that are reported wherever their words stand in a row.
BASIC = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Licenses by name: label, keyword, name as a pattern, and versions ("" where none is told).
NAMED = [
    ("apache", "apache", "apache(?: software)? license", "1 0|1 1|2 0"),
    ("mit", "mit license", "mit license", ""),
    ("mit-0", "mit no", "mit no attribution(?: license)?", ""),
    ("gpl", "general public license", "(?:gnu )?general public license", "1|2|3"),
    ("gpl", "gpl", "gnu gpl|gpl", "1|2|3"),
    ("lgpl", "lesser general public", "(?:gnu )?lesser general public license", "2 1|3"),
    ("lgpl", "lgpl", "lgpl", "2 1|3"),
    ("agpl", "affero", "(?:gnu )?affero general public license", "1|3"),
    ("agpl", "agpl", "agpl", "3"),
    ("gfdl", "free documentation", "(?:gnu )?free documentation license", "1 1|1 2|1 3"),
    ("mpl", "mozilla public", "mozilla public license", "1 0|1 1|2 0"),
    ("epl", "eclipse public", "eclipse public license", "1 0|2 0"),
    ("cpl", "common public license", "common public license", "1 0"),
    ("cddl", "common development", "common development and distribution license", "1 0|1 1"),
    ("eupl", "european union public", "european union public licen[cs]e", "1 0|1 1|1 2"),
    ("bsd-2-clause", "bsd", "(?:2 clause|simplified|freebsd) bsd license|bsd 2 clause(?: license)?", ""),
    ("bsd-3-clause", "bsd", "(?:3 clause|new|modified|revised) bsd license|bsd 3 clause(?: license)?", ""),
    ("bsd-4-clause", "bsd", "(?:4 clause|original) bsd license|bsd 4 clause(?: license)?", ""),
    ("bsd", "bsd license", "bsd license", ""),
    ("isc", "isc license", "isc license", ""),
    ("zlib", "zlib", "zlib(?: libpng)? license", ""),
    ("boost", "boost software", "boost software license", "1 0"),
    ("artistic", "artistic license", "artistic license", "1 0|2 0"),
    ("psf", "python software foundation", "python software foundation license", "2"),
    ("unlicense", "unlicense", "unlicense", ""),
    ("wtfpl", "wtfpl", "wtfpl", "2"),
    ("ofl", "open font", "(?:sil )?open font license", "1 0|1 1"),
    ("odbl", "open database", "open database license|odbl", "1 0"),
    ("odc-by", "open data commons attribution", "open data commons attribution license", "1 0"),
    ("pddl", "public domain dedication and license", "public domain dedication and license", "1 0"),
    ("ogl", "open government", "open government licen[cs]e", "1 0|2 0|3 0"),
    ("ms-pl", "microsoft public", "microsoft public license", ""),
    ("ms-rl", "microsoft reciprocal", "microsoft reciprocal license", ""),
    ("afl", "academic free", "academic free license", "1 2|2 1|3 0"),
    ("osl", "open software license", "open software license", "1 0|2 1|3 0"),
    ("ncsa", "ncsa", "university of illinois ncsa open source license", ""),
    ("upl", "universal permissive", "universal permissive license", "1 0"),
    ("bsl", "business source", "business source license", "1 1"),
    ("sspl", "server side public", "server side public license", "1"),
    ("elastic", "elastic license", "elastic license", "1|2 0"),
    ("openrail", "rail license", "(?:open|creativeml open)(?: )?rail license", ""),
    ("cc0", "cc0", "cc0", "1 0"),
    ("cc-by-nc-nd", "nc nd", "(?:creative commons |cc )by nc nd", "2 0|2 5|3 0|4 0"),
    ("cc-by-nc-sa", "nc sa", "(?:creative commons |cc )by nc sa", "2 0|2 5|3 0|4 0"),
    ("cc-by-nc", "by nc", "(?:creative commons |cc )by nc", "2 0|2 5|3 0|4 0"),
    ("cc-by-nd", "by nd", "(?:creative commons |cc )by nd", "2 0|2 5|3 0|4 0"),
    ("cc-by-sa", "by sa", "(?:creative commons |cc )by sa", "2 0|2 5|3 0|4 0"),
    ("cc-by", "cc by", "cc by", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nc-sa", "noncommercial", "creative commons attribution noncommercial share ?alike", "2 0|2 5|3 0|4 0"),
    ("cc-by-nc", "noncommercial", "creative commons attribution non ?commercial", "2 0|2 5|3 0|4 0"),
    ("cc-by-sa", "creative commons", "creative commons attribution share ?alike", "2 0|2 5|3 0|4 0"),
    ("cc-by", "creative commons", "creative commons attribution", "2 0|2 5|3 0|4 0"),
]

# Sentences that identify a license, an exception or a reservation of rights: label, keyword, pattern.
SENTENCES = [
    ("mit", "permission is hereby", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use copy", "permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification"),
    ("bsd-3-clause", "neither the name", "neither the names? of .{1,80} nor the names of (?:its|any) contributors"),
    ("bsd-4-clause", "advertising materials", "all advertising materials mentioning features or use of this software"),
    ("apache-2.0", "apache org", "(?:http )?www apache org licenses license 2 0"),
    ("gpl", "free software foundation", "as published by the free software foundation"),
    ("gpl", "gnu org", "(?:http )?www gnu org licenses gpl"),
    ("lgpl", "gnu org", "(?:http )?www gnu org licenses lgpl"),
    ("zlib", "as is without", "this software is provided as is without any express or implied warranty in no event"),
    ("boost", "boost org", "www boost org license 1 0"),
    ("unlicense", "unencumbered", "free and unencumbered software released into the public domain"),
    ("public-domain", "public domain", "(?:released|dedicated|placed) (?:in|in ?to|to) the public domain"),
    ("public-domain", "public domain", "is in the public domain"),
    ("cc0", "waived all copyright", "waived all copyright and related or neighboring rights"),
    ("cc", "creativecommons", "creativecommons org licenses"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("proprietary", "proprietary", "(?:confidential and proprietary|proprietary and confidential)"),
    ("proprietary", "unauthorized", "unauthorized (?:copying|reproduction|distribution)"),
    ("proprietary", "written permission", "without (?:the )?(?:express |prior )*written permission"),
    ("proprietary", "may not be reproduced", "no part of this .{1,40} may (?:not )?be reproduced"),
    ("proprietary", "end user license", "end user license agreement"),
    ("editorial", "personal use", "for personal use only"),
    ("noncommercial", "non commercial", "for non commercial (?:use|purposes) only"),
]

GRANT, VERSIONED, SENTENCE, MENTION = 4, 3, 2, 1
CONFIDENCE = {GRANT: 1.0, VERSIONED: 0.9, SENTENCE: 0.8, MENTION: 0.5}
_GRANTED = (r"(?:licen[cs]ed|released|distributed|available|published|provided|shared) under (?:the )?"
            r"(?:terms (?:and conditions )?of (?:the )?)?(?:a |an )?")


@dataclass(frozen=True)
class Rule:
    """One signature; of a versioned rule the group ``v`` is added to the label."""

    label: str
    priority: int
    pattern: re.Pattern
    basic: bool = False


def _rule(label: str, priority: int, pattern: str, basic: bool = False) -> Rule:
    return Rule(label, priority, re.compile(rf"(?<= )(?:{pattern})(?= )".encode()), basic)


def build_rules() -> dict[bytes, list[Rule]]:
    """All rules by keyword.  A named license gives rules for a grant and a mention, each with and without version."""
    rules: dict[bytes, list[Rule]] = {}

    def add(keyword: str, rule: Rule) -> None:
        rules.setdefault(keyword.encode(), []).append(rule)

    for phrase, label in BASIC.items():
        add(phrase, _rule(label, MENTION, phrase, basic=True))
    for label, keyword, name, versions in NAMED:
        version = rf"(?: international| unported)?(?: version| v| ver)? ?v?(?P<v>{versions})"
        if versions:
            add(keyword, _rule(label, GRANT, rf"{_GRANTED}(?:{name}){version}"))
            add(keyword, _rule(label, VERSIONED, rf"(?:{name}){version}"))
        add(keyword, _rule(label, GRANT, rf"{_GRANTED}(?:{name})(?: license)?"))
        add(keyword, _rule(label, MENTION, rf"(?:{name})(?: license)?"))
    for label, keyword, pattern in SENTENCES:
        add(keyword, _rule(label, SENTENCE, pattern))
    return rules


def word_text(text: str | None) -> bytes:
    """A text's words in lower case, each with a space before and behind it."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()
    return b" " + b" ".join(words) + b" " if words else b""


def detect(words: bytes, rules: dict[bytes, list[Rule]]) -> list[tuple[int, int, int, str, bool]]:
    """Detections ``(start, end, priority, label, basic)`` in byte positions, overlaps resolved."""
    basic, other = [], []
    for keyword, group in rules.items():
        if keyword in words:
            for rule in group:
                for m in rule.pattern.finditer(words):
                    version = m.groupdict().get("v")
                    label = rule.label + ("-" + version.decode().replace(" ", ".") if version else "")
                    (basic if rule.basic else other).append((m.start(), m.end(), rule.priority, label, rule.basic))
    # The strongest first; whatever overlaps one that is kept goes.  Kept ones are apart, so two neighbours tell.
    kept: list[tuple[int, int, int, str, bool]] = []
    for found in sorted(other, key=lambda d: (-d[2], d[0] - d[1], d[0], d[3])):
        at = bisect_left(kept, found)
        if (not at or kept[at - 1][1] <= found[0]) and (at == len(kept) or found[1] <= kept[at][0]):
            kept.insert(at, found)
    return basic + kept


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find license notices in every whole text of ``docs``.

    Adds to every row: ``n_words``; ``n_base``, the number of places with a
    basic phrase, and ``first_word`` and ``last_word``, the smallest and largest
    word position where one starts (null without any); ``base_labels`` and
    ``labels``, distinct, sorted and comma-joined; ``score``, the confidence of
    the surest detection (0 without any); and ``detections`` with label, first
    word and number of words.  A null text has no words.  Only ``text`` is read;
    columns with the added names are replaced.
    """
    rules = build_rules()
    added = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
             "score double, detections array<struct<label:string,first_word:long,n_words:long>>")
    names = [c.split()[0] for c in added.split(", ")]

    def describe(text: str | None) -> tuple:
        words = word_text(text)
        found = detect(words, rules)
        spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 0x20) if found else None
        places = [(d[3], first - 1, end - first + 1) for d, (first, end) in
                  zip(found, np.searchsorted(spaces, [d[:2] for d in found]).tolist())] if found else []
        base = [p for p, d in zip(places, found) if d[4]]
        starts = [first for _, first, _ in base]
        return (max(0, words.count(b" ") - 1), len(base), min(starts, default=None), max(starts, default=None),
                ",".join(sorted({p[0] for p in base})), ",".join(sorted({p[0] for p in places})),
                max((CONFIDENCE[d[2]] for d in found), default=0.0),
                [{"label": p[0], "first_word": p[1], "n_words": p[2]} for p in places])

    @F.pandas_udf(added)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = pd.DataFrame([describe(t) for t in texts], columns=names)
            yield out.astype({"first_word": "Int64", "last_word": "Int64"})

    kept = [c for c in docs.columns if c not in names]
    return docs.select(*kept, scan("text").alias("_scan")).select(*kept, "_scan.*")
