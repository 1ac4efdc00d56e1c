"""Secret scan: candidate patterns, and a random forest that removes false positives.

Patterns find everything that may be a credential: values assigned to telling
names, passwords in connection strings, known key prefixes, web tokens, key
blocks, and long mixed strings.  Most such
strings are harmless, such as checksums, identifiers or placeholders.  The
forest judges each candidate by its length and alphabet, how likely its
character transitions are in ordinary words, how much of it consists of
dictionary words, the document's path and the words before it.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.forest import Forest

MASK = "<SECRET>"

_NAMES = r"(?:api[_-]?key|access[_-]?key|secret|token|passw(?:or)?d|pwd|credential|auth|private[_-]?key)"
# Kinds of candidates; a group named "value" or "login" is what would be masked, else the whole match.
CANDIDATES = re.compile(
    r"-----BEGIN (?P<block>[A-Z ]*PRIVATE KEY)-----[\s\S]*?(?:-----END (?P=block)-----|\Z)"
    r"|(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|gh[opsu]_[A-Za-z0-9]{36}|xox[abps]-[A-Za-z0-9-]{10,})(?![A-Za-z0-9])"
    r"|(?<![A-Za-z0-9])eyJ[A-Za-z0-9_-]{8,}(?:\.[A-Za-z0-9_-]{4,}){1,2}"
    r"|(?<=://)[^\s/:@\"'<>]{0,64}:(?P<login>[^\s/@\"'<>]{4,128})@(?=[A-Za-z0-9\[])"
    r"|(?i:" + _NAMES + r")[\"']?\s{0,3}(?:=|:|=>|:=)\s{0,3}[\"']?(?P<value>[^\s\"'<>,;]{6,})"
    r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}")
# Every candidate has a digit or one of these, in any case; both are found faster than the pattern itself.
_HINTS = ("private key", "akia", "xox", "gho_", "ghp_", "ghs_", "ghu_", "key", "secret", "token", "passw", "pwd",
          "credential", "auth", "://")
_DIGIT = re.compile(r"[0-9]")

_WORDS = ("about account address after again also been before below between build cache change check client code "
          "column commit config content count create data date default delete demo digest document each email error "
          "example false field file first format from function group hash have header here host image index info "
          "input item json language last length level line link list local login main make message method model "
          "module name need next none null number object only open option order other output package page password "
          "path placeholder port print project public query read release report request response result return row "
          "sample secret select server service session size some source start state status string table test text "
          "that their then there these this time title token true type update url user value version view when "
          "where which will with word work write your").split()
_SAFE_BEFORE = re.compile(r"(?i)(sha-?\d*|md5|checksum|digest|commit|revision|hash|uuid|integrity|etag|build|id)\W*$")
_NAMED_BEFORE = re.compile(r"(?i)" + _NAMES + r"[\"']?\W*$|://[^\s/:@]*:$")
_SAMPLE_PATH = re.compile(r"(?i)test|example|sample|fixture|mock|docs?/|lock")


def _transitions() -> dict[str, float]:
    pairs = Counter(w[i:i + 2] for w in _WORDS for i in range(len(w) - 1))
    first = Counter(p[0] for p in pairs.elements())
    return {p: math.log((n + 0.1) / (first[p[0]] + 2.6)) for p, n in pairs.items()}


_LIKELY = _transitions()
_UNSEEN = -5.0


def features(value: str, before: str, path: str | None) -> tuple[float, ...]:
    """What the forest sees of a candidate, the text before it and its document's path."""
    low = value.lower()
    n = len(value)
    counts = Counter(value)
    entropy = -sum(c / n * math.log2(c / n) for c in counts.values())
    steps = [_LIKELY.get(low[i:i + 2], _UNSEEN) for i in range(n - 1)]
    covered = sum(len(w) for w in _WORDS if len(w) > 3 and w in low) / n
    return (min(n, 200), entropy, sum(steps) / max(1, len(steps)), min(1.0, covered),
            sum(c.isdigit() for c in value) / n, sum(c.isupper() for c in value) / n,
            sum(not c.isalnum() for c in value) / n, float(all(c in "0123456789abcdef-" for c in low)),
            float(bool(_SAFE_BEFORE.search(before))), float(bool(_NAMED_BEFORE.search(before))),
            float(bool(_SAMPLE_PATH.search(path or ""))), len(counts) / min(n, 64),
            float(value.startswith(("AKIA", "gh", "xox", "eyJ", "-----BEGIN"))))


def labelled_findings(seed: int = 0, each: int = 60) -> list[tuple[str, str, str, int]]:
    """Training findings ``(value, text before, path, label)``; all values are invented by rule.

    Labels are 1 for credentials and 0 for what scanners usually report by
    mistake: checksums, identifiers, placeholders, variable names and paths.
    """
    rng = random.Random(seed)
    letters, hexa = "abcdefghijklmnopqrstuvwxyz", "0123456789abcdef"
    mixed = letters + letters.upper() + "0123456789"

    def draw(alphabet: str, low: int, high: int) -> str:
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(low, high)))

    def words(joint: str) -> str:
        return joint.join(rng.choice(_WORDS) for _ in range(rng.randint(2, 5)))

    def syllables() -> str:
        return "".join(rng.choice(letters) + rng.choice("aeiou") for _ in range(rng.randint(10, 16)))

    named = ["token = \"", "password=", "api_key: '", "secret=", "\"access_key\": \"", "auth token: ", "pwd="]
    plain = ["", "and the ", "see ", "in ", "value ", "with the "]
    safe = ["sha256: ", "commit ", "checksum=", "md5 ", "uuid ", "build ", "digest: ", "id="]
    paths = ["", "src/main.py", "config/app.yml", "notes.txt", "deploy/env.sh", "web", "src7"]
    rows = []
    for _ in range(each):
        path = rng.choice(paths)
        rows += [
            (draw(hexa, 16, 64), rng.choice(named), path, 1), (draw(mixed, 12, 48), rng.choice(named), path, 1),
            (draw(mixed + "!$%&*", 8, 20), rng.choice(named), path, 1),
            ("AKIA" + draw(letters.upper() + "234567", 16, 16), rng.choice(plain + named), path, 1),
            ("ghp_" + draw(mixed, 36, 36), rng.choice(plain + named), path, 1),
            ("-----BEGIN PRIVATE KEY-----" + draw(mixed, 64, 120), rng.choice(plain), path, 1),
            (draw(mixed + "+/", 36, 64), rng.choice(plain), path, 1),
            (draw(hexa, 32, 64), rng.choice(safe), path, 0), (draw(hexa, 20, 40), rng.choice(safe), path, 0),
            ("-".join(draw(hexa, k, k) for k in (8, 4, 4, 4, 12)), rng.choice(plain + safe), path, 0),
            (words("_") + draw("0123456789", 0, 2), rng.choice(named + plain), path, 0),
            (words("-"), rng.choice(named), path, 0), (words("/") + draw("0123456789", 1, 3), rng.choice(plain), path, 0),
            (rng.choice("xX*.0") * rng.randint(6, 40), rng.choice(named), path, 0),
            (syllables() + draw("0123456789", 1, 1), rng.choice(plain), path, 0),
            ("your_" + words("_"), rng.choice(named), path, 0), ("${" + words("_").upper() + "}", rng.choice(named), path, 0),
            (draw(mixed, 20, 40), rng.choice(named), "tests/fixtures/" + rng.choice(_WORDS), 0),
            (rng.choice(_WORDS), rng.choice(named), path, 0)]
    for _ in range(each // 2):
        path, login = rng.choice(paths), rng.choice(["postgres", "mysql", "amqp", "https", "redis"]) + "://" + rng.choice(["app:", "admin:", ":"])
        rows += [
            (draw(mixed + "!$%&*", 8, 24), login, path, 1), (draw(letters, 9, 16), login, path, 1),
            ("eyJ" + ".".join(draw(mixed + "_-", 16, 60) for _ in range(3)), rng.choice(plain + named + ["Bearer "]), path, 1),
            (rng.choice(["password", "pass", "secret", "passwd"]), login, path, 0), (words("_"), login, path, 0),
            ("${" + words("_").upper() + "}", login, path, 0)]
    return rows


def train_filter(findings: Sequence[tuple[str, str, str, int]] | None = None, seed: int = 0) -> Forest:
    """Fit the forest on labelled findings, by default on :func:`labelled_findings`."""
    rows = findings if findings is not None else labelled_findings(seed)
    x = np.array([features(value, before, path) for value, before, path, _ in rows])
    return Forest(seed=seed).fit(x, np.array([label for *_, label in rows], float))


def _hinted(low: str) -> bool:
    return any(h in low for h in _HINTS)


def find_secrets(text: str | None, path: str | None, forest: Forest, least: float = 0.5) -> tuple[int, list[tuple]]:
    """Number of candidates in a text, and ``(start, length, score)`` of those the forest keeps."""
    if not text or not _DIGIT.search(text) and not _hinted(text.lower()):
        return 0, []
    kept, seen = [], 0
    for m in CANDIDATES.finditer(text):
        start, end = m.span("value" if m["value"] else "login" if m["login"] else 0)
        seen += 1
        score = forest.score(features(text[start:end], text[max(0, start - 24):start], path))
        if score >= least:
            kept.append((start, end - start, score))
    return seen, kept


def masked(text: str, found: list[tuple]) -> str:
    """The text with every found secret replaced by a fixed mark."""
    parts, at = [], 0
    for start, length, _ in found:
        parts += [text[at:start], MASK]
        at = start + length
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame, forest: Forest, path: str | None = None, least: float = 0.5) -> DataFrame:
    """Add ``n_candidates``, ``secrets`` and the masked ``text`` to every row of ``docs``.

    ``secrets`` lists ``start`` and ``length`` in code points of the original
    text, and the forest's ``score``.  ``path`` may name a column with each
    document's path.  A null text stays null and has no findings.  Columns named
    ``n_candidates`` and ``secrets`` are replaced; all others pass through.
    """

    @F.pandas_udf("n_candidates int, secrets array<struct<start:int,length:int,score:double>>, text string")
    def scan(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, paths in batches:
            rows = []
            for text, where in zip(texts, paths):
                seen, found = find_secrets(text, where, forest, least)
                rows.append((seen, [{"start": s, "length": n, "score": p} for s, n, p in found],
                             masked(text, found) if found else text))
            yield pd.DataFrame(rows, columns=["n_candidates", "secrets", "text"])

    where: Column = F.col(path).cast("string") if path else F.lit(None).cast("string")
    kept = [c for c in docs.columns if c not in ("n_candidates", "secrets")]
    found = docs.select(*kept, scan("text", where).alias("_found"))
    return found.select(*(F.col("_found.text").alias("text") if c == "text" else F.col(c) for c in kept),
                        "_found.n_candidates", "_found.secrets")
