"""Secrets in texts: fixed forms, and literals assigned to sensitive names.

Besides passwords, access keys and long hexadecimal strings in their usual forms, each text is lexed
for assignments as source code and configuration files write them (`name = "literal"`, `name: literal`,
`name := other_name`). A literal passed on from name to name counts for every name it reaches, and
is a secret when such a name asks for one and the literal looks random enough.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sudsworks.llm.common import read

KINDS = ("assign", "access", "hex", "literal")
RESULT = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Turns hexadecimal digits into "x" and all other bytes into spaces, to see quickly whether a long run exists.
HEX_MAP = bytes(ord("x") if chr(b) in "0123456789abcdef" else 32 for b in range(256))

#: A whole PEM block, which may run over several lines and be quoted or indented.
PEM = r"-----BEGIN [A-Z0-9 ]++-----(?:[^-]++|-(?!----))*+-----END [A-Z0-9 ]++-----"
#: Names, blanks and literals have any length. What stands in quotes is only looked at, so that assignments inside it are found
#: too; no two quoted literals of one kind overlap, and all parts are possessive, so the work grows with the length of the text.
PAIR = re.compile(
    r"""(?<![\w.-])([A-Za-z_][\w.-]*+)["']?[ \t]*+(?:=>|:=|=|:)[ \t]*+"""
    rf"""(?:(?:[|>][+-]?\s++)?["'`]{{0,3}}\s*+({PEM})"""
    r"""|(?="((?:[^"\\\n]++|\\.)++)"|'((?:[^'\\\n]++|\\.)++)'|"([^"\n]++)"|'([^'\n]++)')|([^\s"',;]++))""",
    re.A,
)
NAME = 7
#: Parts of names and how strongly each one asks for a secret.
SENSITIVE = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "token": 3, "apikey": 3,
    "credential": 3, "credentials": 3, "privatekey": 3, "private": 1, "access": 1, "api": 1, "auth": 2,
    "key": 2, "pass": 2, "signing": 1, "salt": 2, "cert": 1, "bearer": 2, "session": 1, "cookie": 1,
}
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
LEAST_SCORE, LEAST_LENGTH = 5.0, 8


def _randomness(value: str) -> float:
    """Bits a character, plus half a point for each further class of characters."""
    n = len(value)
    bits = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    return bits + 0.5 * (sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]")) - 1)


def _asks(name: str) -> int:
    parts = [p.lower() for p in NAME_PART.findall(name)]
    return max(sum(SENSITIVE.get(p, 0) for p in parts), SENSITIVE.get("".join(parts[-2:]), 0))


def assigned_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names."""
    if "=" not in text and ":" not in text:
        return []
    # names assigned inside a quoted literal do not replace those outside
    scopes: tuple[dict[str, tuple[int, int]], ...] = ({}, {})
    strength: dict[tuple[int, int], float] = {}
    found, quoted = set(), 0
    for m in PAIR.finditer(text):
        group = m.lastindex
        own, other = scopes if m.start() < quoted else scopes[::-1]
        span = m.span(group)
        if group == NAME:
            span = own.get(m.group(group)) or other.get(m.group(group)) or span
        elif group > 2:
            quoted = max(quoted, span[1])
        own[m.group(1)] = span
        asks = _asks(m.group(1))
        if asks >= 2 and span[1] - span[0] >= LEAST_LENGTH:
            if span not in strength:
                strength[span] = _randomness(text[span[0] : span[1]])
            # only keys in blocks and passphrases hold spaces
            whole = text.find(" ", *span) < 0 or text.startswith("-----BEGIN ", span[0]) or "passphrase" in m.group(1).lower()
            if whole and asks + strength[span] >= LEAST_SCORE + 1:
                found.add(span)
    return sorted(found, key=lambda s: (s[0], -s[1]))


def find_secrets(text: str | None) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """(start, kind number, end) of the fixed forms, and of the assigned literals that these do not cover from start to end."""
    if not text:
        return [], []
    base = []
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        base += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m.group(2)) >= 8]
    if "AKIA" in text:
        base += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    if b"x" * 32 in text.encode("utf-8", "replace").translate(HEX_MAP):
        base += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    base.sort()
    runs: list[list[int]] = []
    for start, _, end in base:
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    more, reach, i = [], 0, 0
    for start, end in assigned_literals(text):
        while i < len(runs) and runs[i][1] <= start:
            i += 1
        if end > reach and not (i < len(runs) and runs[i][0] <= start and end <= runs[i][1]):
            more.append((start, 3, end))
            reach = end
    return base, more


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def secret_spans(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        base, more = find_secrets(text)
        count = Counter(k for _, k, _ in base)
        rows.append((count[0], count[1], count[2], hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(sorted(base + more))))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])


def without_secrets(texts: pd.Series) -> pd.Series:
    """Each text with `[SECRET]` in place of every secret; others unchanged, null stays null."""

    def clean(text: str | None) -> str | None:
        out, at = [], 0
        for start, _, end in sorted(sum(find_secrets(text), [])):
            if end > at:
                out += [text[at : max(start, at)], "[SECRET]" if start >= at else ""]
                at = end
        return "".join(out) + text[at:] if out else text

    return texts.map(clean, na_action="ignore")


def scan_secrets(df: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """`df` with a struct column `into`: counts of the fixed forms, a digest of their spans, and all spans.

    Spans are `kind:start:end` in characters, end exclusive, by start. A null or empty text has none.
    Every row is kept, repeated ones too; an existing column named `into` is replaced.
    """
    return df.withColumn(into, pandas_udf(secret_spans, RESULT)(F.col(text)))


def redact_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """`df` with every secret in `text` replaced by `[SECRET]`; all rows and columns stay."""
    return df.withColumn(text, pandas_udf(without_secrets, "string")(F.col(text)))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of each kind, and where."""
    return scan_secrets(read(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets.*")
