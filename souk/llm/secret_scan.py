"""Finding secrets in texts by patterns and by what a literal is assigned to.

Three patterns find well-known forms: an assignment to a word such as
``password``, an access key id and a long hexadecimal run. Beyond them, the text
is read as source code or configuration: every ``name = literal``,
``name: literal`` and ``<name>literal</name>`` gives a pair, a name assigned
from another name takes that constant's literal, and each literal is scored by
how sensitive the names are that it reaches.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")

#: How strongly a word, or two words in a row, in a name suggests a secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 1.0, "token": 0.8,
    "apikey": 1.0, "api key": 1.0, "access key": 0.9, "private key": 1.0, "secret key": 1.0,
    "signing key": 0.9, "encryption key": 0.9, "credential": 0.8, "credentials": 0.8,
    "bearer": 0.7, "authorization": 0.7, "auth": 0.6,
}
#: Every sensitive name holds one of these, whatever its case.
_STEMS = ("pass", "pwd", "secret", "token", "key", "credential", "bearer", "auth")
#: Words of values that only stand for a secret.
_PLACEHOLDER = re.compile(
    r"(?i)example|changeme|placeholder|your[-_ ]|dummy|redacted|\*{3}|x{4}|^(none|null|true|false|undefined)$|[$%]\{|\{\{|^<.*>$")

#: What may stand before the credentials in an authorization header.
_SCHEME = r"(?i:(?:bearer|basic|token|negotiate|api-?key)[\x20\t]++(?=[^\s\"'`]))?+"
_PAIR = re.compile(rf"""
    (?<![\w.-]) (?P<name>[^\W\d][\w.-]*+) ["'\]]{{0,2}} [\x20\t]*+ (?::=|=>|=|:) [\x20\t]*+
    (?: [bru]? (?P<quote>["'`]) {_SCHEME} (?P<text>(?:\\.|(?!(?P=quote))[^\\\n])*+) (?P=quote)
      | {_SCHEME} (?P<bare>[^\s"'`,;(){{}}<>\[\]]++) )
    | <(?P<tag>[^\W\d][\w.-]*+)> (?P<body>[^<>\n]++) </(?P=tag)>
    """, re.VERBOSE)
#: What may stand before a name whose unquoted value takes the rest of its line, and that rest:
#: words without signs of code, up to the line's end or a comment.
_LINE_START = re.compile(r"[\s#*/;-]*(?:(?:export|set|env)\s+)?")
_LINE_REST = re.compile(r"""[^\s"'`,;(){}<>\[\]]++(?:[\x20\t]++(?![#]|[\w.-]++[=:])[^\s"'`,;(){}<>\[\]]++)++(?=\s*?(?:\n|\Z)|[\x20\t]+[#])""")
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

KINDS = ("assign", "access", "hex", "named")


def name_score(name: str) -> float:
    """How sensitive a name is, from 0 to 1, by its words in snake, kebab or camel case."""
    words = [word.lower() for word in _NAME_WORDS.findall(name)]
    both = words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
    return max((SENSITIVE.get(word, 0.0) for word in both), default=0.0)


def literal_score(literal: str) -> float:
    """How much a value looks like a secret rather than a word or a placeholder, from 0 to 1."""
    if len(literal) < 6 or _PLACEHOLDER.search(literal):
        return 0.0
    counts = Counter(literal)
    bits = -sum(n / len(literal) * math.log2(n / len(literal)) for n in counts.values())
    kinds = sum(bool(re.search(kind, literal)) for kind in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s]"))
    blanks = literal.count(" ")
    return max(0.0, min(1.0, bits * len(literal) / 40) * (0.4 + 0.2 * min(kinds, 3)) - 0.2 * blanks)


def line_value(text: str, name_at: int, value_at: int) -> tuple[int, int] | None:
    """The span of an unquoted value of several words that takes the rest of its name's line."""
    begin = text.rfind("\n", max(0, name_at - 40), name_at)
    if (begin >= 0 or name_at <= 40) and _LINE_START.fullmatch(text, begin + 1, name_at):
        if rest := _LINE_REST.match(text, value_at):
            return rest.span()
    return None


def named_literals(text: str, threshold: float) -> set[tuple[int, int]]:
    """Spans of the literals that reach a sensitive name, directly or through constants."""
    literals: dict[str, list[tuple[int, int]]] = defaultdict(list)
    pairs: list[tuple[str, int, tuple[int, int], bool]] = []
    for found in _PAIR.finditer(text):
        group = next(g for g in ("text", "bare", "body") if found[g] is not None)
        name, span = found["name"] or found["tag"], found.span(group)
        pairs.append((name, found.start(), span, group == "bare"))
        literals[name].append(span)

    behind: dict[tuple[int, int], tuple[int, int]] = {}

    def constant(span: tuple[int, int]) -> tuple[int, int]:
        """The literal behind a value that may be the name of a constant, as last assigned before its use.

        A constant that is only assigned further down has its first value there.
        """
        seen = set()
        while span not in seen and span not in behind and (values := literals.get(text[slice(*span)])):
            seen.add(span)
            span = values[max(0, bisect_left(values, span) - 1)]
        span = behind.get(span, span)
        behind.update(dict.fromkeys(seen, span))
        return span

    found_at = set()
    for name, start, span, bare in pairs:
        if score := name_score(name):
            whole = line_value(text, start, span[0]) if bare else None
            for value in filter(None, (whole, constant(span))):
                if score * literal_score(text[slice(*value)]) >= threshold:
                    found_at.add(value)
                    break
    return found_at


def find_secrets(text: str | None, threshold: float = 0.5) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start and then kind, in code points.

    Kinds ``assign``, ``access`` and ``hex`` are the patterns' whole matches, left
    to right without overlap within a kind; ``named`` are literals of sensitive names.
    """
    text = text or ""
    spans = [("hex", *found.span()) for found in _HEX.finditer(text)]
    if "AKIA" in text:
        spans += [("access", *found.span()) for found in _ACCESS.finditer(text)
                  if len(found.group()) >= 18]
    low = text.lower()
    if any(stem in low for stem in _STEMS):
        spans += [("assign", *found.span()) for found in _ASSIGN.finditer(text)
                  if len(found[2]) >= 12]
        spans += [("named", *span) for span in named_literals(text, threshold)]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def written(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def secret_spans(text: Column, threshold: float = 0.5) -> Column:
    """A struct per text: ``n_assign``, ``n_access``, ``n_hex``, ``n_named``, the
    SHA-256 of the pattern spans written as text, and all ``spans`` written so.

    A null text counts as empty.
    """
    fields = "n_assign long, n_access long, n_hex long, n_named long, base_sha256 string, spans string"

    @F.pandas_udf(fields)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for whole in texts:
            spans = find_secrets(whole, threshold)
            counts = Counter(span[0] for span in spans)
            base = written([span for span in spans if span[0] != "named"])
            rows.append((*[counts[kind] for kind in KINDS],
                         hashlib.sha256(base.encode()).hexdigest(), written(spans)))
        return pd.DataFrame(rows, columns=[field.split()[0] for field in fields.split(", ")])

    return scan(text)


def scan_secrets(docs: DataFrame, threshold: float = 0.5, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and the fields of ``secret_spans``."""
    return docs.select(F.col(id_col), secret_spans(F.col(text_col), threshold).alias("found")).select(
        F.col(id_col), "found.*")
