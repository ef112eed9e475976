"""Find credentials in text by the names they are assigned to.

Three patterns find the usual forms.  On top of them, the text is read as
source code or configuration: every assignment gives a (name, literal) pair,
names that stand for other names are followed to their literals, and a
literal is scored by how sensitive the names are that receive it and by how
random it looks.  Names such as ``key`` or ``salt`` also receive plain words, so
they count in full only for literals that no word or name looks like.  So
``k = "9f..."`` is found when ``api_password = k``.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.sources.tables import read_table

KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")  # a run of 18 or more
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED = 12
MIN_SCORE = 0.6
MIN_LITERAL = 8
MIN_CHANGES = 0.25

#: How much a word in a target's name says about what it receives.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "auth": 0.6, "private": 0.6, "key": 0.5, "signature": 0.5, "salt": 0.5,
}
#: name = value, "name": value, name := value, name => value; the value is quoted text or a bare word.
_PAIR = re.compile(
    r"""(?<![\w.$-])["']?(?P<name>[A-Za-z_$][\w.$-]*+)["']?[ \t]*+(?::=|=>|[:=])(?!=)[ \t]*+"""
    r"""(?:"(?P<double>[^"\\\n]*+)"|'(?P<single>[^'\\\n]*+)'|(?P<bare>[^\s"',;(){}\[\]]++))""",
    re.ASCII,
)
_NAME = re.compile(r"[A-Za-z_$][\w.$-]*", re.ASCII)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_KINDS_RUN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_UNBROKEN = re.compile(r"[A-Za-z0-9]+")
_HINTS = tuple(SENSITIVE)

Span = tuple[str, int, int]


def base_spans(text: str) -> list[Span]:
    """(kind, start, end) of every match of the three patterns, in code points."""
    found = []
    folded = text.lower()
    if any(hint in folded for hint in ("passw", "secret", "token", "api")):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def sensitivity(name: str) -> float:
    """The highest weight of a word in ``name``, which may be in camel, snake or kebab case."""
    return max((SENSITIVE.get(part.lower(), 0.0) for part in [name.replace("_", ""), *_PART.findall(name)]), default=0.0)


def randomness(literal: str) -> float:
    """Bits of entropy for each character, over what a random mix of letters and digits of that length has."""
    n = len(literal)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    return min(1.0, entropy / math.log2(min(n, 62)))


def is_scrambled(literal: str) -> bool:
    """Whether small letters, capitals and digits alternate more often than in words, camel case, versions and dates."""
    changes = len(_KINDS_RUN.findall(literal)) - len(_UNBROKEN.findall(literal))
    return changes >= MIN_CHANGES * len(literal)


def literal_score(weight: float, literal: str) -> float:
    """How likely ``literal`` is a credential, given the weight of the most sensitive name that receives it."""
    return (1.0 if weight and is_scrambled(literal) else weight) * randomness(literal)


def literal_spans(text: str) -> list[Span]:
    """Literals that reach a sensitive name, directly or through other names."""
    literals: dict[str, list[tuple[int, int]]] = {}
    uses: list[tuple[str, str]] = []
    weight: dict[str, float] = {}
    for m in _PAIR.finditer(text):
        name, group = m["name"], m.lastgroup
        weight.setdefault(name, sensitivity(name))
        if group == "bare" and _NAME.fullmatch(m["bare"]) and not any(c.isdigit() for c in m["bare"]):
            uses.append((name, m["bare"]))
        elif m.end(group) - m.start(group) >= MIN_LITERAL:
            literals.setdefault(name, []).append(m.span(group))
    # A name is as sensitive as the most sensitive name it is given to, over any number of steps.
    sources: dict[str, list[str]] = {}
    for target, source in uses:
        sources.setdefault(target, []).append(source)
    for start in sorted(weight, key=weight.get, reverse=True):
        queue, seen_weight = [start], weight[start]
        while queue:
            for source in sources.pop(queue.pop(), ()):
                weight[source] = max(weight.get(source, 0.0), seen_weight)
                queue.append(source)
    return [
        ("literal", a, b)
        for name, spans in literals.items()
        for a, b in spans
        if weight[name] and " " not in text[a:b] and literal_score(weight[name], text[a:b]) >= MIN_SCORE
    ]


def outside(spans: list[Span], taken: list[Span]) -> list[Span]:
    """The ``spans`` that share no character with one of ``taken``."""
    starts, ends = [], []  # of the joined stretches that ``taken`` covers, in order
    for start, end in sorted(s[1:] for s in taken):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    free = []
    for span in spans:
        before = bisect_left(starts, span[2])
        if not before or ends[before - 1] <= span[1]:
            free.append(span)
    return free


def find_secrets(text: str | None) -> list[Span]:
    """All spans by start, then kind.  A literal that another kind's span covers or meets is left out."""
    text = text or ""
    found = base_spans(text)
    folded = text.lower()
    if any(hint in folded for hint in _HINTS) and ("=" in text or ":" in text):
        found += outside(literal_spans(text), found)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and spans (kind, start, end; code points, end exclusive) of each row of ``docs`` (doc_id, text).

    Null and empty texts have no spans.  Repeated rows are scanned each.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda text: [dict(zip(("kind", "start", "end"), s)) for s in find_secrets(text)])

    return docs.select("doc_id", scan(F.coalesce("text", F.lit(""))).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many credentials of each kind every document holds, and where."""
    found = scan_secrets(read_table(spark, data_dir, "documents", ["doc_id", "text"]))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "literal")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), count("literal"),
    )
