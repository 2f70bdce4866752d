"""Finding credentials in texts, source code and configuration.

Two scans run over each text.  Fixed patterns find well-known forms.  A lexer
then reads assignments (``name = "literal"``, ``"name": "literal"``,
``NAME=literal`` and the like) into name-literal pairs, follows constants into
the names they are assigned to, and scores each literal by how sensitive the
names it reaches are and how much it looks like a password or a generated value.
So ``k = "9f…"; api_secret = k`` marks the literal although ``k`` says nothing.
In ``name: type = "literal"`` the literal belongs to the name before the type.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailpulse.llm.batches import with_text_columns

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("value_start", T.IntegerType()),
    T.StructField("value_end", T.IntegerType()),
]))
KINDS = ("assign", "access", "hex", "literal")
PATTERN_KINDS = KINDS[:3]
THRESHOLD = 0.5
PLACEHOLDER = "[removed]"

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

OPERATOR = re.compile(r"=>|:=|[:=]")
#: A name may be quoted or indexed, and is read backwards from its operator.
NAME_WINDOW = 120
NAME = re.compile(r"""([\w$.-]+)["'\])}]*[ \t]*\Z""")
TERM = re.compile(r"""[ \t]*(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([^\s"',;(){}\[\]<>]+))""")
PLUS = re.compile(r"[ \t]*\+")
#: What may stand between a name's colon and its equals sign: ``str``, ``Optional[str]``, ``string | null``, ``&'static str``.
#: Brackets may hold others one level deep; each is read in one way only, however many follow each other.
_TYPE = (r"""[&*]*+(?:'\w++[ \t]++)?([\w$.]++)"""
         r"""((?:<(?:[^<>\n="]|<[^<>\n="]*+>)*+>|\[(?:[^\[\]\n="]|\[[^\[\]\n="]*+\])*+\])*+[?!]?)""")
ANNOTATION = re.compile(rf"[ \t]*{_TYPE}((?:[ \t]*\|[ \t]*{_TYPE})*)[ \t]*(?==(?![=>~])[ \t]*\S)")
#: Types of text.  Any other single word before an equals sign may be a name, as in ``Note: key = "literal"``.
TEXT_TYPES = {"str", "string", "bytes", "text", "char", "charsequence", "any", "object", "unknown"}
NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

#: How strongly a part of a name speaks for a credential.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "pass": 0.7, "secret": 0.95, "token": 0.8,
    "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "key": 0.5, "auth": 0.5, "api": 0.4, "private": 0.5,
    "access": 0.4, "signing": 0.4, "encryption": 0.4, "bearer": 0.7,
}
#: A name that ends in one of these describes a credential and does not hold it.
DESCRIBES = {"name", "id", "count", "length", "size", "url", "uri", "path", "file", "type", "expiry", "ttl", "limit"}


def name_score(name: str) -> float:
    """Between 0 and 1: how likely a variable of this name holds a credential."""
    parts = [p.lower() for p in NAME_PARTS.findall(name.rpartition(".")[2])]
    if not parts or parts[-1] in DESCRIBES:
        return 0.0
    return 1 - math.prod(1 - SENSITIVE.get(p, 0.0) for p in parts)


def literal_score(value: str, quoted: bool) -> float:
    """Between 0 and 1: how much a literal looks like a credential, by its information in bits.

    A quoted word may be a password.  Without quotes it is rather a name or prose.
    """
    if len(value) < (6 if quoted else 8) or not value.isascii() or any(c.isspace() for c in value):
        return 0.0
    if value[0] in "$%{<" or value == PLACEHOLDER:
        return 0.0
    counts = Counter(value)
    bits = -sum(n * math.log2(n / len(value)) for n in counts.values())
    share = min(1.0, bits / 40)
    if any(c.isdigit() for c in value) and any(c.isalpha() for c in value):
        return share**0.4
    return min(0.75, share**0.4) if quoted else 0.5 * share


def sensitive_literals(text: str) -> list[tuple[int, int]]:
    """Places of literals that reach a sensitive name, in order.

    An assignment keeps its own literals and the assignments of the constants it
    names.  Each passes its name's score back to those, the last one first, so
    a text takes time in proportion to its length.
    """
    constants: dict[str, int] = {}  # the last assignment to each name
    assigned: list[tuple[list[tuple[int, int]], list[int]]] = []
    scores: list[float] = []
    upto, run = 0, (0, 0)
    declared, equals = "", -1  # a name with a type, and the place of its equals sign
    for operator in OPERATOR.finditer(text):
        if operator.start() < upto:
            continue  # inside the literal just read
        name = NAME.search(text, max(upto, operator.start() - NAME_WINDOW), operator.start())
        names = [name[1]] if name else []
        if operator.start() == equals:
            names = [declared] + [n for n in names if n.lower() not in TEXT_TYPES]
        elif names and operator[0] == ":" and (annotation := ANNOTATION.match(text, operator.end())):
            declared, equals = name[1], annotation.end()
            continue
        if not names:
            continue
        at, literals, earlier = operator.end(), [], []
        while True:
            if run[0] <= at < run[1]:  # inside a run without quotes, whose end is known
                start, end, quoted = at, run[1], False
            elif term := TERM.match(text, at):
                (start, end), quoted = term.span(term.lastindex), term.lastindex != 3
                at = term.end()
            else:
                break
            if not quoted and end - start <= NAME_WINDOW and text[start:end] in constants:
                earlier.append(constants[text[start:end]])
            elif end > start:
                literals.append((start, end))
            if quoted:
                upto = at
            else:
                at, run = end, (min(start, run[0]) if end == run[1] else start, end)
            if not (plus := PLUS.match(text, at)):
                break
            at = plus.end()
        constants.update(dict.fromkeys(names, len(assigned)))
        assigned.append((literals, earlier))
        scores.append(max(map(name_score, names)))
    found = []
    for number in reversed(range(len(assigned))):
        (literals, earlier), score = assigned[number], scores[number]
        for k in earlier:
            scores[k] = max(scores[k], score)
        if score:
            found += [(a, b) for a, b in literals
                      if score * literal_score(text[a:b], text[a - 1] in "\"'") >= THRESHOLD]
    return sorted(set(found))


def scan(text: str) -> list[tuple[str, int, int, int, int]]:
    """All spans of one text by start, then kind: (kind, start, end, value start, value end)."""
    found = [("assign", *m.span(), *m.span(1)) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span(), *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), *m.span()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        known = {s[3:] for s in found}
        found += [("literal", *s, *s) for s in sensitive_literals(text) if s not in known]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(df: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``secrets``: the spans of credentials in each text, in code points, end exclusive.

    The value of a span is the credential without its name.  A null or empty
    text has no spans.  A column already called ``secrets`` is replaced.
    """
    new = T.StructType([T.StructField("secrets", SPANS)])
    return with_text_columns(df, text_col, new, lambda: lambda texts: [[scan(t or "") for t in texts]], keep)


def redact(text: str | None) -> str | None:
    """The text with each credential's value replaced by a placeholder."""
    values = sorted((s[3], s[4]) for s in scan(text)) if text else []
    if not values:
        return text
    out, at = [], 0
    for start, end in values:
        if start >= at:
            out += [text[at:start], PLACEHOLDER]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_secrets(df: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with credentials in ``text_col`` replaced by a placeholder."""
    new = T.StructType([T.StructField(text_col, T.StringType())])
    return with_text_columns(df, text_col, new, lambda: lambda texts: [[redact(t) for t in texts]]).select(df.columns)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digests(found: DataFrame) -> DataFrame:
    """Per document: spans by kind, a digest of the pattern spans, and all spans as text."""

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    fixed = F.filter("secrets", lambda s: s["kind"].isin(*PATTERN_KINDS))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(_joined(fixed), 256).alias("base_sha256"),
                        _joined(F.col("secrets")).alias("spans"))
