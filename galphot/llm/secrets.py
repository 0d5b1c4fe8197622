"""Secret scanning with a trigram inverted index.

From each rule's regular expression follows which literal runs a match must hold,
and from those a Boolean query over trigrams: any of several alternatives, each
needing all of its trigrams. Every batch of documents is a segment with an index
of its own, which maps the trigrams that the rules ask for to the documents that
hold them. Intersecting the postings gives a rule's candidates, and only those are
scanned with its expression. Rules without mandatory trigrams scan every document.

Defined results: NULL and empty texts have no spans. Offsets count code points, the
end is exclusive. Matches of one rule never overlap; those of different rules may.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galphot.session import ship_package


@dataclass(frozen=True)
class Rule:
    """A match counts if `group` of `pattern` has at least `least` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
#: A key from its first line through its last one. Where that is missing, through the headers
#: and base64 lines that follow; line breaks may be escaped, quoted or replaced by spaces.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"(?:(?!-----BEGIN )[\s\S]){0,32768}?-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:\\[nr]|[\s>#*|\"'+,])*(?:Proc-Type|DEK-Info):(?:(?!\\[nr])[^\r\n])*)*"
    r"(?:(?:(?:\\[nr]|[\s>#*|\"'+,])*[A-Za-z0-9+/=]{16,})+(?:(?:\\[nr]|[\s>#*|\"'+,])+[A-Za-z0-9+/]+=*(?![^\s\\\"']))?)?)"
)
#: Credentials with a fixed form of their own.
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + MORE_RULES
MAX_ALTERNATIVES = 64


def _runs(items: list, done: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """Literal runs of every alternative after `items` of a parsed expression. The last
    run of an alternative is still open; '' starts a new one."""
    for op, arg in items:
        name = str(op)
        if name == "LITERAL":
            done = [(*a[:-1], a[-1] + chr(arg)) for a in done]
        elif name == "SUBPATTERN":
            done = _runs(arg[3], done)
        elif name == "BRANCH":
            done = [b for branch in arg[1] for b in _runs(branch, done)]
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            least, most, inner = arg
            if (least, most) == (0, 1):
                done = done + _runs(inner, done)
            else:
                for _ in range(min(least, 4)):
                    done = _runs(inner, done)
                if (least, most) != (least, least) or least > 4:
                    done = [(*a, "") for a in done]
        elif name not in ("AT", "ASSERT", "ASSERT_NOT"):
            done = [(*a, "") for a in done]
        done = list(dict.fromkeys(done))
        if len(done) > MAX_ALTERNATIVES:
            done = [("",)]
    return done


@cache
def trigram_query(pattern: str) -> tuple[frozenset[bytes], ...] | None:
    """Alternatives, each a set of trigrams (in lower case) that a match of `pattern`
    must hold; None if some match needs none."""
    from re import _parser

    found = set()
    for runs in _runs(list(_parser.parse(pattern)), [("",)]):
        raw = [r.lower().encode() for r in runs]
        found.add(frozenset(r[i:i + 3] for r in raw for i in range(len(r) - 2)))
    return None if frozenset() in found else tuple(found)


def _code(trigram: bytes) -> int:
    return trigram[0] << 16 | trigram[1] << 8 | trigram[2]


@cache
def _slots(rules: tuple[Rule, ...]) -> tuple[np.ndarray, dict[bytes, int]]:
    """Which trigram codes the rules ask for: a slot by code (0: none), and by trigram."""
    wanted = sorted({t for r in rules for a in trigram_query(r.pattern) or () for t in a})
    table = np.zeros(1 << 24, np.uint16)
    for slot, trigram in enumerate(wanted, 1):
        table[_code(trigram)] = slot
    return table, {t: slot for slot, t in enumerate(wanted, 1)}


def candidates(texts: list[str], rules: tuple[Rule, ...]) -> list[np.ndarray | None]:
    """Per rule: the numbers of the texts that may match, or None for all of them."""
    table, slots = _slots(rules)
    raw = [t.encode("utf-8", "replace").lower() for t in texts]
    postings: list[list[np.ndarray]] = [[] for _ in range(len(slots) + 1)]
    for number, text in enumerate(raw):
        b = np.frombuffer(text, np.uint8).astype(np.uint32)
        if len(b) > 2:
            seen = np.zeros(len(slots) + 1, bool)
            seen[table[b[:-2] << 16 | b[1:-1] << 8 | b[2:]]] = True
            for slot in np.flatnonzero(seen[1:]) + 1:
                postings[slot].append(number)
    lists = [np.array(p, np.int64) for p in postings]
    out: list[np.ndarray | None] = []
    for rule in rules:
        query = trigram_query(rule.pattern)
        if query is None:
            out.append(None)
            continue
        hits = [np.zeros(0, np.int64)]
        for alternative in query:
            shortest, *others = sorted((lists[slots[t]] for t in alternative), key=len)
            for other in others:
                shortest = np.intersect1d(shortest, other, assume_unique=True)
            hits.append(shortest)
        out.append(np.unique(np.concatenate(hits)))
    return out


def find_spans(texts: list[str], rules: tuple[Rule, ...]) -> list[list[tuple[str, int, int]]]:
    """Per text: (kind, start, end) of every match, by start, then in the rules' order."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for order, (rule, numbers) in enumerate(zip(rules, candidates(texts, rules))):
        # A maximal run of one class that must be long can be searched for by its length.
        whole = re.fullmatch(r"(\[[^\]]+\])\+", rule.pattern) if rule.group == 0 else None
        expression = re.compile(f"{whole[1]}{{{rule.least},}}" if whole else rule.pattern, re.ASCII)
        for number in range(len(texts)) if numbers is None else numbers:
            for match in expression.finditer(texts[number]):
                start, end = match.span(rule.group)
                if end - start >= rule.least:
                    found[number].append((match.start(), order, match.end()))
    return [[(rules[o].kind, s, e) for s, o, e in sorted(spans)] for spans in found]


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", out: str = "secret_spans") -> DataFrame:
    """`docs` with `out`: an array of (kind, start, end)."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = find_spans([t or "" for t in batch.column("_text").to_pylist()], rules)
            column = pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in own] for own in spans],
                              pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(len(kept))] + [column], kept + [out])

    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c != out]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text).cast("string").alias("_text"))
    kind = F.lit(None).cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return rows.mapInArrow(apply, rows.drop("_text").withColumn(out, kind).schema)


def span_list(spans: Column) -> Column:
    """kind:start:end of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """`docs` with every span of its text replaced by `mark`; overlapping spans become one."""

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            out = []
            for old, spans in zip(texts, find_spans([t or "" for t in texts], rules)):
                parts, done = [], 0
                for _, start, end in spans:
                    if start >= done:
                        parts += [old[done:start], mark]
                    done = max(done, end)
                out.append(old if not spans else "".join(parts) + old[done:])
            columns = batch.columns
            columns[at] = pa.array(out, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    ship_package(docs.sparkSession)
    at = docs.columns.index(text)
    return docs.mapInArrow(replace, docs.schema)
