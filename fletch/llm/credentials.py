"""Find secrets (passwords, access keys, tokens) in texts with an index.

Every rule is a regular expression. `trigram_query` reads from the expression
which three-letter sequences any match must hold, as a Boolean query. Texts
are indexed in segments of a few megabytes: one pass over the bytes lists, for
every trigram that some rule asks for, the rows that hold it. Intersecting
these postings gives the rows worth searching; only there does the expression
itself run. Rules without a mandatory trigram (a run of hexadecimal digits)
search every row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fletch.llm.frames import byte_view, documents, map_texts

# A set of alternative strings longer than this is not followed further.
MAX_ALTERNATIVES = 32


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of `pattern` whose `group` has at least
    `least` characters. Shorter matches are dropped without another try."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
         group=2, least=12),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Published formats of service credentials.
SERVICE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("bearer", r"(?i:authorization: *bearer) +[A-Za-z0-9._~+/=-]{16,}"),
    Rule("url_login", r"[a-z][a-z0-9+.]{1,20}://[^\s:/@]{1,64}:[^\s:/@]{3,64}@"),
)

RULES = BASE_RULES + SERVICE_RULES


def _strings(item) -> set[str] | None:
    """All strings that a part of an expression matches, in lower case, or
    None if there are many."""
    kind, arg = item
    if kind is op.LITERAL:
        return {chr(arg).lower()}
    if kind is op.AT or kind in (op.ASSERT, op.ASSERT_NOT):
        return {""}
    if kind is op.IN:
        if all(k is op.LITERAL for k, _ in arg):
            return {chr(a).lower() for _, a in arg}
        return None
    if kind is op.SUBPATTERN:
        return _joined(arg[-1])
    if kind is op.BRANCH:
        parts = [_joined(p) for p in arg[1]]
        return None if None in parts else set().union(*parts)
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and arg[1] == 1:
        inner = _joined(arg[2])
        return inner if inner is None or arg[0] else inner | {""}
    return None


def _joined(sequence) -> set[str] | None:
    out = {""}
    for item in sequence:
        more = _strings(item)
        if more is None or len(out) * len(more) > MAX_ALTERNATIVES:
            return None
        out = {a + b for a in out for b in more}
    return out


def _grams(strings: set[str]):
    """Query for "one of these strings": any of (all trigrams of it)."""
    if any(len(s) < 3 or not s.isascii() for s in strings):
        return None
    options = [{s[i:i + 3] for i in range(len(s) - 2)} for s in sorted(strings)]
    return ("any", tuple(("all", tuple(sorted(o))) for o in options))


def _required(sequence) -> list:
    """Queries that hold for every match of a sequence."""
    found, run = [], {""}

    def close():
        if (query := _grams(run)) is not None:
            found.append(query)

    for item in sequence:
        more = _strings(item)
        if more is not None and len(run) * len(more) <= MAX_ALTERNATIVES:
            run = {a + b for a in run for b in more}
            continue
        close()
        run = more if more is not None else {""}
        kind, arg = item
        if more is None and kind is op.SUBPATTERN:
            found += _required(arg[-1])
        elif more is None and kind is op.BRANCH:
            parts = [_required(p) for p in arg[1]]
            if all(parts):
                found.append(("any", tuple(("all", tuple(p)) for p in parts)))
        elif more is None and kind in (op.MAX_REPEAT, op.MIN_REPEAT) and arg[0] >= 1:
            found += _required(arg[2])
    close()
    return found


def trigram_query(pattern: str):
    """Boolean query over lower-case trigrams that every match satisfies:
    nested ("all", parts) and ("any", parts); None if nothing is mandatory."""
    parts = _required(_parser.parse(pattern))
    return ("all", tuple(parts)) if parts else None


def _trigrams(query) -> set[str]:
    return {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1]))


class SegmentIndex:
    """Postings of chosen trigrams over the rows of one segment."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, slots: np.ndarray, grams: list[str]):
        self.rows = len(offsets) - 1
        self.postings = {g: np.zeros(self.rows, bool) for g in grams}
        if len(data) < 3:
            return
        low = np.where((data >= 65) & (data <= 90), data | 32, data).astype(np.uint32)
        found = slots[low[:-2] | low[1:-1] << 8 | low[2:] << 16]
        at = np.flatnonzero(found)
        row = np.searchsorted(offsets, at, side="right") - 1
        inside = at + 3 <= offsets[row + 1]
        slot = found[at]
        for i, gram in enumerate(grams, 1):
            self.postings[gram][row[inside & (slot == i)]] = True

    def rows_for(self, query) -> np.ndarray:
        if query is None:
            return np.ones(self.rows, bool)
        if isinstance(query, str):
            return self.postings[query]
        parts = [self.rows_for(q) for q in query[1]]
        return (np.logical_and if query[0] == "all" else np.logical_or).reduce(parts)


@lru_cache(maxsize=4)
def _compiled(rules: tuple[Rule, ...]):
    queries = [trigram_query(r.pattern) for r in rules]
    grams = sorted(set().union(*(_trigrams(q) for q in queries if q)))
    slots = np.zeros(1 << 24, np.uint8 if len(grams) < 256 else np.uint16)
    for i, gram in enumerate(grams, 1):
        slots[int.from_bytes(gram.encode(), "little")] = i
    return [re.compile(r.pattern, re.ASCII) for r in rules], queries, grams, slots


def find_secrets(texts: pa.Array, rules: tuple[Rule, ...] = RULES) -> list[list[dict]]:
    """Spans of every rule in every text of a column, by start, then in the
    order of the rules."""
    patterns, queries, grams, slots = _compiled(rules)
    index = SegmentIndex(*byte_view(texts), slots, grams)
    found: list[list] = [[] for _ in range(len(texts))]
    for order, (rule, pattern, query) in enumerate(zip(rules, patterns, queries)):
        for row in np.flatnonzero(index.rows_for(query)).tolist():
            for m in pattern.finditer(texts[row].as_py() or ""):
                if m.end(rule.group) - m.start(rule.group) >= rule.least:
                    found[row].append((m.start(), order, m.end()))
    return [[{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in sorted(spans)]
            for spans in found]


def scan_secrets(docs: DataFrame, keep: list[str], text: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The columns `keep` and `secrets`, an array of (kind, start, end) with
    code-point offsets, end exclusive. One row for each row of `docs`; null
    and empty texts have no secrets. There is no shuffle, so repeated rows
    and busy sources cost what their text costs."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return map_texts(docs, keep, text, "secrets array<struct<kind:string,start:int,end:int>>",
                     lambda texts: [pa.array(find_secrets(texts, rules), kind)])


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their
    spans and the list of all spans."""
    found = scan_secrets(documents(spark, base_dir), ["doc_id"])
    kinds = [r.kind for r in BASE_RULES]
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *chosen: F.filter("secrets", lambda s: s["kind"].isin(*chosen))
    return found.select(
        "doc_id",
        *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(written(of(*kinds)), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"))
