"""Find credentials in texts through a trigram index.

Every rule's regular expression is turned into a Boolean query over trigrams: strings
that any match must contain.  Each run of texts gets an inverted index of the trigrams
that the rules ask for; a rule's postings are intersected and united as its query says,
and only the texts that remain are searched with the expression itself.  A rule without
mandatory trigrams searches every text.

The index is built per run of about a megabyte of text, next to the text it covers, so
nothing is shuffled and no posting list grows with the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from re import _constants as op
from re import _parser

from loomline.llm.text_arrays import LOWER, Texts, texts_of

REDACTED = "[REDACTED]"
MAX_ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the length its last group (or match) must reach."""

    kind: str
    pattern: str
    min_length: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: What follows a private key's first line: everything up to its last line, if a long run of base64 stands
#: in between (prose may name both lines).  Where the last line is missing, the
#: header lines, long runs and whole lines of base64 that come next.  Line ends may be written as escapes.
_LINE_END = r"(?:[\r\n]|\\+[rn])"
_MARGIN = r"""(?:[\s>|"'+,]|\\+[rnt])"""
_KEY_BODY = (
    r"(?:(?=(?>(?:(?!-----(?:BEGIN|END) )[\s\S])*?[A-Za-z0-9+/]{24}))(?:(?!-----BEGIN )[\s\S])*?-----END (?:[A-Z]+ )*PRIVATE KEY-----"
    rf"|(?:{_LINE_END}++[ \t>]*+(?:Proc-Type|DEK-Info): [^\r\n\\]*+)*+"
    rf"(?:{_MARGIN}*+[A-Za-z0-9+/]{{24,}}+=*+|{_LINE_END}{_MARGIN}*+[A-Za-z0-9+/]++=*+(?=[ \t\"',]*+(?:{_LINE_END}|\Z)))*+)"
)
MORE_RULES = (
    Rule("private_key", rf"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----{_KEY_BODY}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("stripe", r"[sr]k_live_[0-9A-Za-z]{24,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("url_login", r"(?<![a-z])[a-z]+://[^\s:/@]{1,64}:[^\s:/@]{4,64}@[A-Za-z0-9.-]+"),
)
RULES = BASE_RULES + MORE_RULES

#: One clause per stretch of fixed text; a clause lists alternative sets of trigrams.
Query = list[set[frozenset[bytes]]]


def trigram_query(pattern: str) -> Query:
    """Clauses that must all hold in any text the pattern matches; none if it has no mandatory trigram.

    Trigrams are bytes of lower-cased text.
    """
    clauses: Query = []

    def close(strings: set[str]) -> None:
        texts = [bytes(LOWER[np.frombuffer(s.encode(), np.uint8)]) for s in strings]
        if texts and min(map(len, texts)) >= 3:
            wanted = {frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in texts}
            clauses.append({a for a in wanted if not any(b < a for b in wanted)})

    def alternatives(items) -> set[str] | None:
        """All strings the items can match, or None if they aren't few and fixed."""
        found = {""}
        for code, value in items:
            if code is op.LITERAL:
                options: set[str] | None = {chr(value)}
            elif code is op.IN and all(c is op.LITERAL for c, _ in value):
                options = {chr(v) for _, v in value}
            elif code is op.BRANCH:
                parts = [alternatives(branch) for branch in value[1]]
                options = None if None in parts else set().union(*parts)
            elif code is op.SUBPATTERN:
                options = alternatives(value[3])
            elif code is op.MAX_REPEAT and value[1] == 1:
                inner = alternatives(value[2])
                options = inner if inner is None or value[0] else inner | {""}
            else:
                options = None
            if options is None or len(found) * len(options) > MAX_ALTERNATIVES:
                return None
            found = {a + b for a, b in product(found, options)}
        return found

    def visit(items) -> None:
        held = {""}
        for item in items:
            options = alternatives([item])
            if options is not None and len(held) * len(options) <= MAX_ALTERNATIVES:
                held = {a + b for a, b in product(held, options)}
                continue
            close(held)
            held = {""}
            if options is not None:
                held = options
            elif item[0] is op.SUBPATTERN:
                visit(item[1][3])
            elif item[0] is op.MAX_REPEAT and item[1][0] >= 1:
                visit(item[1][2])
        close(held)

    visit(_parser.parse(pattern))
    return clauses


class TrigramIndex:
    """Postings of chosen trigrams over one run of texts."""

    def __init__(self, texts: Texts, numbers: np.ndarray):
        self.n = len(texts.bounds) - 1
        data = LOWER[texts.data].astype(np.int32)
        code = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:] if len(data) > 2 else np.zeros(0, np.int32)
        number = numbers[code]
        at = np.flatnonzero(number)
        owner = np.searchsorted(texts.bounds, at, side="right") - 1
        inside = at + 3 <= texts.bounds[owner + 1]
        pairs = np.unique(number[at[inside]].astype(np.int64) * self.n + owner[inside])
        self.numbers, self.texts = pairs // max(1, self.n), pairs % max(1, self.n)

    def postings(self, number: int) -> np.ndarray:
        a, b = np.searchsorted(self.numbers, [number, number + 1])
        return self.texts[a:b]

    def search(self, query: Query, number_of: dict[bytes, int]) -> np.ndarray:
        """The texts that satisfy every clause, ascending; all texts if there is none."""
        found = np.arange(self.n)
        for clause in query:
            either = [np.zeros(0, np.int64)]
            for trigrams in clause:
                lists = sorted((self.postings(number_of[t]) for t in trigrams), key=len)
                both = lists[0]
                for other in lists[1:]:
                    both = np.intersect1d(both, other, assume_unique=True)
                either.append(both)
            found = np.intersect1d(found, np.concatenate(either))
        return found


class Scanner:
    """Searches runs of texts for all rules."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = [(rule, re.compile(rule.pattern), trigram_query(rule.pattern)) for rule in rules]
        wanted = sorted({t for _, _, query in self.rules for clause in query for group in clause for t in group})
        self.number_of = {t: i + 1 for i, t in enumerate(wanted)}
        self.numbers = np.zeros(1 << 24, np.uint16)
        for t, i in self.number_of.items():
            self.numbers[int.from_bytes(t, "big")] = i

    def spans(self, texts: Texts, strings: list[str | None]) -> list[list[tuple[int, int, int]]]:
        """Per text its (start, rule number, end) in order; code points, end exclusive."""
        index = TrigramIndex(texts, self.numbers)
        found: list[list[tuple[int, int, int]]] = [[] for _ in strings]
        for k, (rule, pattern, query) in enumerate(self.rules):
            for i in index.search(query, self.number_of):
                for match in pattern.finditer(strings[i] or ""):
                    if match.end(match.lastindex or 0) - match.start(match.lastindex or 0) >= rule.min_length:
                        found[i].append((match.start(), k, match.end()))
        for spans in found:
            spans.sort()
        return found


def scan_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end), for every row of ``docs``.

    Null and empty texts have none.  Rows are neither dropped nor merged.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        kinds = [rule.kind for rule in rules]
        for batch in batches:
            for texts in texts_of(batch["text"]):
                part = batch.slice(texts.first, len(texts.bounds) - 1)
                spans = scanner.spans(texts, part["text"].to_pylist())
                secrets = [[{"kind": kinds[k], "start": a, "end": b} for a, k, b in found] for found in spans]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(secrets, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))],
                    ["doc_id", "secrets"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        scan, "doc_id long, secrets array<struct<kind:string,start:long,end:long>>"
    )


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with every span replaced; overlapping spans are replaced as one."""
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by a marker.

    All rows and columns stay; ``n_chars``, where there is one, follows the new text.
    """

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            strings, column = [], batch.schema.get_field_index("text")
            for texts in texts_of(batch["text"]):
                part = batch["text"].slice(texts.first, len(texts.bounds) - 1).to_pylist()
                strings += [redact(s, f) if f else s for s, f in zip(part, scanner.spans(texts, part), strict=True)]
            yield batch.set_column(column, batch.schema.field(column), pa.array(strings, batch.schema.field(column).type))

    changed = docs.mapInArrow(change, docs.schema)
    if "n_chars" not in docs.columns:
        return changed
    length = F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType)
    return changed.withColumn("n_chars", length)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets per document: counts of the base kinds, their digest, and all spans as ``kind:start:end``."""
    base = [rule.kind for rule in BASE_RULES]

    def joined(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
        )

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    found = scan_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
