"""Find e-mail addresses, IP addresses, card and phone numbers in whole texts.

Patterns give the base spans. A skip-chain conditional random field adds what they miss:
its nodes are the tokens that could be personal data, neighbours in the text share
transition potentials, and repeated or similar tokens, however far apart, share skip
potentials. Loopy message passing makes their labels agree across a document.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
LABELS = len(KINDS) + 1
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match starts where a run of digits does, so a long run is read once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")
TOKEN = re.compile(r"[^ \t-\r]+")
EDGE_MARKS = "\"'`,;:!?<>[]{}|"
ROUNDS = 10
SURE = 0.95
AGREEMENT = 3.0


class Span(NamedTuple):
    kind: int
    start: int
    end: int


class Field(NamedTuple):
    """Log potentials: features x labels, label x next label, label x similar token's label."""

    own: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def passes_luhn(digits: str) -> bool:
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Pattern matches by kind and start; matches that fail their check are dropped."""
    if not TELLING.search(text):
        return []
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            spans.append(Span(0, start, end))
        at = text.find("@", match.end() if match else at + 1)
    digits = lambda m: "".join(c for c in m[0] if "0" <= c <= "9")
    spans += [Span(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    spans += [Span(2, *m.span()) for m in CARD.finditer(text) if 13 <= len(d := digits(m)) <= 19 and passes_luhn(d)]
    spans += [Span(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return spans


def tokens(text: str) -> list[tuple[int, int, int]]:
    """(number among all tokens, start, end) of those with a digit or an at sign."""
    if not TELLING.search(text):
        return []
    return [(k, *m.span()) for k, m in enumerate(TOKEN.finditer(text)) if TELLING.search(m[0])]


def features(token: str) -> np.ndarray:
    """Shape of a token: marks it holds, and its number of digits, dots and letters."""
    core = token.strip(EDGE_MARKS + ".")
    n = sum("0" <= c <= "9" for c in core)
    letters = sum(c.isalpha() for c in core)
    dots = core.count(".")
    groups = re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", core) is not None
    valid = 13 <= n <= 19 and letters == 0 and passes_luhn("".join(c for c in core if "0" <= c <= "9"))
    flags = [True, "@" in core, "@" in core and "." in core.partition("@")[2], core.startswith("+"), "(" in core or ")" in core,
             "-" in core, "=" in core, "/" in core, letters == 0, letters > n, groups, valid, "%" in core or "$" in core]
    return np.array([*flags, *(n == k for k in range(1, 5)), 5 <= n <= 8, 9 <= n <= 12, 13 <= n <= 19, n > 19, *(dots == k for k in range(4))], dtype=float)


FEATURES = len(features("0"))


def edges(text: str, own: list[tuple[int, int, int]]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Pairs of neighbouring tokens, and of tokens that repeat an earlier one's letters and
    digits; a token links to its last repetition only, so a document has few edges."""
    chain = [(k, k + 1) for k in range(len(own) - 1) if own[k + 1][0] == own[k][0] + 1]
    last: dict[str, int] = {}
    skip = []
    for k, (_, start, end) in enumerate(own):
        core = re.sub(r"[^0-9a-z@]", "", text[start:end].lower())
        if core in last and last[core] < k - 1:
            skip.append((last[core], k))
        last[core] = k
    return chain, skip


def token_labels(own: list[tuple[int, int, int]], spans: list[Span]) -> np.ndarray:
    """The kind of the span that each token overlaps, OTHER without one."""
    labels = np.full(len(own), OTHER)
    starts = np.array([s for _, s, _ in own], dtype=int)
    ends = np.array([e for _, _, e in own], dtype=int)
    for span in reversed(spans):
        labels[np.searchsorted(ends, span.start, side="right") : np.searchsorted(starts, span.end)] = span.kind
    return labels


def marginals(field: Field, unary: np.ndarray, chain: list, skip: list) -> np.ndarray:
    """Label probabilities of each token by loopy message passing in the log domain."""
    pairs = np.array([*chain, *skip], dtype=int).reshape(-1, 2)
    potentials = np.concatenate([np.repeat(field.chain[None], len(chain), 0), np.repeat(field.skip[None], len(skip), 0)])
    source = np.concatenate([pairs[:, 0], pairs[:, 1]])
    target = np.concatenate([pairs[:, 1], pairs[:, 0]])
    potentials = np.concatenate([potentials, potentials.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(pairs))
    messages = np.zeros((len(source), LABELS))
    belief = unary
    for _ in range(ROUNDS if len(pairs) else 0):
        rest = (belief[source] - messages[back])[:, :, None] + potentials
        top = rest.max(axis=1)
        new = top + np.log(np.exp(rest - top[:, None]).sum(axis=1))
        messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
        belief = unary.copy()
        np.add.at(belief, target, messages)
    shares = np.exp(belief - belief.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True)


def fit(texts: list[str], steps: int = 300) -> Field:
    """Maximise the pseudo-likelihood of the base spans' labels: each token's label given
    its features and its neighbours' labels. Without tokens nothing is ever added."""
    inputs, targets = [], []
    for text in texts:
        own = tokens(text)
        labels = token_labels(own, base_spans(text))
        near = np.zeros((3, len(own), LABELS))
        chain, skip = edges(text, own)
        for a, b in chain:
            near[0, b, labels[a]] += 1
            near[1, a, labels[b]] += 1
        for a, b in skip:
            near[2, b, labels[a]] += 1
            near[2, a, labels[b]] += 1
        inputs += [np.concatenate([features(text[s:e]), *near[:, k]]) for k, (_, s, e) in enumerate(own)]
        targets += labels.tolist()
    weights = np.zeros((FEATURES + 3 * LABELS, LABELS))
    if targets:
        x, y = np.array(inputs), np.eye(LABELS)[targets]
        for _ in range(steps):
            raw = x @ weights
            share = np.exp(raw - raw.max(axis=1, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
            weights -= 0.5 * (x.T @ (share - y) / len(x) + 1e-4 * weights)
    else:
        weights[0, OTHER] = 10
    before, after, skip = np.split(weights[FEATURES:], 3)
    # Few documents repeat a token, so agreement has a weight of its own before any is seen.
    return Field(weights[:FEATURES], (before + after.T) / 2, (skip + skip.T) / 2 + AGREEMENT * np.eye(LABELS))


def added_spans(text: str, base: list[Span], field: Field) -> list[Span]:
    """Runs of neighbouring tokens that surely have one kind and touch no base span."""
    own = tokens(text)
    if not own:
        return []
    unary = np.array([features(text[s:e]) for _, s, e in own]) @ field.own
    shares = marginals(field, unary, *edges(text, own))
    free = token_labels(own, base) == OTHER
    found: list[Span] = []
    before = None
    for k, (number, start, end) in enumerate(own):
        kind = int(shares[k].argmax())
        if not free[k] or kind == OTHER or shares[k, kind] < SURE:
            continue
        core = text[start:end].strip(EDGE_MARKS)
        start = text.index(core, start)
        end = start + len(core.rstrip("."))
        if before == (number - 1, kind):
            found[-1] = found[-1]._replace(end=end)
        else:
            found.append(Span(kind, start, end))
        before = (number, kind)
    return found


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in sorted(spans))


def find_personal_data(documents: DataFrame, most_documents: int = 2000, longest_line: int = 20_000) -> DataFrame:
    """doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_added of every document.

    documents: doc_id, text; other columns are ignored and a null text counts as empty.
    Spans are kind:start:end in code points, end exclusive, by kind and start. The counts
    and base_sha256 cover the base spans; `spans` has the field's too. The field learns
    from at most `most_documents` documents with a digit or an at sign, drawn evenly by
    hash, and from their lines below `longest_line` characters. Repeated rows each get their row; an empty table gives no rows.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    drawn = rows.where(F.col("text").rlike("[0-9@]") & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents)

    def telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # only the lines with candidates go to the Spark driver
            lines = [line for text in batch.column("text").to_pylist() for line in (text or "").split("\n") if TELLING.search(line)]
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], names=["line"])

    lines = rows.join(F.broadcast(drawn), "doc_id").select("text").mapInArrow(telling, "line string")
    field = fit(sorted(r.line for r in lines.where(F.length("line") < longest_line).collect()))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                base = base_spans(text or "")
                more = added_spans(text or "", base, field)
                counts = [sum(s.kind == k for s in base) for k in range(len(KINDS))]
                found.append((*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(base + more), len(more)))
            columns = zip(*found, strict=True) if found else [[]] * 7
            kinds = [*[pa.int64()] * 4, pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_added"],
            )

    return rows.mapInArrow(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_added long"
    )
