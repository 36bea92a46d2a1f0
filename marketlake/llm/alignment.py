"""Align the tokens of two tokenizers over the bytes of each text, with sparse matrices.

The matrix of A tokens by bytes, times that of bytes by B tokens, links tokens that overlap.
Where neither tokenizer has a token across a byte boundary, a new group of tokens begins.
The matrix of A ids by groups, times that of groups by B ids, links all tokens that share a
group. Entries count equal ids, so a long group of a few ids stays small.

Neither tokenizer has a token across a single space between words, so each distinct word is
encoded and aligned once per worker, and a text's links are one more product: texts by
words, times words by links.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import stored
from .words import CASED_BYTE_VALUE, Numbered, ranges, span_hashes, spans_at, text_buffers, text_slices

CACHED_WORDS = 1_000_000
WORDS_AT_ONCE = 50_000
SLICE_LINKS = 4_000_000
#: How byte-level tokenizers of this kind split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes)))


class Csr(NamedTuple):
    """A sparse matrix: row i has `values` in `columns` from starts[i] to starts[i + 1]."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def summed(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int) -> Csr:
    """The matrix of these entries; those of one place are added up."""
    width = int(columns.max(initial=0)) + 1
    place = rows * width + columns
    if (place[1:] < place[:-1]).any():
        order = np.argsort(place)
        place, values = place[order], values[order]
    new = np.ones(len(place), dtype=bool)
    new[1:] = place[1:] != place[:-1]
    first = np.flatnonzero(new)
    totals = np.add.reduceat(values, first) if len(first) else values
    rows, columns = np.divmod(place[first], width)
    return Csr(_starts(np.bincount(rows, minlength=height)), columns, totals)


def product(a: Csr, b: Csr) -> Csr:
    """a times b, row by row: each entry of a row of `a` adds its multiple of a row of `b`."""
    sizes = np.diff(b.starts)[a.columns]
    at = ranges(b.starts[a.columns], sizes)
    return summed(np.repeat(a.rows, sizes), b.columns[at], np.repeat(a.values, sizes) * b.values[at], len(a.starts) - 1)


def _ones(starts: np.ndarray, columns: np.ndarray) -> Csr:
    return Csr(starts, columns, np.ones(len(columns), dtype=np.int64))


def overlaps(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Csr:
    """A tokens by B tokens: how many bytes they share, from the bytes of each token in order."""
    size = int(sizes_a.sum())
    of_b = np.repeat(np.arange(len(sizes_b)), sizes_b)
    return product(_ones(_starts(sizes_a), np.arange(size)), _ones(np.arange(size + 1), of_b))


def groups(links: Csr, tokens_b: int) -> tuple[np.ndarray, np.ndarray]:
    """The group of every A token and of every B token. A group ends where no B token
    overlaps both an A token and the next one."""
    if not len(links.columns):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    first, last = links.columns[links.starts[:-1]], links.columns[links.starts[1:] - 1]
    of_a = np.concatenate(([0], np.cumsum(last[:-1] < first[1:])))
    of_b = np.zeros(tokens_b, dtype=np.int64)
    of_b[links.columns] = of_a[links.rows]
    return of_a, of_b


class Vocabularies:
    """Both tokenizers, and the bytes of each of their tokens."""

    def __init__(self, byte_bpe_json: str, piece_model: bytes):
        import sentencepiece
        import tiktoken

        # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        rest = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(rest)}
        model = json.loads(byte_bpe_json)["model"]
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != list(range(256, 256 + len(merged))):
            raise ValueError("the byte-level vocabulary must number its merges in their order")
        own = {k: bytes(byte_of[c] for c in name) for name, k in model["vocab"].items() if k < 256 + len(merged)}
        self.bytes_a = [own[k] for k in range(len(own))]
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks={t: k for k, t in own.items()}, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = range(self.b.get_piece_size())
        self.bytes_b = [
            bytes([int(self.b.id_to_piece(k)[3:5], 16)]) if self.b.is_byte(k) else self.b.id_to_piece(k).replace("▁", " ").encode()
            for k in pieces
        ]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in own]) for own in (self.bytes_a, self.bytes_b))
        # Each id with what follows it: a token of its side, the other side, the next group, nothing.
        most = max(len(self.bytes_a), len(self.bytes_b))
        self.written = [f"{k}{after}".encode() for k in range(most) for after in (",", "|", ";", "")]
        self.written_size = np.array([len(w) for w in self.written])

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids and tokens per word of A, then of B, for words with a space before each."""
        a = [self.a.encode_ordinary(f" {w}") for w in words]
        b = self.b.encode(words, num_threads=1)
        flat = lambda ids: (np.fromiter(chain.from_iterable(ids), np.int64), np.fromiter(map(len, ids), np.int64, len(ids)))
        return *flat(a), *flat(b)


class Words:
    """What is known of each distinct word: tokens, groups and links, and the groups as text."""

    def __init__(self, vocabularies: Vocabularies):
        self.vocabularies = vocabularies
        self.forget()

    def forget(self) -> None:
        self.seen, self.written = Numbered(), []
        self.facts = np.zeros((0, 5), dtype=np.int64)  # differs, A tokens, B tokens, groups, links
        self.links = _ones(np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int64))

    def number(self, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The number of each word data[first:last], by which the other members list it."""
        if len(self.written) > CACHED_WORDS:
            self.forget()
        numbers, new = self.seen.number(span_hashes(data, first, last, CASED_BYTE_VALUE))
        found = [self._align(spans_at(data, first[at], last[at])) for at in np.split(new, range(WORDS_AT_ONCE, len(new), WORDS_AT_ONCE))]
        self.facts = np.concatenate([self.facts, *(f for f, _ in found)])
        matrices = [self.links, *(m for _, m in found)]
        self.links = Csr(_starts(np.concatenate([np.diff(m.starts) for m in matrices])), *(np.concatenate([m[k] for m in matrices]) for k in (1, 2)))
        return numbers

    def _align(self, words: list[bytes]) -> tuple[np.ndarray, Csr]:
        v = self.vocabularies
        ids_a, n_a, ids_b, n_b = v.encode([w.decode() for w in words])
        size = np.array([len(w) + 1 for w in words], dtype=np.int64)
        of_a, of_b = (np.repeat(np.arange(len(words)), n) for n in (n_a, n_b))
        differs = np.zeros(len(words), dtype=bool)
        for ids, of, sizes, own in ((ids_a, of_a, v.sizes_a, v.bytes_a), (ids_b, of_b, v.sizes_b, v.bytes_b)):
            differs |= np.bincount(of, sizes[ids], len(words)) != size
            same = ~differs
            joined = np.frombuffer(b"".join([own[k] for k in ids[same[of]].tolist()]), dtype=np.uint8)
            wanted = np.frombuffer(b"".join([b" " + w for w, s in zip(words, same.tolist(), strict=True) if s]), dtype=np.uint8)
            differs[np.repeat(np.flatnonzero(same), size[same])[joined != wanted]] = True
        ids_a, of_a, ids_b, of_b = ids_a[~differs[of_a]], of_a[~differs[of_a]], ids_b[~differs[of_b]], of_b[~differs[of_b]]

        group_a, group_b = groups(overlaps(v.sizes_a[ids_a], v.sizes_b[ids_b]), len(ids_b))
        count = int(group_a[-1]) + 1 if len(group_a) else 0
        word_of = np.zeros(count, dtype=np.int64)
        word_of[group_a] = of_a
        # One row for each A id of a group, so equal tokens are counted and not repeated.
        of_group = summed(group_a, ids_a, np.ones(len(ids_a), dtype=np.int64), count)
        by_group = Csr(np.arange(len(of_group.columns) + 1), of_group.rows, of_group.values)
        linked = product(by_group, summed(group_b, ids_b, np.ones(len(ids_b), dtype=np.int64), count))
        pairs = of_group.columns[linked.rows] * len(v.bytes_b) + linked.columns
        links = summed(word_of[of_group.rows[linked.rows]], pairs, linked.values, len(words))

        per_word = lambda of, values=None: np.bincount(of, values, len(words)).astype(np.int64)
        facts = np.stack([differs, per_word(of_a), per_word(of_b), per_word(word_of), per_word(links.rows, links.values)], axis=1).astype(np.int64)
        # Within a group the A tokens come first, then the B tokens.
        group, side = np.concatenate((group_a, group_b)), np.repeat([0, 1], [len(ids_a), len(ids_b)])
        order = np.lexsort((side, group))
        group, side, ids = group[order], side[order], np.concatenate((ids_a, ids_b))[order]
        of = word_of[group]
        after = np.full(len(ids), 3)
        after[:-1] = np.where(of[1:] != of[:-1], 3, np.where(group[1:] != group[:-1], 2, side[1:] - side[:-1]))
        code = ids * 4 + after
        text = b"".join([v.written[k] for k in code.tolist()])
        ends = np.cumsum(np.bincount(of, v.written_size[code], len(words))).astype(np.int64).tolist()
        self.written += [text[a:b] for a, b in zip([0, *ends], ends, strict=False)]
        return facts, links


def _cut_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte + 1 of the pieces between single spaces that stand between other
    characters. Beyond ASCII, characters of blocks that have white space count as such."""
    at = np.flatnonzero(data == 0x20)
    text = np.searchsorted(offsets, at, side="right")
    at = at[(at > offsets[text - 1]) & (at + 1 < offsets[np.minimum(text, len(offsets) - 1)])]
    before, two, three, after = (data[np.maximum(at + k, 0)] for k in (-1, -2, -3, 1))
    wide = lambda lead: (lead >= 0xE1) & (lead <= 0xE3)
    blank = (before <= 0x20) | ((before >= 0x80) & ((two == 0xC2) | wide(three))) | (after <= 0x20) | (after == 0xC2) | wide(after)
    at = at[~blank]
    full = np.flatnonzero(np.diff(offsets))
    return np.sort(np.concatenate((offsets[full], at + 1))), np.sort(np.concatenate((at, offsets[full + 1])))


FACTS = ["n_a", "n_b", "n_groups", "n_links"]
LINKED = pa.schema(
    [("slice", pa.int64()), ("doc_id", pa.int64())] + [(c, pa.int64()) for c in FACTS]
    + [("groups", pa.string()), ("groups_sha256", pa.string())] + [(c, pa.binary()) for c in ("links", "counts", "texts")]
)
LINKED_COLUMNS = "slice long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, groups_sha256 string, links binary, counts binary, texts binary"


def _link(byte_bpe_json: str, piece_model: bytes, keep_groups: bool):
    """For every text its facts and linked id pairs. After each slice of texts, one row lists
    the slice's pairs and how many of its texts have each."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(Vocabularies(byte_bpe_json, piece_model))
        slice_id, own, held = uuid.uuid4().int >> 65, [], 0

        def slice_row() -> pa.RecordBatch:
            pairs, which = np.unique(np.concatenate([p for p, _ in own]), return_inverse=True)
            texts = np.zeros(len(pairs), dtype=np.int64)
            np.add.at(texts, which, np.concatenate([n for _, n in own]))
            return pa.RecordBatch.from_pylist([{"slice": slice_id, "links": pairs.astype("<i8").tobytes(), "texts": texts.astype("<i8").tobytes()}], LINKED)

        for batch in text_slices(batches):
            rows = batch.num_rows
            data, offsets = text_buffers(batch.column("text"))
            first, last = _cut_words(data, offsets)
            number, starts = words.number(data, first, last), np.searchsorted(first, offsets)
            of = np.repeat(np.arange(rows), np.diff(starts))
            facts = np.stack([np.bincount(of, words.facts[number, k], rows) for k in range(5)], axis=1).astype(np.int64)
            good = (facts[:, 0] == 0) & (np.diff(starts) > 0)
            facts[~good] = 0
            links = product(_ones(_starts(np.diff(starts) * good), number[good[of]]), words.links)
            # Most texts share their pairs, so counts take far less room than the links themselves.
            own.append(np.unique(links.columns, return_counts=True))
            held += len(links.columns)
            written = [
                b";".join([words.written[k] for k in number[a:b].tolist()]) if is_good else b""
                for a, b, is_good in zip(starts.tolist(), starts[1:].tolist(), good.tolist(), strict=False)
            ]
            packed = [
                pa.array([values[a:b].astype("<i8").tobytes() for a, b in zip(links.starts, links.starts[1:], strict=False)], pa.binary())
                for values in (links.columns, links.values)
            ]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(rows, slice_id)), batch.column("doc_id"), *(pa.array(facts[:, k]) for k in range(1, 5)),
                pa.array([w.decode() for w in written]) if keep_groups else pa.nulls(rows, pa.string()),
                pa.array([hashlib.sha256(w).hexdigest() if w else "" for w in written], pa.string()), *packed, pa.nulls(rows, pa.binary()),
            ], schema=LINKED)
            if held > SLICE_LINKS:
                yield slice_row()
                slice_id, own, held = uuid.uuid4().int >> 65, [], 0
        if own:
            yield slice_row()

    return link


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            pairs, texts = (np.frombuffer(row[c], dtype="<i8") for c in ("links", "texts"))
            for at in range(0, len(pairs), 100_000):
                own = pairs[at : at + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), row["slice"])), pa.array(own), pa.array(texts[at : at + 100_000])], names=["slice", "pair", "texts"])


def _rate(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """Add up over each text's links what is known of the slice's pairs."""
    order = np.argsort(known["pair"].to_numpy())
    pairs, texts, best = (known[c].to_numpy()[order] for c in ("pair", "texts", "is_best"))
    sums = []
    for links, counts in zip(rows["links"], rows["counts"], strict=True):
        at, n = np.searchsorted(pairs, np.frombuffer(links, dtype="<i8")), np.frombuffer(counts, dtype="<i8")
        sums.append((int(n @ best[at].astype(np.int64)), int(n @ texts[at])))
    return rows[["doc_id", *FACTS]].assign(
        n_best=[b for b, _ in sums], count_sum=[c for _, c in sums], groups_sha256=rows["groups_sha256"], groups=rows["groups"]
    )


def align_tokens(documents: DataFrame, byte_bpe_json: str, piece_model: bytes, keep_groups: bool = False) -> DataFrame:
    """One row per document: how its tokens by two tokenizers correspond.

    documents: doc_id, text; other columns are ignored. A is the content of a
    `tokenizers` file of byte-level merges,  applied to the text after a space, B a `sentencepiece` model that adds that
    space itself; no piece of B may have a space after another character. n_a, n_b, n_groups and n_links
    count tokens, groups and links; a link is an A and a B token in one group. The count of an
    id pair is how many documents link it: n_best counts the links with the highest count of
    their A id, count_sum adds up all counts. groups_sha256 is the digest of the groups' text
    `a1,a2|b1;a3|b2,b3`, which keep_groups returns as well. Null and empty texts, and those
    that the tokens do not give back byte by byte, have zeros and ''. Repeated rows each count
    as a document and get their row; an empty table gives no rows.
    """
    import sentencepiece

    columns = sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    linked = stored(rows.mapInArrow(_link(byte_bpe_json, piece_model, keep_groups), LINKED_COLUMNS), "token-links")
    pairs = linked.where("texts is not null").select("slice", "links", "texts").mapInArrow(_pairs, "slice long, pair long, texts long")
    counts = stored(pairs.groupBy("pair").agg(F.sum("texts").alias("texts")), "pair-counts").withColumn("a", F.expr(f"pair div {columns}"))
    # One row for each A id at most, so the vocabulary bounds what every task gets.
    best = F.broadcast(counts.groupBy("a").agg(F.max("texts").alias("most")))
    known = pairs.select("slice", "pair").join(counts.join(best, "a").select("pair", "texts", (F.col("texts") == F.col("most")).alias("is_best")), "pair")
    return linked.where("texts is null").groupBy("slice").cogroup(known.groupBy("slice")).applyInPandas(
        _rate, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, groups string"
    )
