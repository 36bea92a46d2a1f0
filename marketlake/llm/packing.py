"""Pack tokenised documents into as few fixed-size training sequences as possible.

Best-fit decreasing is planned over the histogram of piece lengths, not over pieces: at
most `capacity` lengths reach the planner whatever the size of the corpus. Pieces then
take the planned slots by joining on their rank within their length. Ranks are counted
per (length, salt), so pieces of one very common length are numbered by many tasks.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shared import stored
from .words import Numbered, ranges, span_hashes, spans_at, text_buffers, text_slices, word_spans

SALTS = 256
CACHED_WORDS = 2_000_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Slots(NamedTuple):
    """`pieces` pieces of one length, from rank `first_rank` on, put `per_sequence` at a
    time at `first_offset` into the sequences from `first_sequence` on."""

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def plan_slots(histogram: dict[int, int], capacity: int) -> list[Slots]:
    """Best-fit decreasing over counts: every length goes where least room stays free.

    Sequences with equal room are handled as one run. A run that takes a length keeps
    less than half of its room, so the plan stays in proportion to the lengths alone.
    """
    plan: list[Slots] = []
    free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room: (first sequence, sequences)
    sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        for room in range(length, capacity + 1):
            if room == capacity:
                new = -(-left // (capacity // length))
                free[room].append((sequences, new))
                sequences += new
            while free[room] and left:
                first, count = free[room].pop()
                each = room // length
                for taken, per in ((min(count, left // each), each), (1, left % each)):
                    if not (count and left and taken and per) or taken * per > left:
                        continue
                    plan.append(Slots(length, rank, taken * per, per, first, capacity - room))
                    free[room - per * length].append((first, taken))
                    rank, left = rank + taken * per, left - taken * per
                    first, count = first + taken, count - taken
                if count:
                    free[room].append((first, count))
            if not left:
                break
    return plan


class WordIds:
    """Token ids of words, found once per distinct word and kept by the word's hash.

    The vocabulary drops white space and its pattern never joins across it, so a text's
    ids are those of its words in order. The tokenizer lower-cases, as the hash does. The
    letters and the marks of a word are tokens of their own: Latin letters go straight to
    the merges, each normalised as the tokenizer does it, and any other word takes the
    tokenizer's whole path.
    """

    PLAIN = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]*)([!-&(-/:-@\\[-`{-~]*)")

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        letters = [chr(c) for c in range(0x41, 0x100) if self.PLAIN.fullmatch(chr(c)) and chr(c).isalpha()]
        as_read = lambda c: self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(c))
        self.letters = str.maketrans({c: as_read(c)[0][0] for c in letters})
        self._forget()

    def _forget(self) -> None:
        self.parts: dict[str, bytes] = {"": b""}
        self.words = Numbered()
        self.pool, self.sizes = np.zeros(0, dtype="<u4"), np.zeros(0, dtype=np.int64)

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode(self, word: bytes) -> bytes:
        text = word.decode()
        plain = self.PLAIN.fullmatch(text)
        if not plain:
            return self._whole(text)
        letters, marks = plain[1].translate(self.letters), plain[2]
        if letters not in self.parts:
            ids = [t.id for t in self.tokenizer.model.tokenize(letters)]
            self.parts[letters] = struct.pack(f"<{len(ids)}I", *ids)
        if marks not in self.parts:
            self.parts[marks] = self._whole(marks)
        return self.parts[letters] + self.parts[marks]

    def find(self, hashes: np.ndarray, words_at: Callable[[np.ndarray], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Where in `pool` the ids of every word begin, and how many they are; words_at gives
        words by their places in `hashes`."""
        if len(self.sizes) > CACHED_WORDS:
            self._forget()
        number, new = self.words.number(hashes)
        packed = [self._encode(word) for word in words_at(new)]
        self.pool = np.concatenate((self.pool, np.frombuffer(b"".join(packed), dtype="<u4")))
        self.sizes = np.concatenate((self.sizes, np.fromiter(map(len, packed), np.int64, len(packed)) // 4))
        return (np.cumsum(self.sizes) - self.sizes)[number], self.sizes[number]


def encode_texts(texts: pa.Array, ids_of: WordIds) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts in a row, 0 after each text, and where each text begins (n + 1)."""
    data, offsets = text_buffers(texts)
    first, last = word_spans(data, offsets)
    begins, sizes = ids_of.find(span_hashes(data, first, last), lambda at: spans_at(data, first[at], last[at]))
    ends = np.searchsorted(first, offsets)[1:]
    begins, sizes = np.insert(begins, ends, len(ids_of.pool)), np.insert(sizes, ends, 1)
    after = np.cumsum(sizes)
    ids = np.append(ids_of.pool, np.uint32(0))[ranges(begins, sizes)]
    return ids, np.concatenate(([0], after[ends + np.arange(len(ends))]))


def _cut(tokenizer_json: str, capacity: int, keep_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids_of = WordIds(tokenizer_json)
        for batch in text_slices(batches):
            ids, begins = encode_texts(batch.column("text"), ids_of)
            pieces = -(-np.diff(begins) // capacity)
            of = np.repeat(np.arange(len(pieces)), pieces)
            piece = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(np.diff(begins)[of] - start, capacity)
            first, data = 4 * (begins[of] + start), memoryview(ids).cast("B")
            crc = [zlib.crc32(data[a : a + n]) for a, n in zip(first.tolist(), (4 * length).tolist(), strict=True)]
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(of)), "piece": pa.array(piece, pa.int32()), "start": pa.array(start),
                "length": pa.array(length), "ids_crc32": pa.array(crc, pa.int64()),
            }
            if keep_ids:  # pieces follow each other in `ids` without gaps
                columns["ids"] = pa.ListArray.from_arrays(np.cumsum([0, *length], dtype=np.int32), pa.array(ids.view("<i4")))
            yield pa.RecordBatch.from_pydict(columns)

    return cut


def pack_documents(
    documents: DataFrame, tokenizer_json: str, capacity: int = 2048, keep_ids: bool = False
) -> DataFrame:
    """One row per piece of a document with its place in a sequence.

    documents: doc_id, text; other columns are ignored. `tokenizer_json` is the content
    of a `tokenizers` file whose pattern does not join text across white space. Every
    document ends with token 0, so an empty or null text is one piece of length 1.
    Documents of more than `capacity` tokens are cut into pieces of `capacity`; shorter
    ones are never cut. Repeated rows are packed as often as they occur; an empty table
    gives no rows. With `keep_ids` each row carries its token ids.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = PIECE_SCHEMA + (", ids array<int>" if keep_ids else "")
    pieces = stored(rows.mapInArrow(_cut(tokenizer_json, capacity, keep_ids), schema), "pieces").withColumn(
        "salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int")
    )
    counts = stored(pieces.groupBy("length", "salt").agg(F.count("*").alias("n")), "lengths")
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(
        [tuple(s) for s in plan_slots(histogram, capacity)],
        "length long, first_rank long, pieces long, per_sequence long, first_sequence long, first_offset long",
    )
    before = counts.select(
        "length", "salt", (F.sum("n").over(Window.partitionBy("length").orderBy("salt")) - F.col("n")).alias("before")
    )
    own = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece"))
    ranked = pieces.withColumn("own", own - 1).join(before, ["length", "salt"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("own"))
    # The plan is bounded by `capacity`, not by the corpus.
    placed = ranked.join(
        F.broadcast(plan.withColumnRenamed("length", "of")),
        (F.col("length") == F.col("of"))
        & (F.col("rank") >= F.col("first_rank"))
        & (F.col("rank") < F.col("first_rank") + F.col("pieces")),
    )
    nth = F.col("rank") - F.col("first_rank")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset"),
        *(["ids"] if keep_ids else []),
    )
