"""Token alignment against whole texts encoded by both tokenizers, group by group."""

from __future__ import annotations

import hashlib
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from marketlake.llm import alignment, queries

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def files() -> tuple[str, bytes]:
    return queries._tokenizer_file(FILES[0]).decode(), queries._tokenizer_file(FILES[1])


def aligned(texts: dict[int, str | None], files: tuple[str, bytes]) -> dict[int, tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_tokens, b_tokens = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    a_tokens.encode_special_tokens = True
    own = alignment.Vocabularies(*files)
    facts, links, documents = {}, {}, Counter()
    for k, text in texts.items():
        whole = f" {text or ''}".encode()
        a = a_tokens.encode(f" {text}").ids if text else []
        b = b_tokens.encode(text) if text else []
        links[k] = Counter()
        if not text or any(b"".join(names[t] for t in ids) != whole for names, ids in ((own.bytes_a, a), (own.bytes_b, b))):
            facts[k] = (0, 0, 0, "")
            continue
        ends = [np.cumsum([len(names[t]) for t in ids]) for names, ids in ((own.bytes_a, a), (own.bytes_b, b))]
        cuts = np.intersect1d(*ends)
        groups = [([], []) for _ in cuts]
        for side, (ids, end) in enumerate(zip((a, b), ends, strict=True)):
            for token, at in zip(ids, end, strict=True):
                groups[np.searchsorted(cuts, at)][side].append(token)
        for left, right in groups:
            many = Counter(right)
            for x, n in Counter(left).items():
                links[k].update({(x, y): n * m for y, m in many.items()})
        documents.update(links[k].keys())
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        facts[k] = (len(a), len(b), len(groups), hashlib.sha256(written.encode()).hexdigest())
    highest: dict[int, int] = defaultdict(int)
    for (x, _), n in documents.items():
        highest[x] = max(highest[x], n)
    return {
        k: (*f[:3], links[k].total(), sum(n for p, n in links[k].items() if documents[p] == highest[p[0]]), sum(n * documents[p] for p, n in links[k].items()), f[3])
        for k, f in facts.items()
    }


def test_alignment_of_whole_texts(documents, odd_texts, files):
    # Made-up texts: white space of all kinds, marks, other scripts, and tokens that never end together.
    texts = {k: t for k, t in odd_texts if k is not None and len(t or "") < 100_000} | {
        1001: "  a  b ", 1002: "a b　 c  d \n e\n  f", 1003: "=" * 3001 + " =", 1004: "<|endoftext|> <s> a▁b",
        1005: "\x00 \x85 ¿que «a»", 1006: "日本 語 。 “q” — r", 1007: " ", 1008: "don't 12.5 it's",
    }
    found = alignment.align_tokens(documents(list(texts.items())), *files, keep_groups=True).collect()
    assert {r.doc_id: tuple(r)[1:8] for r in found} == aligned(texts, files)
    assert all(hashlib.sha256(r.groups.encode()).hexdigest() == r.groups_sha256 for r in found if r.groups)
    assert alignment.align_tokens(documents([]), *files).count() == 0


def test_repeated_rows_count_as_documents(documents, files):
    found = alignment.align_tokens(documents([(1, "same words"), (1, "same words"), (None, "same")]), *files).collect()
    assert len(found) == 3 and [r.count_sum for r in found if r.doc_id == 1] == [5, 5]


def test_sparse_products_equal_dense_ones():
    rng = np.random.default_rng(4)
    a, b = rng.integers(0, 3, (7, 5)), rng.integers(0, 3, (5, 9))
    sparse = lambda m: alignment.summed(*np.nonzero(m), m[np.nonzero(m)], len(m))
    c = alignment.product(sparse(a), sparse(b))
    dense = np.zeros((7, 9), dtype=int)
    dense[c.rows, c.columns] = c.values
    assert (dense == a @ b).all()


def test_links_of_repeated_texts_are_held_as_counts(files):
    # Words made up for the test.
    text = " ".join(f"{a}{b}ing" for a in "bcdfghklmnprst" for b in ("al", "er", "in", "os", "ut", "ack", "ent", "ill"))
    batch = pa.RecordBatch.from_pydict({"doc_id": range(250), "text": [text] * 250})
    rows = alignment._link(*files, False)(iter([batch] * 60))
    links = 60 * sum(map(len, next(rows).column("links").to_pylist()))
    tracemalloc.start()
    try:
        *_, counts = rows
        assert tracemalloc.get_traced_memory()[1] < links
    finally:
        tracemalloc.stop()
    assert set(np.frombuffer(counts.column("texts")[0].as_py(), dtype="<i8")) == {60 * 250}
