"""Collocations and benchmark passages against plain searches over whole texts."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from marketlake.llm import collocations as phrases
from marketlake.llm import decontaminate
from marketlake.llm.collocations import find_collocations
from marketlake.llm.decontaminate import find_benchmark_text


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def collocations(rows: list[tuple], most: int, least: int) -> set[tuple]:
    counts: dict = defaultdict(Counter)
    total: Counter = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[k : k + n]) for n in range(1, 6) for k in range(len(words) - n + 1))
    out = set()
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        inside = {p[x:y] for p, a in candidates.items() for x in range(len(p)) for y in range(x + 2, len(p) + 1)
                  if y - x < len(p) and a >= candidates[p[x:y]]}
        found = []
        for p in candidates.keys() - inside:
            cuts = [(1000 * count[p] * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out |= {(lang, n, f[2].decode(), -f[1], f[3], f[4], total[lang], -f[0]) for n, f in enumerate(sorted(found)[:most], 1)}
    return out


@pytest.mark.parametrize("budget", [5, 60, 1_000_000])
def test_collocations_of_whole_texts(spark, odd_texts, budget):
    """Also when prefixes are longer than two words because too many suffixes share them."""
    rows = [(["a", "b", None][k % 3], t) for k, (_, t) in enumerate(odd_texts)]
    rows += [("a", "New York, new york city! the new york city hall\tof new york city hall and so\n\nnew york" * 9)] * 3
    found = find_collocations(spark.createDataFrame(rows, "lang string, text string"), 50, 8, budget).collect()
    assert {tuple(r) for r in found} == collocations(rows, 50, 8) and len(found) > 50
    assert find_collocations(spark.createDataFrame([], "lang string, text string, n int")).count() == 0


def passages(rows: list[tuple], items: list[tuple], size: int = 10) -> set[tuple]:
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    windows: dict = defaultdict(set)
    for item, text in items:
        own = words(text)
        for k in range(max(len(own) - size + 1, 1) if own else 0):
            windows[tuple(own[k : k + size])].add(item)
    out = set()
    for doc_id, text in rows:
        own, hit, found = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(own) - n + 1):
                if tuple(own[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(own[k : k + n])]
        out.add((doc_id, len(own), len(hit), tuple(sorted(map(str, found - {None})))))
    return out


@pytest.mark.parametrize("per_block", [7, 500_000])
def test_benchmark_passages_of_whole_texts(spark, documents, odd_texts, monkeypatch, per_block):
    monkeypatch.setattr(decontaminate, "WINDOWS_PER_BLOCK", per_block)
    rows = [r for r in odd_texts if len(r[1] or "") < 100_000]
    long = dict(rows)[200].split()
    items = [(1, " ".join(long[40:75])), (2, " - ".join(long[50:61]).upper()), (3, "One"), (10, "don't 12"), (4, None), (5, " ,. "), (6, "nowhere to be seen"), (None, " ".join(long[:12])), (2, "two Three")]
    found = find_benchmark_text(documents([*rows, rows[0]]), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in found.collect()} == passages(rows, items)
    assert found.count() == len(rows)
    assert find_benchmark_text(documents([(1, "a b")]), spark.createDataFrame([], "item_id long, text string")).first().n_hit == 0
    assert find_benchmark_text(documents([]), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_subtrees_are_built_in_little_more_memory_than_their_suffixes():
    random = np.random.default_rng(1)
    parts = [phrases.mix(random.integers(0, 3000, (phrases.LONGEST, 20_000)).astype(np.uint64)) for _ in range(10)]
    rows = pd.DataFrame({"top": 2, "suffixes": [p.tobytes() for p in parts]})
    tracemalloc.start()
    try:
        phrases._trees(rows, 2)
        assert tracemalloc.get_traced_memory()[1] < sum(p.nbytes for p in parts)
    finally:
        tracemalloc.stop()


def test_counts_are_merged_one_range_of_keys_at_a_time():
    random = np.random.default_rng(1)
    held = [[np.unique(phrases.mix(random.integers(0, 90_000, 50_000).astype(np.uint64)))] for _ in range(10)]
    held = [[keys, np.ones(len(keys), dtype=np.int64)] for keys, in held]
    found, most = {}, 0
    for batch in phrases._merged(held, ["key", "n"]):
        found |= dict(zip(batch.column("key").to_numpy().view(np.uint64).tolist(), batch.column("n").to_pylist(), strict=True))
        most = max(most, batch.num_rows)
    keys, n = np.unique(np.concatenate([k for k, _ in held]), return_counts=True)
    assert found == dict(zip(keys.tolist(), n.tolist(), strict=True)) and most < len(keys) / 8
