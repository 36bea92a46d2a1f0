"""The corpus operators against plain single-process versions, on made-up odd rows."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from marketlake.llm import exact_dedup, fingerprint, fuse, mixing, ngram_join, packing, personal_data, quality, secret_scan, url_filter
from marketlake.llm.components import connected_components


def with_ids(rows: list[tuple]) -> list[tuple]:
    return [(i, t) for i, t in rows if i is not None]


@pytest.mark.parametrize("n", [0, 1, 2, 3, 100, 20_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(n):
    keys = np.random.default_rng(n).integers(0, 1 << 63, n + 20_000).astype(np.uint64)
    packed = fuse.build(keys[:n])
    assert fuse.may_contain(packed, keys[:n]).all()
    assert fuse.may_contain(packed, keys[n:]).mean() < 0.01
    assert len(packed) < 1.3 * n + 600


@pytest.mark.parametrize("capacity", [1, 7, 50])
def test_slots_over_counts_equal_best_fit_of_single_pieces(capacity):
    rng = np.random.default_rng(capacity)
    for _ in range(40):
        histogram = {int(rng.integers(1, capacity + 1)): int(rng.integers(1, 40)) for _ in range(rng.integers(0, 12))}
        filled: dict[int, int] = Counter()
        for s in packing.plan_slots(histogram, capacity):
            for k in range(s.pieces):
                filled[s.first_sequence + k // s.per_sequence] += s.length
        room: list[int] = []
        for length in sorted(histogram, reverse=True):
            for _ in range(histogram[length]):
                fits = [k for k, r in enumerate(room) if r >= length]
                if fits:
                    room[min(fits, key=lambda k: room[k])] -= length
                else:
                    room.append(capacity - length)
        assert len(filled) == len(room)
        assert max(filled.values(), default=0) <= capacity


def test_packing_gives_back_every_token(documents, odd_texts, tokenizer_json):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    rows = [r for r in with_ids(odd_texts) if len(r[1] or "") < 1_000_000]
    pieces = packing.pack_documents(documents(rows), tokenizer_json, 64, keep_ids=True).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert (p.start, p.length) == (len(texts[p.doc_id]), len(p.ids)) and p.length <= 64
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, dtype="<u4").tobytes())
        texts[p.doc_id] += p.ids
        sequences[p.sequence_id].append((p.offset, p.length))
    assert texts == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in rows}
    for placed in sequences.values():
        ends = [o + n for o, n in sorted(placed)]
        assert [o for o, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack_documents(documents([]), tokenizer_json).count() == 0


def test_dropping_copies_keeps_one_row_and_all_columns(documents, odd_texts):
    table = documents([*odd_texts, *odd_texts])
    kept = exact_dedup.drop_copies(table)
    assert kept.columns == table.columns
    texts = [re.sub(r"[ \t-\r]+", " ", r.text or "") for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({re.sub(r"[ \t-\r]+", " ", t or "") for _, t in odd_texts})


def test_components_of_long_chains(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, 101), (103, 101), (200, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100, 103: 100}


def test_mix_reaches_targets(documents):
    texts = [(k, "w " * (k % 17 + 1)) for k in range(900)]
    sources = [[None, "a", "b", "B", "é"][min(k % 9, 4)] for k in range(900)]
    found = mixing.plan_mix(documents(texts, sources)).collect()
    size = Counter()
    for (k, _), source in zip(texts, sources, strict=True):
        size[source] += k % 17 + 1
    weight = dict(zip(["B", "a", "b", "é", None], [5, 2, 1, 5, 2], strict=True))
    goal, capped = {}, set()
    while True:  # give the excess of full sources to the others until none is above
        rest = 1.5 * sum(size.values()) - sum(2 * size[s] for s in capped)
        open_weight = sum(w for s, w in weight.items() if s not in capped)
        goal = {s: 2 * size[s] if s in capped else rest * w / open_weight for s, w in weight.items()}
        above = {s for s in goal if goal[s] > 2 * size[s] + 1e-9}
        if not above:
            break
        capped |= above
    taken = Counter()
    for r in found:
        assert r.target == pytest.approx(goal[r.source]) and r.source_size == size[r.source]
        assert r.taken == r.size * len(r.shards) <= 2 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - goal[s]) <= 2 for s in goal)
    assert sorted(map(str, found)) == sorted(map(str, mixing.plan_mix(documents(texts, sources)).collect()))
    mixed = mixing.mix_documents(documents(texts, sources))
    assert mixed.columns == documents([]).columns
    assert Counter(r.doc_id for r in mixed.collect()) == {r.doc_id: len(r.shards) for r in found if r.shards}
    assert mixing.plan_mix(documents([])).count() == 0


def test_mix_with_missing_text_and_ids(documents, odd_texts):
    found = mixing.plan_mix(documents([*odd_texts, (None, None)])).collect()
    assert len(found) == len(odd_texts) + 1


def test_quality_classifier_separates_held_out_texts(spark, documents):
    rng = np.random.default_rng(2)
    word = lambda: "".join(rng.choice(list("abcdefgh"), rng.integers(2, 8)))
    texts = [(k, (" " if k % 4 else " | ").join(word() for _ in range(rng.integers(3, 80)))) for k in range(600)]
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(300)], "doc_id long, label int")
    model = quality.train(documents(texts), labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(documents([*texts, (900, None), (901, "")]), model).collect()}
    assert np.mean([(scores[k] > 0.5) == (k % 4 > 0) for k in range(300, 600)]) > 0.97
    assert scores[900] == scores[901] and 0 <= scores[900] <= 1
    kept = quality.keep_good(documents(texts), model, 0.5)
    assert kept.columns == documents([]).columns and kept.count() == sum(scores[k] >= 0.5 for k in range(600))
    assert quality.score_quality(documents([]), quality.train(documents([]), labels)).count() == 0


def test_factorised_pairs_equal_all_pairs():
    x = quality.features(pa.array(["a b c a", "", "d | e"]))
    rng = np.random.default_rng(0)
    model = quality.Model(0.3, rng.normal(size=quality.SIZE), rng.normal(size=(quality.SIZE, 3)))
    for row, p in enumerate(quality.probabilities(model, x)):
        i, v = (a[x.starts[row] : x.starts[row + 1]] for a in (x.index, x.value))
        raw = 0.3 + model.linear[i] @ v + sum(
            model.factors[i[a]] @ model.factors[i[b]] * v[a] * v[b] for a in range(len(i)) for b in range(a)
        )
        assert p == pytest.approx(1 / (1 + math.exp(-raw)))


def test_url_rules_and_verdicts(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    cases = {  # made-up addresses
        "http://WWW.Example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/"),
        "https://m.example.com/en/x?a=1&b=2#t": ("m.example.com", "/en/x", "example.com/en/"),
        "https://m.example.com": ("m.example.com", "", None),
        "x://a.net/es/?http://b.com/": ("a.net", "/es/", "net/es/"),
        "http://anet/es/": ("anet", "/es/", None),
        "no address": ("", "", None), "": ("", "", None), None: ("", "", None),
    }
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(cases)], "page_id long, url string, host string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    for k, expected in enumerate(cases.values()):
        assert (found[k].host, found[k].path, found[k].rule) == expected
        assert found[k].verdict == rules.get(expected[2], found[k].verdict) in ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_secrets_are_found_among_long_words(documents):
    rng = np.random.default_rng(3)
    key = lambda: "".join(rng.choice(list("0123456789abcdef"), 40))
    # Made-up credentials.
    texts = [(k, f'some longwordsareherealso text token = "{key()}" more' if k % 2 else "antidisestablishmentarian words only") for k in range(80)]
    found = secret_scan.scan_secrets(documents([*texts, (99, None)])).collect()
    assert {r.doc_id for r in found} == {k for k in range(80) if k % 2}
    assert all(dict(texts)[r.doc_id][r.start : r.end] == r.candidate for r in found)
    assert secret_scan.scan_secrets(documents([])).count() == 0


def test_secrets_are_found_after_another_job_observed_its_rows(spark, documents):
    observed = Observation()
    spark.range(3).observe(observed, F.count("*").alias("rows")).collect()
    assert observed.get == {"rows": 3}
    # Made-up credentials.
    texts = [(k, f'token = "{k:040x}" more' if k % 2 else "antidisestablishmentarian words only") for k in range(80)]
    assert {r.doc_id for r in secret_scan.scan_secrets(documents(texts)).collect()} == set(range(1, 80, 2))


def test_fingerprints_follow_edits(documents, odd_texts):
    rows = sorted([(i, t or "") for i, t in odd_texts if i is not None and i < 10**9], reverse=True)
    found = {r.doc_id: r for r in fingerprint.compare_edits(documents(rows)).collect()}
    assert len(found) == len(rows)
    for (i, text), (_, following) in zip(rows, [*rows[1:], rows[0]], strict=True):
        changed = fingerprint.edited(text, following)
        assert changed == text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        own, new, other = (fingerprint.signature(t) for t in (text, changed, following))
        assert (found[i].n_chars, found[i].near_edited, found[i].near_next) == (
            len(text), fingerprint.likeness(own, new), fingerprint.likeness(own, other))
    assert fingerprint.compare_edits(documents([(None, None)])).first().near_next == 1
    assert fingerprint.compare_edits(documents([])).count() == 0


# Made-up personal data.
PRIVATE = "Mail a.b@c-d.org, x@y, q@@r.s.t. Or 10.0.300.1 and 10.0.0.1; 4111 1111-1111 1111 or 4111111111111112 +1 (564) 555-4526 12"


def test_personal_data_patterns():
    found = {(personal_data.KINDS[s.kind], PRIVATE[s.start : s.end]) for s in personal_data.base_spans(PRIVATE)}
    assert found == {("email", "a.b@c-d.org"), ("ip", "10.0.0.1"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (564) 555-4526 12")}


def test_repeated_numbers_share_their_label(documents):
    texts = [(k, f"call +1 (56{k % 10}) 555-45{k % 90 + 10} now and {k} more") for k in range(60)]
    texts += [(100, "call +1 (561) 555-4526 now. Some words later (561) 555-4526 again"), (101, "no data 12"), (102, None)]
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents(texts)).collect()}
    assert len(found) == len(texts) and found[100].n_phone == 1
    assert [s.split(":")[0] for s in found[100].spans.split(",")] == ["phone", "phone"]
    assert found[101].spans == found[102].spans == ""
    assert personal_data.find_personal_data(documents([])).count() == 0


def test_columns_with_inner_names_survive(documents, odd_texts):
    rows = [r for r in odd_texts if len(r[1] or "") < 1000]
    table = documents(rows)
    names = {"label": "_id", "salt": "shards", "lang": "_sha"}
    for step in (exact_dedup.drop_copies, ngram_join.keep_one_of_each, mixing.mix_documents):
        kept = step(table.withColumnsRenamed(names))
        assert kept.columns == [names.get(c, c) for c in table.columns]
        assert {(r["_id"], r["shards"], r["_sha"]) for r in kept.collect()} == {(1, 2, "en")}


def test_long_runs_of_digits_are_read_once():
    text = "7" * 1_000_000 + " " + "0" * 6000 + "1.2.3.4 1.2.3.4.5.6.7.8"
    assert [text[s.start : s.end][-7:] for s in personal_data.base_spans(text) if s.kind == 1] == ["1.2.3.4", "1.2.3.4", "5.6.7.8"]


def test_short_passwords_are_found_and_plain_text_is_not(documents):
    rng = np.random.default_rng(9)
    # Made-up passwords.
    word = lambda: "".join(rng.choice(list("abcdefgh12345!$"), 10)) + "a1"
    texts = [(k, f"then password: {word()} was set" if k % 2 else "see antidisestablishmentarian.example.words") for k in range(80)]
    assert {r.doc_id for r in secret_scan.scan_secrets(documents(texts)).collect()} == set(range(1, 80, 2))
    assert secret_scan.scan_secrets(documents([(1, "http://example.org/some/long/path/without/secrets")])).count() == 0
