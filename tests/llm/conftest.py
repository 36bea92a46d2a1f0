"""Fixtures for the corpus operators: small document tables built by the tests."""

from __future__ import annotations

import random

import pytest

from marketlake.llm import queries

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, label int, salt int"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a document table from (doc_id, text) pairs; extra columns have names that
    operators could use inside."""

    def build(rows: list[tuple], sources: list | None = None):
        sources = sources or ["a"] * len(rows)
        return spark.createDataFrame(
            [(i, t, "en", s, len(t or ""), 1, 2) for (i, t), s in zip(rows, sources, strict=True)], DOCUMENT
        )

    return build


@pytest.fixture(scope="session")
def tokenizer_json() -> str:
    return queries.word_tokenizer()


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple]:
    """Texts made up for the tests: words at random, copies, near copies, empty, null,
    blank, accented and very long ones, and one without a doc_id."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 4)))
    text = lambda n: " ".join(word() for _ in range(n))
    base, long = text(60).split(), text(6000)
    rows = [(k, text(rng.randint(1, 80))) for k in range(40)]
    rows += [(100 + k, " ".join(base[: 7 * k] + [word()] * (k % 3) + base[7 * k :])) for k in range(8)]
    rows += [(200, long), (201, long.upper()), (202, long.replace(" ", "\n")), (203, long + " end")]
    rows += [(300, None), (301, ""), (302, " \t\n"), (303, "one"), (304, "One"), (305, "a\x1cb\xa0c don't 12.5 <|endoftext|>")]
    return [*rows, (None, "one  two\tthree"), (-5, "one two three"), (7_000_000_000_000_000_001, "x" * 3_000_000)]
