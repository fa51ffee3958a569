"""Periodic runs against a search of all periods at all places."""

import random

import pytest
from pyspark.sql import functions as F

from ticketlens.llm.repetition import repeated_runs, run_digests


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            i = max(i, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    draw = random.Random(7)
    for n in [0, 1, 23, 24, 25, 48, 100, 300] * 40:
        kinds = draw.choice([1, 2, 3, 60])
        words = [f"w{draw.randrange(kinds)}" for _ in range(n)]
        for _ in range(draw.randrange(3) if n > 30 else 0):
            a = draw.randrange(n - 3)
            period = draw.randrange(1, (n - a) // 3 + 1)
            end = draw.randrange(a + 3 * period, n + 1)
            for i in range(a, end):
                words[i] = words[a + (i - a) % period]
        yield words


def test_runs_and_collapsed_texts_match_a_search_of_all_periods(spark, texts):
    made = list(made_up_texts())
    made += [made[-1]] * 3  # equal neighbours must not join into a run
    rows = [(i, " \n".join(words) + "\t", None) for i, words in enumerate(made)]
    total = 0
    for row in repeated_runs(texts(*rows).repartition(3)).collect():
        want = plain_runs(made[row.doc_id])
        assert [tuple(r) for r in row.runs] == want
        assert row.collapsed == plain_collapse(made[row.doc_id], want)
        assert row.n_words == len(made[row.doc_id])
        total += len(want)
    assert total > 50


def test_odd_rows(spark, texts):
    docs = texts((1, None, "a"), (1, " \n ", "a"), (None, "x " * 30, None), (2**60 + 1, "a\0b é " * 12, "a")).withColumn("n_words", F.lit("of its own"))
    got = {(r.doc_id, r.n_words): [tuple(x) for x in r.runs] for r in repeated_runs(docs).collect()}
    assert got == {(1, 0): [], (None, 30): [(0, 30, 1)], (2**60 + 1, 24): [(0, 24, 2)]}
    assert run_digests(texts((1, "a", "a")).limit(0)).count() == 0


@pytest.mark.parametrize("text, best", [("a " * 24 + "b c " * 40, (24, 80, 2)), ("a " * 30 + "b " * 30, (0, 30, 1)), ("no run", (None, None, None))])
def test_the_strongest_run_is_the_first_with_most_periods(spark, texts, text, best):
    row = run_digests(texts((1, text, "a"))).first()
    assert (row.start, row.length, row.period) == best
    assert row.exponent_milli == (1000 * best[1] // best[2] if best[2] else None)
