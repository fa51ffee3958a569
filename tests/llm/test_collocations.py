"""Collocations against plain counts of all phrases."""

import random
import re
from collections import Counter, defaultdict

from ticketlens.llm import collocations as mined

LOW = str.maketrans({c: chr(c + 32) for c in range(65, 91)})


def plain_collocations(docs, longest=3, least=10, top=2000):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOW)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in frequent.items():
            over = [b for q, b in frequent.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= 50 * a for b in over):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(rows)


def made_up_docs():
    draw = random.Random(5)
    words = ["The", "of", "a\0b", "É", "new", "york", "city", "hall", "#1", "x"]
    docs = [(None, None), ("en", ""), ("en", " .\t, "), (None, "new york city " * 30), ("und", "New York; city\nhall " * 12)]
    for lang in ("en", "fr", "en"):
        for _ in range(30):
            text = [draw.choice(words[: draw.choice([3, 10])]) + draw.choice(["", "", "", ",", ".", "\t", "\r\n"]) for _ in range(60)]
            docs.append((lang, " ".join(text)))
    return docs + docs[-3:]


def test_phrases_match_plain_counts(spark, monkeypatch):
    docs = made_up_docs()
    table = spark.createDataFrame(docs, "lang string, text string").repartition(4)
    want = plain_collocations(docs)
    assert len({r[0] for r in want}) == 3
    assert sorted(map(tuple, mined.collocations(table).collect())) == want
    assert sorted(map(tuple, mined.collocations(table, longest=4, top=5).collect())) == plain_collocations(docs, longest=4, top=5)


def test_a_full_bit_table_changes_nothing(spark, monkeypatch):
    docs = made_up_docs()
    monkeypatch.setattr(mined, "bit_table", lambda ids: mined.np.full(mined.BITS // 8, 255, mined.np.uint8))
    got = mined.collocations(spark.createDataFrame(docs, "lang string, text string"))
    assert sorted(map(tuple, got.collect())) == plain_collocations(docs)


def test_an_empty_table_has_none(spark):
    assert mined.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
