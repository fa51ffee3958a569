"""Each operator against a plain computation over small made-up texts, odd rows included."""

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ticketlens.llm import decontamination, html_text, language, licenses, mixing, near_duplicates, pitman_yor, quality, rangecoder, token_counts, tokens

ODD = [(900, None, None), (901, "", "a"), (902, " \n\t ", "a"), (None, "no id here", "b"), (903, "é" * 3000 + " x" * 3000, None)]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_windows_are_found_at_their_places(spark, texts):
    item, short = prose(1, 20), "Only Three words"
    docs = texts(
        (1, prose(2, 100) + " " + item.upper() + ". " + prose(3, 50), "a"), (2, prose(4, 40) + " only, three WORDS", "a"), (3, prose(5, 60), "a"),
        (4, " ".join(item.split()[:13]), "a"), (5, " ".join(item.split()[:12]), "a"), (6, " ".join([*item.split()[:6], "extra", *item.split()[6:13]]), "a"), *ODD,
    )
    items = spark.createDataFrame([(10, item), (9, short), (8, None), (7, item)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.benchmark_matches(docs, items).collect()}
    assert len(found) == docs.count()
    assert {k: (r.n_hit, r["items"]) for k, r in found.items() if r.n_hit} == {1: (20, ["10", "7"]), 2: (3, ["9"]), 4: (13, ["10", "7"])}
    assert found[6].near_items == ["10", "7"] and found[5].near_items == []
    assert all(r.n_hit == 0 for r in decontamination.benchmark_matches(docs, items.limit(0)).collect())
    assert decontamination.benchmark_matches(docs.limit(0), items).count() == 0


def test_near_duplicates_follow_shared_shingles(texts):
    base = prose(6, 200).split()
    edited = [*base[:100], "changed", *base[101:]]
    half = [*base[:100], *prose(7, 100).split()]
    docs = texts((5, " ".join(base), "a"), (3, " ".join(base).upper() + "!", "a"), (4, " ".join(edited), "b"), (6, " ".join(half), "b"), (7, prose(8, 3), "b"), *ODD)
    found = {r.doc_id: (r.class_id, r.class_size) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found[3] == found[4] == found[5] == (3, 3)
    assert all(found[i] == (i, 1) for i in (6, 7, 900, 901, 902, 903)) and found[None] == (None, 1)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def classes_by_all_pairs(rows):
    """For each text, the first one that it is linked to, directly or by others."""
    cut = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for _, t, _ in rows]
    of = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if len(cut[a] & cut[b]) >= 0.8 * len(cut[a] | cut[b]):
                old, new = max(of[a], of[b]), min(of[a], of[b])
                of = [new if x == old else x for x in of]
    return of


@pytest.mark.parametrize("crowd", [0, 32])
def test_near_duplicates_of_many_variants_match_all_pairs(texts, monkeypatch, crowd):
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    rng, base = random.Random(5), prose(11, 150).split()
    rows = []
    for i in range(150):  # from slightly to heavily edited, and some variants of a heavily edited one
        text = [*(rows[-1][1].split() if i % 10 == 9 else base)]
        for at in rng.sample(range(150), 1 if i % 10 == 9 else rng.randint(0, 7)):
            text[at] = f"new{rng.randint(0, 10**9)}"
        rows.append((i, " ".join(text), "a"))
    of = classes_by_all_pairs(rows)
    assert len(set(of)) > 10
    assert [r.class_id for r in near_duplicates.near_duplicates(texts(*rows)).orderBy("doc_id").collect()] == of


def test_near_duplicates_of_short_texts_match_all_pairs(texts):
    made = []
    for n in range(8, 21):
        for seed in range(6):
            text = prose(100 * n + seed, n)
            made += [text, f"{text} more" if seed % 2 else f"{text.rsplit(' ', 1)[0]} changed"]
    rows = [(i, text, "a") for i, text in enumerate(made)]
    of = classes_by_all_pairs(rows)
    assert 70 < len(set(of)) < 130
    assert [r.class_id for r in near_duplicates.near_duplicates(texts(*rows)).orderBy("doc_id").collect()] == of


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 90), (95, 100)], "a long, b long")
    found = {r.id: r["class"] for r in near_duplicates.components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 90: 90, 95: 90, 100: 90}


@pytest.mark.parametrize("n", [0, 1, 4095, 4097, 30_000])
def test_coded_ids_come_back(n):
    rng = np.random.default_rng(n)
    ids = np.concatenate([rng.zipf(1.3, n).clip(0, 50_256), np.tile([7, 8, 9], n // 9)]).astype(np.uint16)
    data = rangecoder.encode(ids)
    assert np.array_equal(rangecoder.decode(data), ids)
    if n > 5000:
        assert len(data) < 2 * len(ids)
        with pytest.raises(ValueError):
            rangecoder.decode(data[:-40] + bytes([data[-40] ^ 255]) + data[-39:])


def test_token_shards_hold_the_tokenizers_ids(texts):
    import os

    from tokenizers import Tokenizer

    of = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = texts((2, "It's  two\n\n words ", "a"), (1, "a\tb c <|endoftext|> d", "a"), *ODD)
    at = 0
    found = tokens.tokenized(docs).orderBy("start").collect()
    for want, got in zip(sorted(docs.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id), found, strict=True):
        ids = np.array(of.encode(want.text or "", add_special_tokens=False).ids + [0], "<u4")
        assert tuple(got) == (want.doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_new_words_of_many_texts_are_encoded_at_once(monkeypatch):
    import os

    encoder = tokens.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # made-up texts with words at ends of sentences, odd white space and what looks like a special token
    made = ["One word. Two words, it's 3.5!. x.y", "", "word ... word\n\n Two", " .,", "tab\tword", "a<|endoftext|>b", "caf\u00e9. word"]
    want, calls = encoder._encode(made), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda some: calls.append(some) or encode(some))
    assert encoder(made) == want
    calls.clear()
    assert encoder([f"new{'abcdefgh'[i % 8] * (i // 8 + 1)}" for i in range(80)]) and sum(map(len, calls)) == 1


def test_mix_meets_its_targets(texts):
    docs = texts(*((i, prose(i, 40 + i % 50), "abcd"[min(i % 7, 3)]) for i in range(300)), *ODD)
    sizes = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    rows = mixing.mix_shares(sizes, block_words=16).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_shares(sizes, block_words=16).collect()))
    assert all(0 <= r.taken <= 2 * r.size for r in rows) and len(rows) == 305
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 48
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    mixed = mixing.mix_sources(docs, block_words=16)
    assert mixed.columns == docs.columns and mixed.agg(F.sum(mixing.word_count("text"))).first()[0] == sum(r.taken for r in rows)


def test_mix_cuts_only_documents_at_the_ends_of_a_run(texts):
    docs = texts(*((i, prose(i, 400), "abcdef"[i % 6]) for i in range(240)))
    of = {r.doc_id: r.text for r in docs.collect()}
    mixed = mixing.mix_sources(docs).collect()
    assert all(r.text in of[r.doc_id] for r in mixed)
    assert len(mixed) > 240 and sum(r.text != of[r.doc_id] for r in mixed) <= 2 * 6


def test_language_model_knows_its_texts(texts):
    docs = texts(*((i, prose(i % 20, 60), "a") for i in range(100)), *ODD)
    rows = pitman_yor.text_scores(docs, F.col("doc_id") % 5 == 0).collect()
    learned = [w for r in docs.collect() if r.doc_id is None or r.doc_id % 5 for w in [*re.findall(r"[^\x20\x09-\x0D]+", r.text or ""), None]]
    assert {r.train_tokens for r in rows} == {len(learned)} and len(rows) == 105
    assert all(r.n_known == r.n_tokens for r in rows if not r.held_out) and all(r.score <= 0 for r in rows)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_language_model_does_not_depend_on_segments(texts):
    docs = texts(*((i, f"{prose(i % 9, 30)} of the {'of the ' * (i % 40)}", "a") for i in range(200)))
    one, many = ({r.doc_id: r.score for r in pitman_yor.text_scores(docs.repartition(n, "doc_id"), F.lit(False)).collect()} for n in (1, 6))
    assert one == pytest.approx(many, rel=1e-5)


@pytest.mark.parametrize("discount", [0.5, 0.8])
def test_tables_are_the_mean_over_all_seatings(discount):
    weights, sizes = np.array([0.01, 0.3, 5, 60, 3000]), [1, 2, 7, 100, 101, 600]
    ways, want = np.array([0.0]), {}  # logarithm of the seatings of n customers by number of tables
    for n in range(1, 601):
        with np.errstate(divide="ignore"):
            joins = np.log(np.maximum(n - 1 - discount * np.arange(n), 0) * (np.arange(n) > 0))
        ways = np.logaddexp(np.append(ways + joins, -np.inf), np.append(-np.inf, ways))
        if n in sizes:
            p = ways + np.log(weights)[:, None] * np.arange(n + 1)
            p = np.exp(p - p.max(1, keepdims=True))
            want[n] = (p * np.arange(n + 1)).sum(1) / p.sum(1)
    for n in sizes:
        assert pitman_yor.seat(np.full(5, n), weights, discount) == pytest.approx(want[n], rel=0.01)


@pytest.mark.parametrize("discount", [0.5, 0.8])
@pytest.mark.parametrize("n", [2, 9, 100, 400])
def test_drawn_tables_follow_the_shares_of_all_seatings(discount, n):
    ways = np.array([1.0])  # seatings by number of tables, over their sum
    for k in range(n):
        t = np.arange(k + 1)
        ways = np.append(ways * np.maximum(k - discount * t, 0) * (t > 0), 0) + np.append(0, ways)
        ways /= ways.max()
    seeds = np.arange(200_000, dtype=np.uint64)
    for weight in (0.05, 2.0, 40.0):
        with np.errstate(divide="ignore"):
            p = np.log(ways) + np.log(weight) * np.arange(n + 1)
        p = np.exp(p - p.max())
        got = pitman_yor.drawn(np.full(len(seeds), n), np.full(len(seeds), weight), discount, seeds)
        assert np.abs(np.bincount(got.astype(int), minlength=n + 1) / len(seeds) - p / p.sum()).sum() < 0.04


def scores_by_single_moves(texts, sweeps=400):
    """Scores by a plain Gibbs sampler, in which one customer after the other leaves and sits down again."""
    rng, d, theta, d0, theta0 = random.Random(5), 0.8, 1.0, 0.5, 10.0
    pairs = [list(zip([None, *t.split()], [*t.split(), None])) for t in texts]
    v = len({w for p in pairs for _, w in p}) + 1
    seats, root, opened, size = {}, {}, {}, {}  # tables of a pair, of a word at the parent, of a context; customers of a context

    def shared(w):
        tables = root.get(w, [])
        n, t = sum(map(sum, root.values())), sum(map(len, root.values()))
        return (sum(tables) - d0 * len(tables) + (theta0 + d0 * t) / v) / (theta0 + n)

    def join(tables, fresh, discount):
        k = rng.choices(range(len(tables) + 1), [x - discount for x in tables] + [fresh])[0]
        tables[k:k + 1] = [tables[k] + 1 if k < len(tables) else 1]
        return tables[k] == 1

    def leave(tables):
        k = rng.choices(range(len(tables)), tables)[0]
        tables[k] -= 1
        return not tables[k] and tables.pop(k) == 0

    def move(u, w, out):
        if out and leave(seats[u, w]):
            opened[u] -= 1
            leave(root[w])
        if join(seats.setdefault((u, w), []), (theta + d * opened.get(u, 0)) * shared(w), d):
            opened[u] = opened.get(u, 0) + 1
            join(root.setdefault(w, []), (theta0 + d0 * sum(map(len, root.values()))) / v, d0)

    total = {p: 0.0 for t in pairs for p in t}
    for sweep in range(sweeps):
        for u, w in (p for t in pairs for p in t):
            size[u] = size.get(u, 0) + (sweep == 0)
            move(u, w, sweep > 0)
        if sweep >= sweeps // 4:
            for u, w in total:
                t = seats[u, w]
                total[u, w] += (sum(t) - d * len(t) + (theta + d * opened[u]) * shared(w)) / (theta + size[u]) / (sweeps - sweeps // 4)
    return [sum(np.log10(total[p]) for p in t) for t in pairs]


def test_language_model_agrees_with_single_moves(texts):
    rng = random.Random(3)
    some = [" ".join(rng.choices("abcdefghijklmnop", [2**-(k / 2) for k in range(16)], k=12)) for _ in range(40)]
    got = {r.doc_id: r.score for r in pitman_yor.text_scores(texts(*((i, t, "a") for i, t in enumerate(some))), F.lit(False), sweeps=12).collect()}
    want = scores_by_single_moves(some)
    assert [got[i] for i in range(40)] == pytest.approx(want, rel=0.04) and sum(got.values()) == pytest.approx(sum(want), rel=0.005)


def test_quality_measures_and_boilerplate(texts):
    line = "Subscribe to our letter 2024 now please thank you"
    docs = texts(*((i, f"{prose(i, 70)}\n{line}", "a") for i in range(60)), (100, f"{line}\n" * 3 + prose(1, 5), "a"), (101, "\n".join([prose(2, 30)] * 3), "b"), *ODD)
    found = {r.doc_id: r for r in quality.quality_rules(docs).collect()}
    assert len(found) == 67 and all(found[i].kept and found[i].n_boilerplate_words == 9 for i in range(60))
    assert (found[101].n_dup_lines, found[101].n_repeat_words, found[101].kept) == (2, 90, False)
    assert found[900].n_words == found[902].n_words == 0 and found[900].base_failed


def test_long_lines_are_boilerplate_in_large_sources_too(texts):
    line, short = "This page was made with the free site builder", "Read more"
    docs = texts(*((i, f"{prose(i, 60)}\n{short}\n{line}" if i < 120 else prose(i, 60), "a") for i in range(7000)))
    found = quality.quality_rules(docs).where("n_boilerplate_words > 0").select("doc_id", "n_boilerplate_words").collect()
    assert sorted(map(tuple, found)) == [(i, 9) for i in range(120)]


def test_boilerplate_lines_leave_the_texts_that_go_on(spark, texts):
    line = "Subscribe to our letter 2024 now please thank you"
    docs = texts(*((i, f"{prose(i, 40)}\n{line}\n\n{prose(i + 500, 40)}", "a") for i in range(60)), (100, prose(1, 70), "b"), *ODD)
    docs = docs.withColumn("n_chars", F.length("text"))
    found = corpus_pipeline.good_quality(spark, docs, "")
    assert found.columns == docs.columns
    want = {**{i: f"{prose(i, 40)}\n\n{prose(i + 500, 40)}" for i in range(60)}, 100: prose(1, 70)}
    assert {r.doc_id: (r.text, r.n_chars) for r in found.collect()} == {i: (t, len(t)) for i, t in want.items()}


def test_license_rules(texts):
    docs = texts((1, "x Released under the MIT License. CC-BY cc by", "a"), (2, "GNU General Public License, version 3!", "a"), (3, "ich gehe mit dir", "a"), *ODD)
    df = licenses.license_detections(docs)
    labels = {r.doc_id: sorted({d.label for d in r.kept} | {d.label for d in r.found if d.base}) for r in df.collect()}
    assert labels[1] == ["cc-by", "mit"] and labels[2] == ["gpl", "gpl-3.0"] and labels[3] == labels[900] == labels[901] == []
    assert [d.first for d in df.where("doc_id = 1").first().found if d.base] == [6, 8]


def test_licenses_by_short_forms_and_identifiers(texts):
    want = {
        "Licensed under the GPLv3": "gpl-3.0", "see GPLv2": "gpl-2.0", "licensed under the GPL": "gpl", "under LGPLv3": "lgpl-3.0", "released under the ISC license": "isc",
        **{f"SPDX-License-Identifier: {x}": x.lower() for x in ("LGPL-2.1", "AGPL-3.0", "MPL-2.0", "EPL-2.0", "ISC", "BSD-3-Clause", "GPL-2.0", "Apache-2.0", "MIT")},
        "SPDX-License-Identifier: CC-BY-SA-4.0": "cc-by-sa", "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0",
    }
    found = licenses.license_detections(texts(*((i, text, "a") for i, text in enumerate(want)))).orderBy("doc_id").collect()
    assert [{d.label for d in r.kept} for r in found] == [{label} for label in want.values()]


def test_languages_by_letters(spark, texts):
    make = lambda letters, seed: " ".join("".join(random.Random(seed * 99 + i).choices(letters, k=5)) for i in range(60))
    docs = texts(*((i, make("abcde" if i % 2 else "vwxyz", i), "odd" if i % 2 else "even") for i in range(40)))
    names, table = language.train(docs, lang="source")
    asked = texts((1, make("abcde", 77), ""), (2, make("vwxyz", 78), ""), (3, make("abcde", 79) + " " + make("vwxyz", 80) * 2, ""), (4, "12 34 ?!", ""), *ODD)
    found = {r.doc_id: r for r in language.predict(asked, names, table).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4, 900, 901)] == ["odd", "even", "even", "und", "und", "und"]
    assert found[1].languages == ["odd"] and found[3].languages == ["even", "odd"]


def test_token_counts_are_the_cheapest_cuts(texts):
    costs = {"▁": 9, "a": 5, "b": 5, "ab": 6, "▁ab": 11, "ba": 7, "▁a": 9}

    def cut(word):
        best = [(0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            ways = [(best[end - 1][0] + size * token_counts.UNKNOWN, best[end - 1][1] + size)]
            ways += [(best[i][0] + costs[word[i:end]], best[i][1] + 1) for i in range(end) if word[i:end] in costs]
            best.append(min(ways))
        return best[-1][1]

    counter = token_counts.UnigramCounter(costs)
    for word in ("▁ab", "▁abab", "▁bab", "▁", "▁é", "▁aéb", "▁abba"):
        assert counter([word]) == cut(word)
    assert [r.n_tokens for r in token_counts.with_token_counts(texts(*ODD[:3])).collect()] == [0, 0, 0]


def test_main_text_by_host_consensus(spark):
    def page(i, body):
        return (i, f"https://news.example.org/{i}", f'<body class="p{i}"><nav>Menu</nav><div class="cookie">Cookies!</div><div class="col-{i}">{body}</div><div class="comments"><p>{prose(i, 90)}</p></div><footer>Foot</footer>')

    rows = [page(i, f"<h1>Head &amp; {i}</h1><p>{prose(i, 40)}<p>Last <b>bo</b>ld") for i in range(5)] + [(9, None, None), (10, "odd url", ""), (11, "https://b.example.org", "<p>plain &lt;text&gt;")]
    found = {r.page_id: r.text for r in html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Head & {i} {prose(i, 40)} Last bold" for i in range(5)}, 9: "", 10: "", 11: "plain <text>"}


def test_main_text_keeps_what_stands_above_the_body(spark):
    def page(i, top, n):
        return (i, f"https://blog.example.org/{i}", f'<body><nav>Menu</nav><div class="post">{top}<div class="entry"><p>{prose(i, n)}</p></div></div><div class="sidebar">More</div>')

    top = "<h1>Head</h1><p>The lead</p>"
    rows = [page(1, top, 400), page(2, top, 300), page(3, top, 5), *(page(i, "", 50) for i in range(4, 9))]
    for some in (rows[:3], rows):  # most pages with a headline, and most without one
        found = {r.page_id: r.text for r in html_text.main_texts(spark.createDataFrame(some, "page_id long, url string, html string")).collect()}
        assert found == {i: ("Head The lead " if i < 4 else "") + prose(i, {1: 400, 2: 300, 3: 5}.get(i, 50)) for i in found} and len(found) == len(some)


@pytest.mark.parametrize("layout", ["layout-sidebar-left", "content side-by-side", "post comment-open", "legal-news story"])
def test_words_of_noise_in_a_class_do_not_remove_the_article(layout):
    page = html_text.Page(f'<nav>Menu</nav><div class="{layout}"><p>{prose(1, 50)}</p></div><div class="comments"><p>{prose(2, 90)}</p></div><div class="ad">Buy</div>')
    assert page.text(None) == prose(1, 50)


def test_main_text_without_header_box_and_teaser_column(spark):
    body = '<div class="hdr">My site</div><div class="col1"><h1>Head</h1><p>{}</p></div><div class="col2"><p>Other news</p></div>'
    rows = [(i, f"https://c.example.org/{i}", f"<body>{body.format(prose(i, 60))}</body>") for i in range(4)]
    rows.append((4, "https://c.example.org/4", f'<body><form id="all">{body.format(prose(4, 60))}</form></body>'))
    found = html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Head {prose(i, 60)}" for i in range(5)}


@pytest.mark.parametrize("part", ["<a title=\"x'>", "<div class=a>", "<span class=a><li></li>", "<", "<a ", "<div class=a><p>x", "<header><h1>x</h1>", "</b><i class=x>"])
def test_broken_pages_take_time_by_their_length(part):
    import time

    start = time.process_time()
    html_text.Page(part * (1_000_000 // len(part))).text(None)
    assert time.process_time() - start < 30


def test_large_ids_beside_missing_ones(spark, texts):
    docs = texts((2**60 + 1, f"{prose(1, 20)} a\x00b", "a"), (None, "more words", "a")).coalesce(1)
    items = spark.createDataFrame([(1, prose(1, 20))], "item_id long, text string")
    assert {r.doc_id for r in decontamination.benchmark_matches(docs, items).collect()} == {2**60 + 1, None}
    scores = {r.doc_id: r.n_tokens for r in pitman_yor.text_scores(docs, F.lit(False)).collect()}
    assert scores == {2**60 + 1: 22, None: 3}


def test_a_text_of_one_letter_has_a_language(spark, texts):
    names, table = language.train(texts((1, "a b a b", "x"), (2, "y z y z", "w")), lang="source")
    for docs in (texts((1, "a", "")), texts((0, "12", ""), (1, "a", ""), (2, "zz", "")).coalesce(1)):
        assert {r.doc_id: r.lang_pred for r in language.predict(docs, names, table).collect()}[1] == "x"


def test_licenses_by_their_notices(texts):
    want = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": {"mit"},
        "you may not use this file except in compliance with the License.": {"apache-2.0"},
        "Redistribution and use in source and binary forms, with or without modification, are permitted": {"bsd"},
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License": {"gpl-3.0"},
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1": {"lgpl-2.1"},
        "takes some artistic license with history": set(), "their proprietary blend": set(), "not released under the MIT license": set(),
        "not licensed under the GPL but released under the MIT license": {"mit"},
    }
    found = licenses.license_detections(texts(*((i, text, "a") for i, text in enumerate(want)))).orderBy("doc_id").collect()
    assert [{d.label for d in r.kept} for r in found] == list(want.values())
