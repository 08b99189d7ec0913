"""Small exact cases.  All texts, URLs and chat turns here are made up for the tests."""

import random
import re
from collections import Counter
from math import log10

import numpy as np
import pytest

from tessera.llm import chat, decontamination, language_model, licenses, near_duplicates, packing, quality, recurrent, toxicity, urls
from tessera.llm.deobfuscation import LETTERS, Channel, trigram_counts
from tessera.llm.storage import connected_components
from tessera.llm.token_counts import TokenTotals

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, words int"


def documents(spark, texts, lang="en"):
    return spark.createDataFrame([(k, t, lang if k % 3 else None, None, None, "x", 1) for k, t in enumerate(texts)], DOCS)


def prose(seed, n, vocabulary=400):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}" for _ in range(n))


def edited(text, places):
    words = text.split()
    for p in places:
        words[p] = f"edit{p}"
    return " ".join(words)


def brute_groups(texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return sets, group


def test_near_duplicates_match_brute_force(spark):
    base = prose(1, 120)
    chain = [base] + [edited(base, range(3, 3 + 8 * k, 8)) for k in range(1, 9)]
    shared = prose(2, 60)
    texts = [None, "", " \t\n", "one two", "One  two", "one two three", *chain, base, *(shared + " " + prose(s, 40) for s in range(10, 16)), shared]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    sets, groups = brute_groups(texts)
    assert [got[k].component_id for k in range(len(texts))] == groups
    assert [got[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, [prose(1, 50), prose(1, 50), None, prose(2, 50)])
    kept = near_duplicates.keep_one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_one_row_stays_of_repeated_rows_and_ids(spark):
    a, b, c, d = (prose(k, 50) for k in range(4))
    rows = [(1, a), (1, a), (None, b), (None, b), (5, c), (7, c), (7, d), (None, a), (None, None), (None, None)]
    kept = near_duplicates.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (None, b), (5, c), (7, d), (None, None), (None, None)])


def test_occurrence_links_across_blocks():
    rng = np.random.default_rng(0)
    base = np.unique(rng.integers(0, 1 << 62, 100))
    sets = [np.unique(np.append(base[k % 5 :], rng.integers(0, 1 << 62, k % 7))) for k in range(40)]
    links = list(near_duplicates.occurrence_links(list(range(40)), sets, [0] * 40, False))
    assert len(links) == 39 and len({b for _, b in links}) == 1
    assert not list(near_duplicates.occurrence_links(list(range(40)), sets, [0] * 40, True))


def test_connected_components(spark):
    edges = [(k, k + 1) for k in range(1, 30)] + [(100, 90), (90, 95), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 1 for k in range(1, 31)} | {90: 90, 95: 90, 100: 90}


def test_quality_measures():
    window = "a b c d e f g h"
    text = f"{window} x {window}\nsame # line\nsame # line\n\n é$"
    words, chars, symbols, lines, repeated, *_ = quality.measure_text(text.encode())
    assert (words, symbols, lines, repeated) == (24, 3, 1, 16) and chars == len(re.sub(r"\s", "", text))
    assert quality.measure_text(None) == quality.measure_text(b"") == (0,) * 7
    for seed in range(30):
        w = prose(seed, 60, 3).encode().split()
        seen = Counter(tuple(w[k : k + 8]) for k in range(53))
        assert quality.repeated_words(w) == len({i for k in range(53) if seen[tuple(w[k : k + 8])] > 1 for i in range(k, k + 8)})


def test_cutoffs_keep_their_promise():
    assert quality.binomial_below(1, 3, 0.5) == pytest.approx(0.5)
    good, bad = [990] + [0] * quality.LEVELS, [0] * 40 + [50] + [0] * 10
    assert quality.certified_cutoff(good, bad, 0.01, 0.01) == 39
    assert quality.certified_cutoff([20] + [0] * quality.LEVELS, bad, 0.01, 0.01) == quality.LEVELS
    worse = [500] + [0] * 39 + [490] + [0] * 10
    assert quality.certified_cutoff(worse, bad, 0.01, 0.01) == quality.LEVELS


def test_quality_keeps_columns(spark):
    docs = documents(spark, [prose(1, 50), "short", None, " ".join(["a b c d e f g h"] * 9)])
    labels = spark.createDataFrame([(0, 1), (1, None)], "doc_id long, quality int")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [0]
    assert quality.keep_good(docs.limit(0), labels).count() == 0


def test_packing_covers_every_text(spark):
    texts = [prose(s, n) for s, n in enumerate([3, 15, 16, 31, 32, 100, 7, 7])] + [None, ""]
    rows = packing.pack_documents(documents(spark, texts), lengths=(16, 32), batch_pieces=5).collect()
    for k, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
        data = (text or "").encode()
        assert b"".join(data[r.byte_start : r.byte_end] for r in pieces) == data
        assert sum(r.n_tokens for r in pieces) == len(data.split()) + 1
    used = Counter()
    for r in rows:
        used[r.sequence_id, r.capacity] += r.n_tokens
    assert all(n <= c and (c == 16 or n > 16) for (_, c), n in used.items())
    assert packing.pack_documents(documents(spark, [])).count() == 0


def test_packing_chooses_lengths_by_the_pieces_still_to_come():
    cost = lambda length: length * (1 + length / 64)  # 20 for 16 tokens, 48 for 32
    sizes = [16] * 6 + [10] * 6
    by_least = [packing.pack(sizes, (16, 32), cost, least)[0] for least in (16, 32)]
    assert by_least == [240, 240]
    plan = packing.pack_jointly(sizes, (16, 32), cost)
    assert sorted((length, sorted(sizes[i] for i in members)) for length, members in plan) == [(16, [16])] * 6 + [(32, [10] * 3)] * 2
    r = random.Random(3)
    for _ in range(50):
        sizes = [r.randint(1, 32) for _ in range(r.randint(1, 60))]
        plan = packing.pack_jointly(sizes, (16, 32), cost)
        assert sorted(i for _, members in plan for i in members) == list(range(len(sizes)))
        assert sum(cost(length) for length, _ in plan) <= min(packing.pack(sizes, (16, 32), cost, least)[0] for least in (16, 32))


def test_license_templates():
    find = lambda t: licenses.scan_text(t.encode() if t is not None else None, licenses.PHRASES, tuple(licenses.TEMPLATES))
    assert find(None) == find("") == (0, 0, None, None, "", "", 0.0)
    assert find("The MIT-License; no mit licenses. MIT\nlicense")[:5] == (8, 2, 1, 6, "mit")
    assert find("Licensed under the Apache License, Version 2.0 (the License)")[4:6] == ("apache", "apache,apache-2.0")
    assert "apache-2.0" not in find("Licensed under the old Apache License, Version 2.0")[5]
    assert "gpl-notice" in find("licensed under the GNU General Public License, version 3.")[5]
    machine = licenses.Automaton("a b <<optional>>c<<end>> <<any 2>> d")
    assert [machine.match(t.encode().split(), 0) for t in ("a b d", "a b c d", "a b x y d", "a b c x y d", "a b x y z d", "a c d")] == [3, 4, 5, 6, 0, 0]


def test_licenses_need_their_whole_wording():
    find = lambda t: set(licenses.scan_text(t.encode(), licenses.PHRASES, tuple(licenses.TEMPLATES))[5].split(","))
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
        PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
        HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
        ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
    assert find(mit) == {"mit-opening", "mit-text"}
    assert find(mit.replace("THE SOFTWARE IS", "The Software shall be used for Good, not Evil. THE SOFTWARE IS")) == {"mit-opening"}
    grant = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
        version."""
    warranty = """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
        details."""
    assert find(grant) == {"gpl", "gpl-grant"} and find(f"{grant} {warranty}") == {"gpl", "gpl-grant", "gpl-header"}
    plain = lambda *parts: licenses.MARKUP.sub(" ", "".join(parts))
    two, names, end = plain(licenses.BSD_OPENING, licenses.BSD_CONDITIONS), plain(licenses.BSD_NAMES), plain(licenses.BSD_DISCLAIMER)
    assert find(two + end) == {"bsd-opening", "bsd-2-clause"} and find(two + names + end) == {"bsd-opening", "bsd-3-clause"}
    assert find(two + "No use in weapons. " + end) == {"bsd-opening"}


def test_url_rules_and_trees(spark):
    rows = ["https://A.Example.org/es/x?q=1", "http://x.org", "http://b.org/a", "http://notexample.org/es/", None, "nothing", "http://c.com/de/1", "http://c.com/it/#x/y", "x://Q.NET?a/b"]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    got = {r.page_id: r for r in urls.judge_urls(pages).collect()}
    assert [got[k].rule for k in range(9)] == ["example.org/es/", None, "org/", "org/", None, None, "com/de/", None, None]
    assert (got[0].host, got[0].path, got[0].verdict) == ("a.example.org", "/es/x", "block")
    assert (got[5].host, got[5].path, got[8].host, got[8].path) == ("", "", "q.net", "")
    assert {r.verdict for r in got.values()} <= {"allow", "block"}
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_perspectives(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, "ann", "<|im_end|>"), (1, 3, "ann", "<|im_end|>"), (2, None, None, "x"), (3, 0, "system", "s")]
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), part_turns=2).collect()
    told = {}
    for r in sorted(rows, key=lambda r: r.part):
        at, text, own = told.setdefault((r.conv_id, r.perspective), [0, "", ""]), r.text, ""
        place = 0
        for run in r.mask:
            own += text[place : place + run.characters] if run.trained else ""
            place += run.characters
        assert place == len(text)
        at[1] += text
        at[2] += own
    assert set(told) == {(1, "ann"), (1, "bob"), (2, "unknown")}
    assert told[1, "ann"][2] == "Hi<|im_end|>\n< |im_end|><|im_end|>\n"
    assert told[1, "bob"][1].count("<|im_start|>user name=ann\n") == 2 and told[1, "bob"][2] == "<|im_end|>\n"


def test_leaks(spark):
    item, long = prose(1, 30), prose(2, 3000)
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, "Two words"), (3, None), (4, prose(9, 25))], "item_id long, text string")
    texts = [f"{long} {item.upper()} {long}", f"{long} {' '.join(item.split()[:20])}", "two  words", "two words more", None, edited(item, [0])]
    found = decontamination.leaks(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.n_shared) for r in found) == [(0, 1, 26), (2, 2, 1), (5, 1, 25)]
    assert sorted(r.doc_id for r in decontamination.without_leaks(documents(spark, texts), benchmark).collect()) == [1, 3, 4]


def test_disguised_words_are_restored():
    counts = trigram_counts(b" nasty words are nasty and silly people say nasty silly things " * 50)
    channel = Channel(counts)
    assert len(counts) == LETTERS**3
    assert [channel.restore(w) for w in ("n4sty", "n.a.s.t.y", "naaaasty", "si11y", "people")] == ["nasty", "nasty", "nasty", "silly", "people"]
    assert "n a s t y" in channel.restored_words("you N A S T Y one")


def test_slight_disguises_are_restored():
    """The disguised spellings are made up for the test."""
    channel = Channel(trigram_counts(b" silly goose and grass hate a bad stupid hat in the grass and hate it " * 50))
    spelled = ("stuupid", "siilly", "gra$$", "hat3", "b.a.d.")
    assert [channel.restore(w) for w in spelled] == ["stupid", "silly", "grass", "hate", "bad"]
    assert "b a d" in channel.restored_words("one two B A D three") and channel.restore("b a d") == "bad"
    scorer = toxicity.Scorer(channel)
    assert {"goose", "stupid"} <= scorer.features(b"goose! stuupid")


def test_toxicity_on_held_out_texts(spark):
    texts = [prose(k, 30) + (" grumbleworm" if k % 4 == 0 else "") for k in range(400)] + [None, ""]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id long, toxic int")
    docs = documents(spark, texts)
    scorer = toxicity.fit_scorer(docs, labels)
    assert scorer.score(b"w1 w2 grumb1eworm w3") > 0.5 > scorer.score(b"w1 w2 w3") > 0
    assert scorer.score(None) == scorer.score(b"") < 0.5
    kept = toxicity.keep_civil(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {k for k in range(402) if k % 4 or k >= 400}
    assert toxicity.fit_scorer(docs, labels.limit(0)).score(b"w1") < 1e-9


def test_recurrent_gradient_and_state():
    rng = np.random.default_rng(1)
    weights = recurrent.first_weights(np.ones(1024))
    docs = [rng.integers(0, 900, n).astype(np.int32) for n in (40, 3, 17)]
    together = recurrent.run_documents(weights, docs)
    assert together == pytest.approx([recurrent.run_documents(weights, [d])[0] for d in docs], rel=1e-5)
    tokens, starts, _ = recurrent.lanes(docs)
    window = [a[: recurrent.WINDOW] for a in (np.maximum(tokens, 0), tokens, starts)]
    state, precise = np.zeros((3, recurrent.HIDDEN)), weights + rng.normal(0, 0.1, len(weights))
    gradient = np.zeros_like(precise)
    recurrent.run_window(recurrent.named(precise), state, *window, recurrent.named(gradient))
    for k in np.argsort(-abs(gradient))[:200:20]:
        step = np.zeros_like(precise)
        step[k] = 0.01
        below, above = (recurrent.run_window(recurrent.named(precise + s), state, *window, None)[0].sum(dtype=float) for s in (-step, step))
        assert gradient[k] == pytest.approx((below - above) / 0.02, rel=0.01, abs=0.01)


def test_windows_hold_every_token_once_and_lengthen_with_fewer_lanes():
    rng = np.random.default_rng(2)
    tokens, _, _ = recurrent.lanes([rng.integers(0, 900, n).astype(np.int32) for n in (2000, *[50] * 40)])
    seen, parts = np.zeros(tokens.shape, int), list(recurrent.windows(tokens, 1000))
    for part in parts:
        seen[part] += 1
    assert (seen[tokens >= 0] == 1).all() and len(parts) < 6


def test_model_copies_do_not_grow_with_the_partitions(spark, monkeypatch):
    counts = spark.createDataFrame([(b"w1", 30), (b"w2", 20), (language_model.END, 10)], "word binary, c long")
    words, sent, averaged = language_model.frequent_words(counts), [], language_model.averaged
    monkeypatch.setattr(language_model, "averaged", lambda models, keys: sent.append(models.rdd.getNumPartitions()) or averaged(models, keys))
    docs = documents(spark, ["w1 w2 w1"] * 300).repartition(10 * spark.sparkContext.defaultParallelism)
    first = recurrent.first_weights(words.frequency)
    learned = language_model.learn(docs, words, first)
    assert sent[0] <= 2 * spark.sparkContext.defaultParallelism
    assert len(learned) == len(first) and (learned != first).any()


def test_likelihoods(spark):
    texts = [("the cat sat on the mat " * 20) + f"rare{k}" for k in range(60)] + [None, ""]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in language_model.likelihoods(docs).collect()}
    import zlib

    tokens = [[*(t or "").split(), None] for t in texts]
    held = [zlib.crc32(str(k).encode()) % 5 == 1 for k in range(len(texts))]
    counts = Counter(w for t, h in zip(tokens, held, strict=True) if not h for w in t)
    total = sum(counts.values())
    for k, words in enumerate(tokens):
        base = sum(log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (got[k].held_out, got[k].n_tokens, got[k].n_known) == (held[k], len(words), sum(counts[w] > 0 for w in words))
        assert got[k].base_score == pytest.approx(base) and got[k].score < 0 and got[k].train_tokens == total


def test_every_word_moves_the_language_model(spark):
    rows = [(f"w{k}".encode(), 3 - k // 1000) for k in range(3000)] + [(language_model.END, 10)]
    words = language_model.frequent_words(spark.createDataFrame(rows, "word binary, c long"))
    assert words.in_model < 1000 and recurrent.grid_side(10**10) > recurrent.grid_side(10**8) > recurrent.grid_side(10**6)
    texts = [[b"w1", rare, b"w2"] for rare in (b"w2999", b"w2998", b"never-seen")] + [[b"w1", b"w2"]]
    steps = [words.steps(t, words.ranks(t)) for t in texts]
    assert [len(s) for s in steps] == [4, 4, 4, 3]
    weights = recurrent.first_weights(words.frequency)
    after = [recurrent.run_documents(weights, [s])[0] - recurrent.run_documents(weights, [s[:-2]])[0] for s in steps]
    assert len({round(x, 6) for x in after}) == 4
    shares = np.zeros(words.shared)
    for word, c in rows[:-1]:
        if words.rank[word] < words.in_model:
            continue
        token = words.steps([word], words.ranks([word]))[0] - words.first_shared
        shares[token] += (c + 0.5) / 10 ** words.shared_logs[token]
    assert shares + 0.5 / 10**words.shared_logs == pytest.approx(1)


def test_token_totals_count_each_batch_once(spark, scratch):
    kinds = "source string, lang string, tokenizer string, kind string, n_tokens long, old_tokens long"
    batch = lambda *rows: spark.createDataFrame(list(rows), kinds)
    table = TokenTotals(spark, f"{scratch}/totals")
    assert table.totals().count() == 0
    first = batch(("a", "en", "v1", "insert", 10, None), ("a", "en", "v1", "insert", 5, None), (None, None, "v1", "insert", None, None))
    assert table.commit("1", first) and not table.commit("1", first)
    table.commit("2", batch(("a", "en", "v1", "delete", 5, None), ("a", "en", "v1", "revise", 12, 10), (None, None, "v1", "delete", 0, None)))
    assert [tuple(r) for r in table.totals().collect()] == [("a", "en", "v1", 1, 12)]
    with pytest.raises(Exception, match="unknown kind"):
        table.commit("3", batch(("a", "en", "v1", "merge", 1, None)))
