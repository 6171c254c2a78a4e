"""The text operators against brute force, on small rows made up for the tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from billfold.llm import near_copies, repeated_bytes
from billfold.llm.contamination import find_benchmark_overlaps
from billfold.llm.languages import fit_on_sample as fit_languages
from billfold.llm.languages import identify_languages
from billfold.llm.licenses import PHRASES, _resolve, scan_licenses
from billfold.llm.near_copies import group_near_copies
from billfold.llm.queries import page_languages
from billfold.llm.repeated_bytes import remove_repeated_bytes
from billfold.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, n_removed string, others int"
LAST = 2**63 - 1


def made_up_texts(seed=5):
    """Random words with copies, shared passages, repeats within a text, and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["ab", "über", "c", "dog", "été", "x1", "the", "of", "lang", "e", "q,", "Zed."]
    words = lambda n: [rng.choice(vocabulary) + str(rng.randrange(40)) for _ in range(n)]
    passage = words(45)
    texts = [" ".join(words(rng.randrange(1, 120))) for _ in range(25)]
    texts += [" ".join(words(13) + passage[rng.randrange(9) :] + words(17)) for _ in range(12)]
    texts += [texts[3], texts[3], texts[7] + "\n\ttail", " a" * 70, " a" * 45, "", None, "  \t", "word"]
    texts += ["  ".join(passage), "long " + " ".join(words(9_000))]
    rng.shuffle(texts)
    return texts


@pytest.fixture(scope="module")
def rows():
    rows = [(3 * i - 20, text, "clash", 7) for i, text in enumerate(made_up_texts())]
    return [*rows, (None, rows[4][1], None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_repeated_passages_match_brute_force(docs, rows):
    found = by_id(remove_repeated_passages(docs, sketch_bytes=1 << 20))
    seen = set()
    for doc_id, text, *_ in sorted(rows, key=lambda r: LAST if r[0] is None else r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        row = found[doc_id]
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert re.findall(r"[^\x20\x09-\x0D]+", row.text or "") == [w for i, w in enumerate(words) if i not in gone]
        if not gone:
            assert row.text == text
        assert row.others.n_removed in ("clash", None)


def test_a_saturated_sketch_loses_nothing(docs):
    pairs = (remove_repeated_passages(docs, sketch_bytes=size).select("doc_id", "n_removed") for size in (64, 1 << 20))
    small, large = (sorted(map(str, p.collect())) for p in pairs)
    assert small == large


@pytest.mark.parametrize("range_bytes", [1 << 24, 2_000, 40])
def test_repeated_bytes_match_brute_force(docs, rows, monkeypatch, range_bytes):
    """The smaller the key ranges, the more strings are too frequent for one."""
    monkeypatch.setattr(repeated_bytes, "_RANGE_BYTES", range_bytes)
    found = by_id(remove_repeated_bytes(docs, sketch_bytes=1 << 20))
    order = sorted(((LAST if r[0] is None else r[0], r[0], (r[1] or "").encode()) for r in rows), key=lambda r: r[0])
    first = {}
    for key, _, data in order:
        for i in range(len(data) - 49):
            first.setdefault(data[i : i + 50], key)
    for key, doc_id, data in order:
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < key:
                gone[i : i + 50] = b"\1" * 50
        row = found[doc_id]
        assert bytes(row.kept) == bytes(b for b, g in zip(data, gone) if not g)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), sum(gone), len(re.findall(b"\1+", gone)))


def test_near_copies_match_brute_force(spark):
    rng = random.Random(9)
    base = [f"w{rng.randrange(500)}" for _ in range(300)]
    texts = {i: " ".join(f"w{rng.randrange(500)}" for _ in range(rng.randrange(2, 90))) for i in range(20)}
    for i in range(20, 50):
        changed = list(base)
        for place in rng.sample(range(300), rng.randrange(0, 9)):
            changed[place] = "new"
        texts[i] = " ".join(changed)
    texts |= {50: "", 51: None, 52: "", 53: texts[4], 54: "a b", 55: "a b", 56: "a c"}
    docs = spark.createDataFrame([*texts.items(), (None, "a b")], "doc_id long, text string")
    found = by_id(group_near_copies(docs))

    bags = {}
    for key, text in texts.items():
        words = (text or "").split()
        bags[key] = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))
    group = {key: key for key in texts}
    for a in texts:
        for b in texts:
            common = sum((bags[a] & bags[b]).values())
            if a < b and common and common >= 0.8 * (bags[a].total() + bags[b].total() - common):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    assert {k: r.class_id for k, r in found.items()} == group
    assert all(r.kept == (r.class_id == r.doc_id) for r in found.values())


@pytest.mark.parametrize("block", [1_000, 70])
def test_near_copies_among_texts_that_share_most_words(spark, monkeypatch, block):
    """Common words bring all made-up texts together, but only some partners are alike enough (0.83, others 0.77)."""
    monkeypatch.setattr(near_copies, "_SLICE", block)
    rng = random.Random(12)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    common, texts, expected = words(174), {}, {}
    for i in range(0, 300, 2):
        shared = words(0 if i % 10 else 8)
        for k in (i, i + 1):
            texts[k] = " ".join(common + shared + words(26 - len(shared)))
            expected[k] = i if shared else k
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {k: r.class_id for k, r in by_id(group_near_copies(docs)).items()} == expected


def test_licenses_and_word_places(spark):
    texts = {
        1: "Released under the MIT License. x, under the mit-license",
        2: "SPDX-License-Identifier: GPL-3.0",
        3: "Licensed under CC BY-NC 4.0 (see file)",
        4: "nothing of the kind, permit licenses",
        5: None,
        6: "",
        7: "Licensed under the Apache License, Version 2.0.",
    }
    found = by_id(scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    place = lambda k: (found[k].n_words, found[k].n_base, found[k].first_word, found[k].last_word, found[k].base_labels)
    assert place(1) == (10, 2, 1, 6, "mit")
    assert place(7) == (8, 1, 3, 3, "apache-2")
    assert place(4) == (6, 0, None, None, "") and place(5) == place(6) == (0, 0, None, None, "")
    assert [found[k].labels for k in range(1, 8)] == ["mit", "gpl-3", "cc-by-nc", "", "", "", "apache-2"]
    assert found[1].score == 1.0 and found[4].score == 0.0


def test_ordinary_license_notices(spark):
    notices = {
        "Licensed under the GNU General Public License, version 3": "gpl-3",
        "(c) Example. All rights reserved.": "all-rights-reserved",
        "released under the GPL version 3": "gpl-3",
        "see the Expat license": "mit",
        "GNU Lesser General Public License v3": "lgpl-3",
        "we permit a disc": "",
    }
    found = by_id(scan_licenses(spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")))
    assert [found[i].labels for i in range(len(notices))] == list(notices.values())


def test_license_texts_and_expressions(spark):
    redistribution = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    source = "Redistributions of source code must retain the above copyright notice"
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and its files": "mit",
        f"{redistribution}: 1. keep this. 2. keep that.": "bsd-2-clause",
        f"{redistribution}: 1. keep this. 3. Neither the name of the holder nor": "bsd-3-clause",
        f"{redistribution}: 3. All advertising materials mentioning features must say so. 4. Neither the name of": "bsd-4-clause",
        f"{source}.": "bsd",
        "SPDX-License-Identifier: (MIT OR Apache-2.0)": "apache-2,mit",
        "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 OR BSD-3-Clause": "bsd-3-clause,gpl-2",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by"
        " the Free Software Foundation; either version 2.1 of the License": "lgpl-2",
        "You must give appropriate credit, provide a link to the license, and indicate if changes were made."
        " NonCommercial: You may not use the material for commercial purposes.": "cc-by-nc",
        "took some artistic license": "",
        "under the Artistic License": "artistic",
        "wir kommen mit Lizenz": "",
    }
    found = by_id(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert {text: found[i].labels for i, text in enumerate(texts)} == texts


def test_license_detections_inside_any_better_one_are_dropped(spark):
    """Compared with a check of all pairs; a worse detection that reaches further must not hide a better one."""
    rng = random.Random(5)
    rows = [[(0, 10, 1, "a"), (2, 15, 4, "b"), (5, 8, 3, "c")], []]
    for _ in range(60):
        starts = [rng.randrange(30) for _ in range(8)]
        rows.append([(start, start + rng.randrange(1, 15), rng.randrange(6), f"l{i}") for i, start in enumerate(starts)])
    order = lambda d: (d[0], -d[1], d[2], d[3])
    inside = lambda d, o: o[0] <= d[0] and d[1] <= o[1] and o[2] <= d[2] and order(o) < order(d)
    expected = [{d[3] for d in row if not any(inside(d, other) for other in row)} for row in rows]
    made = [(i, [(start, -until, priority, 0, label, 0.5) for start, until, priority, label in row]) for i, row in enumerate(rows)]
    kind = "array<struct<start:int,until:int,priority:int,general:int,label:string,score:double>>"
    frame = spark.createDataFrame(made, f"i int, found {kind}")
    labels = dict(frame.select("i", _resolve(F.col("found"))["labels"]).collect())
    assert [set(labels[i]) for i in range(len(rows))] == expected


def test_license_phrases_against_a_plain_count(spark):
    rng = random.Random(9)
    pool = ["under", "the", "mit", "license", "apache", "version", "2", "cc", "by", "nc", "é", "x_y", "--"]
    phrases = [phrase.split() for phrase in PHRASES]
    texts = {}
    for i in range(200):
        parts = [rng.choice(phrases) if rng.random() < 0.3 else [rng.choice(pool)] for _ in range(rng.randrange(25))]
        texts[i] = rng.choice([" ", ", ", "\n"]).join(word.upper() if i % 2 else word for part in parts for word in part)
    found = by_id(scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text))
        places = [(at, name) for at in range(len(words)) for name in PHRASES if words[at : at + len(name.split())] == name.split()]
        ends = (places[0][0], places[-1][0]) if places else (None, None)
        labels = ",".join(sorted({PHRASES[name] for _, name in places}))
        row = found[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (len(words), len(places), *ends, labels), text


def test_benchmark_overlaps_tolerate_replaced_words(spark):
    rng = random.Random(2)
    words = lambda n: [f"t{rng.randrange(900)}" for _ in range(n)]
    item, other = words(40), words(30)
    replaced = [w if i % 7 else "changed" for i, w in enumerate(item)]
    texts = [
        (1, " ".join(words(50) + item + words(9))),
        (2, " ".join(words(5) + replaced).upper()),
        (3, " ".join(words(300))),
        (4, " ".join(item[:12])),
        (5, None),
        (6, ""),
        (None, " ".join(item)),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, " ".join(item)), (11, " ".join(other)), (12, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.n_words, r.n_equal) for r in find_benchmark_overlaps(docs, benchmark).collect()}
    assert found == {(1, 10): (50, 40, 40), (2, 10): (6, 34, 30)}


def overlaps_by_brute_force(text, item):
    """Stretches with at most one replaced word in five and 15 words or more, at every way to line the two up."""
    found = []
    for shift in range(1 - len(item), len(text)):
        equal = [item[i] == text[i + shift] if 0 <= i + shift < len(text) else None for i in range(len(item))]
        for start in (i for i, same in enumerate(equal) if same):
            score = 0
            for end in range(start, len(item)):
                if equal[end] is None or score < 0:
                    break
                score += 1 if equal[end] else -4
                if equal[end] and score >= 0 and end - start >= 14:
                    found.append((start + shift, end + shift + 1))
    return found


def test_benchmark_overlaps_match_brute_force(spark):
    """Every overlap is reported, or stands where another item with the same passage is."""
    rng = random.Random(21)
    words = lambda n: [f"t{rng.randrange(400)}" for _ in range(n)]
    shared = [words(n) for n in (13, 16, 24)]
    items = [words(rng.randrange(12)) + rng.choice(shared) + words(rng.randrange(20)) for _ in range(25)]
    texts = []
    for _ in range(60):
        copied = list(rng.choice([rng.choice(items), rng.choice(shared), words(20)]))
        for i in range(rng.randrange(5), len(copied), rng.choice([6, 7, 9, 50])):
            copied[i] = "other"
        texts.append(words(rng.randrange(30)) + copied[rng.randrange(6) :] + words(rng.randrange(30)))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {}
    for r in find_benchmark_overlaps(docs, benchmark).collect():
        found.setdefault(r.doc_id, []).append((r.first_word, r.first_word + r.n_words))
    expected = {i: x for i, text in enumerate(texts) if (x := [o for item in items for o in overlaps_by_brute_force(text, item)])}
    assert set(expected) <= set(found) and len(expected) > 20
    whole = {i for i in set(found) - set(expected)}
    assert all(any(len(item) < 23 for item in items) for _ in whole)
    for i, overlaps in expected.items():
        assert all(any(a < end and start < b for a, b in found[i]) for start, end in overlaps), i


def test_a_shared_passage_is_reported_once_for_each_text(spark):
    rng = random.Random(22)
    words = lambda n: " ".join(f"t{rng.randrange(10**6)}" for _ in range(n))
    phrase = words(16)
    rows = spark.createDataFrame([(i, f"{words(20)} {phrase} {words(20)}", f"{words(9)} {phrase} {words(30)}") for i in range(300)], "id long, a string, b string")
    found = find_benchmark_overlaps(rows.selectExpr("id as doc_id", "a as text"), rows.selectExpr("id as item_id", "b as text"))
    assert [r.doc_id for r in found.orderBy("doc_id").collect()] == list(range(300))


def test_tiny_benchmark_items_must_be_the_whole_text(spark):
    docs = spark.createDataFrame([(1, "Name two rivers!"), (2, "name two rivers and lakes"), (3, "Name two")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "name two rivers")], "item_id long, text string")
    assert [tuple(r) for r in find_benchmark_overlaps(docs, items).collect()] == [(1, 7, 0, 3, 3)]


def test_short_benchmark_items_are_found_as_a_whole(spark):
    rng = random.Random(3)
    words = lambda n: [f"t{rng.randrange(10**6)}" for _ in range(n)]
    cases = [(5, []), (9, []), (9, [4]), (14, [6, 8]), (16, [2]), (18, [0, 17]), (20, [9, 11]), (22, [3, 8, 13, 18]), (22, [3, 7, 11, 15, 19])]
    items = [words(n) for n, _ in cases]
    texts = [words(30) + ["other" if i in replaced else w for i, w in enumerate(item)] + words(8) for item, (_, replaced) in zip(items, cases)]
    docs, benchmark = (
        spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(rows)], f"{key} long, text string") for key, rows in (("doc_id", texts), ("item_id", items))
    )
    found = find_benchmark_overlaps(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in (0, 1, 3, 4, 5, 6, 7)]


def test_languages_by_text_and_other_evidence(spark):
    rng = random.Random(4)
    speak = {"en": ["the", "and", "that", "with", "thing"], "de": ["und", "der", "nicht", "schön", "auch"]}
    say = lambda lang, n: " ".join(rng.choices(speak[lang], k=n))
    rows = [(i, say(lang, 30), lang, f"{lang}.example.{lang}") for i in range(60) for lang in [("en", "de")[i % 2]]]
    rows += [(100, say("de", 40), "en", "en.example.en"), (101, None, "en", None), (102, "123 456!", None, "x"), (103, say("en", 9), None, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string")
    found = by_id(identify_languages(texts, fit_languages(texts)))
    assert all(found[i].lang == ("en", "de")[i % 2] for i in range(60))
    assert [found[i].lang for i in (100, 101, 102, 103)] == ["de", "und", "und", "en"]
    assert not found[101].accepted and found[103].accepted


def test_rare_languages_are_known(spark):
    """One made-up text in 300 is Greek."""
    rng = random.Random(7)
    speak = {"en": ["the", "and", "that", "with", "thing"], "el": ["και", "το", "είναι", "που", "λόγος"]}
    rows = [(i, " ".join(rng.choices(speak[lang], k=30)), lang, "host") for i in range(900) for lang in ["en" if i % 300 else "el"]]
    texts = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string")
    found = by_id(identify_languages(texts, fit_languages(texts)))
    assert all((found[i].lang, found[i].accepted) == (lang, True) for i, _, lang, _ in rows)


def test_meaningless_texts_make_no_language(spark):
    """Letters drawn by chance, declared as a language of their own or none, beside made-up English."""
    rng = random.Random(12)
    noise = lambda: " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(2, 9))) for _ in range(300))
    english = [" ".join(rng.choices(["the", "and", "that", "with", "thing"], k=30)) for _ in range(40)]
    rows = [(i, text, "en-GB", "host") for i, text in enumerate(english)]
    rows += [(100 + i, noise(), "zz", "host") for i in range(30)] + [(200, noise(), "en", "host"), (201, noise(), None, None)]
    rows += [(300 + i, rows[-1][1], "yy", "host") for i in range(9)]  # copies count once
    texts = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string")
    found = by_id(identify_languages(texts, fit_languages(texts)))
    assert {(r.lang, r.accepted) for i, r in found.items() if i < 100} == {("en", True)}
    assert {(r.lang, r.accepted) for i, r in found.items() if i >= 100} == {("und", False)}


def test_the_address_suffix_decides_what_the_text_leaves_open(spark, tmp_path):
    """Made-up pages.  The words of the last two are as common in one language as in the other."""
    rng = random.Random(13)
    speak = {"de": ["land", "hand", "wind", "nicht", "schön"], "en": ["land", "hand", "wind", "that", "with"]}
    rows = [
        (i, f"https://site{i}.example.{suffix}/x", f'<html lang="{lang}"><p>{" ".join(rng.choices(speak[lang], k=40))}&amp;</p>')
        for i in range(120)
        for lang, suffix in [("de", "de") if i % 2 else ("en", "uk")]
    ]
    rows += [(200, "http://new.example.de/", "<p>land hand wind land</p>"), (201, "http://new.example.uk/", "<p>land hand wind land</p>")]
    spark.createDataFrame([*rows, (202, None, None)], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: r.lang for r in page_languages(spark, str(tmp_path)).collect()}
    assert all(found[i] == ("en", "de")[i % 2] for i in range(120))
    assert (found[200], found[201], found[202]) == ("de", "en", "und")


@pytest.mark.parametrize(
    "apply",
    [
        remove_repeated_passages,
        remove_repeated_bytes,
        group_near_copies,
        scan_licenses,
        lambda d: find_benchmark_overlaps(d, d.withColumnRenamed("doc_id", "item_id")),
        lambda d: identify_languages(x := d.select("*", F.lit("en").alias("declared"), F.lit("h").alias("host")), fit_languages(x)),
    ],
)
def test_empty_tables_stay_empty(spark, apply):
    assert apply(spark.createDataFrame([], "doc_id long, text string")).count() == 0
