"""Credentials, periodic runs and conversation repair against brute force, on rows made up for the tests."""

import heapq
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from billfold.llm import audits, conversations, queries, repeated_runs
from billfold.llm.credentials import find_credentials, running_sums
from billfold.llm.repeated_runs import collapse_runs, find_runs
from billfold.llm.textarrays import split_words


# Periodic runs


def runs_of(words, min_words):
    """Every run, found by trying all periods, shortest first."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        equal = [words[i] == words[i + period] for i in range(len(words) - period)]
        start = 0
        for same, stretch in itertools.groupby(equal):
            size = len(list(stretch))
            if same and size >= period and size + period >= min_words:
                found.setdefault((start, size + period), period)
            start += size
    return sorted((start, length, period) for (start, length), period in found.items())


def fingerprints(words):
    return np.random.default_rng(0).integers(1, 2**63, 64, dtype=np.uint64)[np.array(words, dtype=int)]


def test_runs_of_all_short_binary_texts():
    for n in range(10):
        for words in itertools.product((0, 1), repeat=n):
            found = sorted(zip(*(x.tolist() for x in find_runs(fingerprints(words), 2))))
            assert found == runs_of(words, 2), words


def test_runs_of_nested_repetitions():
    rng = random.Random(1)
    for _ in range(400):
        words = [0]
        while len(words) < 120:
            at = rng.randrange(len(words))
            words += words[at : at + rng.randrange(1, 30)] * rng.randrange(1, 4) + [rng.randrange(3)] * rng.randrange(3)
        assert sorted(zip(*(x.tolist() for x in find_runs(fingerprints(words))))) == runs_of(words, 12)


def test_collapsed_texts(spark):
    loop = "a b\tc  " * 5
    texts = {1: f"x {loop} y", 2: None, 3: "", 4: " \n", 5: "été " * 12, 6: "été " * 11, 7: loop + "d " * 20_000, 8: "u v w"}
    rows = [*texts.items(), (None, texts[1]), (1, texts[1])]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, runs string").repartition(2)
    found = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert collapse_runs(docs).count() == len(rows)
    assert found[1].text == found[None].text == "x a b c y" and [tuple(r) for r in found[1].runs] == [(1, 15, 3)]
    assert [found[i].text for i in (2, 3, 4, 8)] == ["", "", "", "u v w"] and found[2].n_words == 0
    assert found[5].text == "été" and found[6].text == " ".join(["été"] * 11)
    assert found[7].text == "a b c d" and found[7].runs[1].length == 20_000
    assert collapse_runs(docs.where("false")).count() == 0
    longest = {r.doc_id: r for r in queries.longest_runs(docs).collect()}
    assert longest[7][1:6] == (2, 15, 20_000, 1, 20_000_000) and longest[8][1:6] == (0, None, None, None, None)


def test_collapsed_texts_keep_broken_utf8(spark):
    """The texts are made up for the test, some cut within a character."""
    texts = [b"a cut  caf\xc3", b"x " + b"caf\xc3 \xff " * 9, "née\tà".encode(), b" \n" * 9, b""]
    words = [b"a cut caf\xc3", b"x caf\xc3 \xff", "née à".encode(), b"", b""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, raw binary").selectExpr("doc_id", "string(raw) AS text")
    found = collapse_runs(docs.coalesce(1)).selectExpr("doc_id", "binary(text) AS text", "runs").collect()
    assert {r.doc_id: bytes(r.text) for r in found} == dict(enumerate(words))
    assert [[tuple(x) for x in r.runs] for r in sorted(found)] == [[], [(1, 18, 2)], [], [], []]


def test_words_are_named_alike_in_all_blocks(monkeypatch):
    data = np.frombuffer(b"one  two one a-very-long-word two", np.uint8)
    starts, ends, _ = split_words(data, np.array([0, len(data)]))
    whole = repeated_runs._fingerprints(data, starts, ends)
    monkeypatch.setattr(repeated_runs, "_BLOCK", 7)
    assert repeated_runs._fingerprints(data, starts, ends).tolist() == whole.tolist()
    assert len(set(whole.tolist())) == 3


# Conversations


def cheapest_edits(messages):
    """Explore all audits from the cheapest on."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, n, roles = heapq.heappop(heap)
        if n == len(messages) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if (n, roles[-1:], audit) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((n, roles[-1:], audit))
        ways = [(5, "I", n, "u"), (5, "I", n, "a")]
        if n < len(messages):
            initial, fault = messages[n]
            ways.append((2, "D", n + 1, ""))
            if fault not in (audits.BLANK, audits.DUPLICATE):
                more = 5 * (fault == audits.TRUNCATED)
                ways += [(more, "K", n + 1, initial), (more + 1, "R", n + 1, "u"), (more + 1, "R", n + 1, "a")]
        for more, letter, n, role in ways:
            heapq.heappush(heap, (cost + more, audit + letter, n, roles + role))


def test_audits_match_brute_force_whole_and_in_parts():
    rng = random.Random(4)
    for _ in range(1_500):
        messages = [(rng.choice("suax"), rng.choice([0, 0, 0, 0, 1, 2, 3])) for _ in range(rng.randrange(1, 8))]
        expected = cheapest_edits(messages)
        assert audits.cheapest(messages) == expected
        size = rng.randrange(1, 4)
        parts = [messages[i : i + size] for i in range(0, len(messages), size)]
        path = audits.chain([audits.summary(p) for p in parts])
        edits = [audits.between(p, *states)[1] for p, states in zip(parts, path)]
        assert "".join(edits) + audits.CLOSING[path[-1][1]] == expected[1]


def test_ties_are_decided_where_audits_differ_even_if_hashes_collide():
    found = audits.Audits()
    node = lambda text: next(reversed([n := 0] + [n := found.append(n, letter) for letter in text]))
    words = ["".join(w) for n in range(5) for w in itertools.product("DK", repeat=n)]
    nodes = {w: node(w) for w in words}
    for collide in (False, True):
        if collide:
            found.hashes = [0] * len(found.hashes)
        for a, b in itertools.product(words, repeat=2):
            order = found.compare(nodes[a], nodes[b])
            assert (order < 0, order > 0) == (a < b, a > b), (a, b, collide)


@pytest.mark.parametrize("block", [1_000, 4])
def test_repaired_conversations(spark, monkeypatch, block):
    """The chat turns are made up.  Small blocks stand for conversations too long for one."""
    monkeypatch.setattr(conversations, "BLOCK", block)
    rng = random.Random(9)
    rows = [
        (i % 7, turn, rng.choice(["user", "assistant", "system", None]), rng.choice(["Hi.", "Yes!", "Well", " ", None, f"It is {turn}."]))
        for i in range(14)
        for turn in rng.sample(range(9), 6)
    ]
    rows += [(8, 1, "user", "Go on."), (8, 2, "assistant", "So."), (None, None, "user", "Who?"), *[(9, 3, "user", "Again.")] * 7]
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, block int")
    ids = spark.createDataFrame([(i,) for i in [*range(10), None]], "conv_id long")
    found = {r.conv_id: r for r in queries.repaired_conversations(table, ids).collect()}
    for conv_id in [*range(10), None]:
        given = sorted((t is not None, t or 0, role or "", text or "") for c, t, role, text in rows if c == conv_id)
        seen, codes = set(), []
        for _, _, role, text in given:
            fault = audits.BLANK if not text.strip() else audits.DUPLICATE if (role, text) in seen else 0
            codes.append((role[:1] or "?", fault or audits.TRUNCATED * (text.strip()[-1:] not in (".", "!", "?"))))
            seen.add((role, text))
        assert (found[conv_id].cost, found[conv_id].audit) == cheapest_edits(codes), conv_id
        counts = [sum(f == k for _, f in codes) for k in (audits.BLANK, audits.DUPLICATE, audits.TRUNCATED)]
        assert [found[conv_id][k] for k in ("blank", "duplicate", "truncated")] == counts
        assert found[conv_id].illegal == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(codes, codes[1:]))
    assert conversations.repair_conversations(table.where("false")).count() == 0
    whole = {r.conv_id: r.messages for r in conversations.repair_conversations(table.where("conv_id = 8")).collect()}
    assert [tuple(m) for m in whole[8]] == [("user", "Go on."), ("assistant", "So.")]


# Credentials.  All of them are made up.


def test_running_sums(spark):
    row = spark.range(1).select(running_sums(F.transform(F.sequence(F.lit(1), F.lit(1_000)), lambda i: (i % 7).cast("int"))).alias("s")).first()
    assert row.s == np.cumsum(np.arange(1, 1_001) % 7).tolist()


def test_credentials(spark):
    key, digest = "AKIA" + "Z9" * 6, "0a" * 16
    texts = {
        1: f"é🙂 Token: 'abcdefgh' {key} {digest}",
        2: "token=short secret=alsoshort",
        3: "write to jo@example.com for help",
        4: "jo@example.com pwd: hunter22",
        5: "jo@example.com" + " " * 400 + "pwd: hunter22",
        6: "pwd: hunter22 at https://db.example.com/x",
        7: None,
        8: "",
        9: f"{key[:15]} {digest[:31]} my password = is short",
        10: "jo@example.com " + "token=abcdefgh " * 3_000 + "x" * 50_000,
    }
    rows = [*texts.items(), (None, texts[4]), (4, texts[4])]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, spans string").repartition(3)
    result = find_credentials(docs).collect()
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in result}
    assert len(result) == len(rows) and all(r.others.spans == "clash" for r in result)
    assert found[1] == [("assign", 3, 19), ("access", 21, 37), ("hex", 38, 70)]
    assert found[2] == [("assign", 12, 28)]
    assert found[4] == found[None] == [("account", 0, 14), ("secret", 15, 28)]
    assert found[6] == [("secret", 0, 13), ("endpoint", 17, 41)]
    assert [found[i] for i in (3, 5, 7, 8, 9)] == [[]] * 5
    assert found[10][:2] == [("account", 0, 14), ("assign", 15, 29)] and len(found[10]) == 3_001
    assert find_credentials(docs.where("false")).count() == 0
