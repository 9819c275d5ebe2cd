"""Exact copies, spelling variants and the conversation trie, compared with plain loops over made-up rows."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeline.llm import exact_copies, spelling
from storeline.llm.conversation_trie import build_trie
from storeline.llm.exact_copies import find_copies
from storeline.llm.list_ranking import rank_list
from storeline.llm.running import running_sums

DOCS = "doc_id long, text string, digest string, copies int"


def lower_ascii(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


@pytest.mark.parametrize("largest", [True, False])
@pytest.mark.parametrize("partitions", [1, 23])
def test_copies_keep_one_row_each(spark, largest, partitions):
    """Nulls, empty and very long texts, repeated rows, rows without id, and one text that a third of the rows hold."""
    rng = random.Random(partitions)
    texts = ["Hot text", "hot TEXT", None, "", "É", "é", "x" * 3_000_000] + [f"text {k}" for k in range(60)]
    rows = [(i, "hot text" if i % 3 == 0 else rng.choice(texts), "kept as it is", 7) for i in range(400)]
    rows += [rows[5], rows[5], (None, "hot text", None, None), (None, "only here", None, None), (None, "only here", None, None)]
    found = find_copies(spark.createDataFrame(rows, DOCS).repartition(partitions), largest).collect()

    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[hashlib.sha256(lower_ascii(text or "").encode()).hexdigest()].append(doc_id)
    assert sorted((r.text_sha256, str(r.doc_id)) for r in found) == sorted((h, str(i)) for h, ids in groups.items() for i in ids)
    for r in found:
        ids = [i for i in groups[r.text_sha256] if i is not None]
        assert r.group_size == len(groups[r.text_sha256])
        assert r.keep_id == ((max(ids) if largest else min(ids)) if ids else None)
        assert r.doc_id == r.keep_id or not r.kept
    assert sorted(r.text_sha256 for r in found if r.kept) == sorted(groups)


def test_equal_heads_of_digests_are_told_apart():
    runs = [np.zeros(3, exact_copies.ENTRY) for _ in range(3)]
    for number, run in enumerate(runs):
        run["head"], run["fourth"], run["copies"], run["id"] = [4, 4, 9], [1, 2, 0], 1, [5 - number, number, 7]
    merged = exact_copies.merge_runs(runs)
    assert merged[["head", "fourth", "id", "copies"]].tolist() == [(4, 1, 3, 3), (4, 2, 0, 3), (9, 0, 7, 3)]


def test_copies_of_no_documents(spark):
    assert find_copies(spark.createDataFrame([], DOCS)).collect() == []


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def made_up_words(seed, count):
    """Words of few letters, many of them one edit apart or made of the same letters."""
    rng, found = random.Random(seed), {"ß" * 70 + "a" * 300, "ß" * 70 + "a" * 301, "aaaaaa"}
    while len(found) < count:
        word = "".join(rng.choice("abcéÀÿ") for _ in range(rng.randint(6, 9)))
        found |= {word, "".join(sorted(word)), word[1:] + "q"}
    return {word: rng.choice([5, 5, 6, 30, 31, 150, 800, 4000]) for word in sorted(found)}


@pytest.mark.parametrize("sample, cell", [(100_000, 4_096), (300, 40)])
def test_forms_equal_a_search_of_all_words(spark, sample, cell):
    words = made_up_words(cell, 900)
    rows = spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, near string")
    found = {r.word: r for r in spelling.spelling_forms(rows, sample=sample, cell=cell).collect()}
    assert set(found) == set(words)
    forms = {}
    for word, n in words.items():
        others = [w for w in words if abs(len(w) - len(word)) < 2 and near(word, w)]
        best = min(others, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 5 * n else None
        assert (found[word].n, found[word].n_near, found[word].form) == (n, len(others), forms[word]), word
        assert found[word].form_n == (words[best] if forms[word] else None)
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root


def test_words_are_whole_runs_of_letters(spark):
    rows = [(1, "Straße, STRAßE; Étude-étude", "x"), (2, None, "x"), (3, "", "x"), (4, "straße " * 300_000 + "short", None),
            (5, "ÉTUDES Études etudes3etudes", None), (5, "ÉTUDES Études etudes3etudes", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    counted = {r.word: r.n for r in spelling.count_words(docs, min_count=2).collect()}
    assert counted == {"straße": 300_002, "Études": 4, "etudes": 4}


def test_no_words_have_no_forms(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_forms(spelling.count_words(nothing)).collect() == []


@pytest.mark.parametrize("most", [1_000_000, 5])
def test_list_ranks_follow_the_links(spark, most):
    order = list(range(700))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:] + [None])), "element long, next long").repartition(9)
    ranked = {r.element: r.position for r in rank_list(links, most).collect()}
    assert ranked == {element: place for place, element in enumerate(order, 1)}


def test_running_sums_cross_partitions(spark):
    rows = [(None if k % 7 == 0 else "hot" if k % 3 else f"g{k % 5}", k, k % 11) for k in range(900)]
    df = spark.createDataFrame(rows, "g string, k long, v long").repartition(8)
    found = {r.k: r.total for r in running_sums(df, ["g"], ["k"], {"total": F.col("v")}).collect()}
    sums = defaultdict(int)
    for group, k, value in rows:
        sums[group] += value
        assert found[k] == sums[group]


def plain_trie(conversations):
    """(depth, smallest member): parent's smallest member, members, children, leaves below, characters saved below."""
    members, children, size = defaultdict(list), defaultdict(set), {(): 0}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
                size[tuple(turns[:depth])] = len(turns[depth - 1][1])

    def below(node):
        parts = [below(child) for child in children[node]]
        return (sum(p[0] for p in parts) or 1, sum(p[1] for p in parts) + (len(members[node]) - 1) * size[node])

    return {(len(n), m[0]): (members[n[:-1]][0] if n else None, len(m), len(children[n]), *below(n)) for n, m in members.items()}


def test_trie_equals_a_nested_count(spark):
    """Chat turns made up for the test: many equal beginnings, nulls, one long conversation, one without turns."""
    rng = random.Random(3)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["hi", "ho", ""])) for _ in range(rng.randint(1, 5))]
                     for c in range(150)}
    conversations[7] = [("user", f"{k % 2}") for k in range(300)]
    conversations[500] = []
    rows = [(c, k or None, role or None, text or None, "x") for c, turns in conversations.items()
            for k, (role, text) in enumerate(turns)] + [(None, 1, "user", "nobody's", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(5)
    trie = build_trie(turns, spark.createDataFrame([(500,), (3,), (None,)], "conv_id long"))
    nodes = trie.nodes.collect()
    assert {(r.depth, r.conv_id): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars)
            for r in nodes} == plain_trie(conversations)
    place = {r.node: r for r in nodes}
    ends = {r.conv_id: place[r.node] for r in trie.ends.collect()}
    assert {c: end.depth for c, end in ends.items()} == {c: len(turns) for c, turns in conversations.items()}
    assert all(conversations[end.conv_id][:end.depth] == conversations[c] for c, end in ends.items())


def test_no_conversations_have_no_nodes(spark):
    trie = build_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert trie.nodes.collect() == [] and trie.ends.collect() == []
