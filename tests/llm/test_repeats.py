"""Conversation trees, whitening and repeated passages, compared with brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from aerolith.llm import substring_dedup
from aerolith.llm.prefix_tree import prefix_tree
from aerolith.llm.storage import Workspace
from aerolith.llm.substring_dedup import drop_repeated_passages
from aerolith.llm.whitening import whiten_vectors

TURNS = "conv_id long, turn long, role string, text string, depth string"


def tree_by_hand(convs):
    """Every distinct opening with its figures, from conv_id -> [(role, text), ...]."""
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for path, ids in members.items():
        under = [p for p in members if p[: len(path)] == path]
        inner = {p[:-1] for p in under if p}
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(path))
        rows.add((
            min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
            sum(len(p) == len(path) + 1 for p in under), sum(p not in inner for p in under),
            sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in under if p),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def test_tree_of_made_up_conversations_matches_brute_force(spark):
    rng = random.Random(5)
    convs = {}
    for c in range(0, 1400, 20):
        turns = [("user", rng.choice(["hi", "hi there", ""])) for _ in range(rng.randint(0, 5))]
        convs[c] = turns + [("assistant", "so it goes on")] * rng.choice([0, 0, 1, 40, 300])
    rows = [(c, t or None, r or None, x or None, "clash") for c, turns in convs.items() for t, (r, x) in enumerate(turns)]
    rows += [(None, 1, "user", "no conversation", None)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    found = prefix_tree(spark.createDataFrame(rows, TURNS), Workspace(spark, "test"), ids).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == tree_by_hand(convs)


def test_turns_of_one_number_are_ordered_by_role_and_text(spark):
    rows = [(7, None, "b", "x", ""), (7, None, "a", "y", ""), (8, 1, "a", "y", ""), (8, 2, "b", "x", "")]
    found = prefix_tree(spark.createDataFrame(rows, TURNS), Workspace(spark, "test"))
    assert sorted((r.depth, r.n_convs) for r in found.collect()) == [(0, 2), (1, 2), (2, 2)]


def test_no_conversations_give_no_tree(spark):
    assert prefix_tree(spark.createDataFrame([], TURNS), Workspace(spark, "test")).count() == 0


@pytest.mark.parametrize("by_copies", [True, False])
def test_whitening_matches_numpy(spark, by_copies):
    rng = np.random.default_rng(8)
    x = np.floor(rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) * 500).astype(int) + 10**6
    x[100:180] = x[7]
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(x)]
    rows += [(900, None, 1.0), (901, [None] * 6, 1.0), (902, [1, 2], 1.0), (903, [], 1.0)]
    given = spark.createDataFrame(rows, "vec_id long, vector array<long>, weight double")
    found, fit = whiten_vectors(given, 4, Workspace(spark, "test"), by_copies)
    fitted = x if by_copies else np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    want = (x - fitted.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([r.whitened for r in sorted(found.collect())])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-6) and len(got) == 300
    assert fit.n == len(fitted) and fit.sums == fitted.sum(axis=0).tolist() and fit.identity_error < 1e-9
    assert np.allclose(fit.shares, values[::-1][:4] / values.sum())


def test_vectors_that_do_not_differ_have_no_components(spark):
    kind = "vec_id long, vector array<double>"
    none, fit = whiten_vectors(spark.createDataFrame([(1, [float("nan")])], kind), 8, Workspace(spark, "test"))
    assert none.count() == 0 and fit.n == 0
    same, fit = whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], kind), 8, Workspace(spark, "test"))
    assert [r.whitened for r in same.collect()] == [[], []] and fit.variances == []


def passages_by_hand(texts, width):
    seen, kept = set(), {}
    for doc_id in sorted(texts):
        words = (texts[doc_id] or "").encode().split()
        out = set()
        for i in range(len(words) - width + 1):
            passage = tuple(words[i : i + width])
            if passage in seen:
                out.update(range(i, i + width))
            seen.add(passage)
        left = b" ".join(w for i, w in enumerate(words) if i not in out).decode()
        kept[doc_id] = (left, len(words), len(out))
    return kept


@pytest.mark.parametrize("slot_chars", [32 << 20, 3000])
def test_repeated_passages_match_brute_force(spark, monkeypatch, slot_chars):
    monkeypatch.setattr(substring_dedup, "SLOT_CHARS", slot_chars)
    rng = random.Random(3)
    words = ["tea", "Tea", "über", "x", "y z"] + [f"w{i}" for i in range(300)]
    passages = [[rng.choice(words) for _ in range(n)] for n in (19, 20, 21, 25, 33, 60)]
    texts = {0: None, 1: "", 2: " \n", 3: "la " * 70, 4: "one two " * 30}
    for i in range(5, 150):
        parts = [rng.choice(passages) if rng.random() < 0.4 else [rng.choice(words)] * rng.randint(1, 3) for _ in range(9)]
        texts[i] = rng.choice([" ", "\n", "\t "]).join(w for part in parts for w in part)
    texts |= {200 + i: texts[9] for i in range(30)}
    rows = [(i, t, 1) for i, t in texts.items()] + [(None, texts[9], 1)]
    rng.shuffle(rows)
    found = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, places int"), Workspace(spark, "test"))
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in found.collect()}
    assert got == passages_by_hand(texts, 20) and len({r[2] for r in got.values()}) > 20


def test_no_documents_have_no_passages(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_passages(none, Workspace(spark, "test")).count() == 0
