"""Sharding, embeddings, URLs and secrets, compared with brute force or fixed answers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolith.llm.linking import connected_components
from aerolith.llm.secret_scan import find_candidates, keep_secrets, train_forest
from aerolith.llm.sharding import assign_shards, text_bytes, write_shards
from aerolith.llm.storage import Workspace
from aerolith.llm.url_filter import apply_rules, judge_urls, url_host, url_path
from aerolith.llm.vector_dedup import link_vectors


def test_components_match_union_find(spark):
    rng = np.random.default_rng(2)
    edges = [(int(a), int(b)) for a, b in rng.integers(0, 300, (220, 2))] + [(400 + i, 401 + i) for i in range(40)]
    parent = {x: x for e in edges for x in e}

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    linked = {x for a, b in edges if a != b for x in (a, b)}
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), Workspace(spark, "test"))
    assert {r.id: r.component for r in found.collect()} == {x: root(x) for x in linked}


def test_shards_hold_near_equal_bytes(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    docs = docs.unionByName(docs.limit(1).withColumn("text", F.lit(None).cast("string")))
    for shards in (8, 3):
        work = Workspace(spark, "test")
        stored = write_shards(assign_shards(docs, ["lang", "source", "n_chars"], shards, work), work.path + "/shards")
        rows = stored.withColumn("size", text_bytes()).groupBy("shard").agg(
            F.sum("size").alias("size"), F.count("*").alias("n"), F.max("slot").alias("last"), F.count_distinct("slot").alias("slots")
        ).collect()
        sizes = [r["size"] for r in rows]
        assert len(rows) == shards and max(sizes) < 1.1 * min(sizes)
        assert all(r["n"] == r["slots"] == r["last"] + 1 for r in rows)
        assert sum(r["n"] for r in rows) == docs.count()


@pytest.mark.parametrize("count", [0, 1, 3, 8])
def test_few_documents_leave_shards_empty(spark, count):
    rows = [(i, "word " * i if i else None, "de", i) for i in range(count)]
    docs, work = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long"), Workspace(spark, "test")
    stored = write_shards(assign_shards(docs, ["lang", "n_chars"], 8, work), work.path + "/shards").collect()
    assert sorted(r.doc_id for r in stored) == list(range(count)) and all(0 <= r.shard < 8 for r in stored)
    places = {(r.shard, r.slot) for r in stored}
    assert len(places) == count and all(slot == 0 or (shard, slot - 1) in places for shard, slot in places)


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 24))
    vectors = [c + rng.standard_normal(24) * 0.18 for c in centres for _ in range(6)]
    rows = [(i, [float(x) for x in v.astype(np.float32)]) for i, v in enumerate(vectors)]
    rows += [(900, rows[0][1]), (901, None), (902, [0.0] * 24), (903, [float("nan")] * 24), (904, [None] * 24), (905, [1.0])]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), Workspace(spark, "test")).collect()
    plain = np.array([v for i, v in rows if i <= 900], dtype=np.float64)
    plain /= np.linalg.norm(plain, axis=1)[:, None]
    near = plain @ plain.T >= 0.95
    want = dict(zip([i for i, _ in rows if i <= 900], near.sum(axis=1) - 1))
    assert {r.vec_id: r.n_links for r in found} == want | dict.fromkeys(range(901, 906), 0)
    assert 0 < sum(want.values()) and all(r.kept == (r.vec_id == r.component_id) for r in found)
    reach = np.linalg.matrix_power(near.astype(float), 16) > 0
    ids = np.array(list(want))
    assert all(r.component_id == ids[reach[list(ids).index(r.vec_id)]].min() for r in found if r.vec_id <= 900)


def test_url_parts_and_longest_rule(spark):
    urls = ["HTTPS://WWW.Example.com/en/a?q#f", "http://x.example.com", "no scheme", None, "a://b.example.com/en/://c", "http://notexample.com/en/"]
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(url_host().alias("host"), url_path().alias("path"))
    found = [(r.host, r.path, r.rule, r.ruled) for r in apply_rules(rows, rules).collect()]
    assert found == [
        ("www.example.com", "/en/a", "www.example.com/en/", "allow"), ("x.example.com", "", None, None), ("", "", None, None),
        ("", "", None, None), ("b.example.com", "/en/://c", "example.com/en/", "block"), ("notexample.com", "/en/", "com/", "allow"),
    ]


def test_trust_and_distrust_follow_links(spark):
    link = '<a href="http://{}/x">x</a>'.format
    pages = [
        (1, "http://good.com/a", link("friend.org")), (2, "http://friend.org/a", ""), (3, "http://bad.net/a", ""),
        (4, "http://fan.org/a", link("bad.net")), (5, "http://lone.org/a", None), (6, None, None),
    ]
    rows = judge_urls(
        spark.createDataFrame(pages, "page_id long, url string, html string"),
        [("allow", "com/"), ("block", "net/")], Workspace(spark, "test"),
    ).collect()
    assert {r.page_id: r.verdict for r in rows} == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "allow", 6: "allow"}


def test_ruled_pages_decide_the_others_of_their_host(spark):
    urls = ["http://bad.net/es/1", *(f"http://bad.net/en/{i}" for i in range(3))]
    urls += ["http://mixed.net/ok/1", "http://mixed.net/ok/2", "http://mixed.net/es/1", "http://mixed.net/en/1"]
    urls += [f"http://fine{i}.net/ok/1" for i in range(9)]
    pages = spark.createDataFrame([(i, url, "") for i, url in enumerate(urls)], "page_id long, url string, html string")
    rows = judge_urls(pages, [("block", "net/es/"), ("allow", "net/ok/")], Workspace(spark, "test")).collect()
    assert {r.page_id for r in rows if r.verdict == "block"} == {0, 1, 2, 3, 6}


def test_forest_tells_secrets_from_long_words(spark):
    """The keys are random characters made up for the test."""
    rng = np.random.default_rng(8)
    key = lambda: "".join(rng.choice(list("0123456789abcdef"), 32))
    word = lambda: "".join(rng.choice(["inter", "nation", "operation", "ability", "under"], 4))
    texts = [f'token = "{key()}" and {word()} here' for _ in range(300)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "src") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = find_candidates(docs, ["inter", "nation", "operation", "ability", "under"])
    labelled = found.withColumn("label", F.col("value").rlike(r"\d").cast("int"))
    forest = train_forest(labelled.where("doc_id < 150"), trees=10)
    kept = keep_secrets(found.where("doc_id >= 150"), forest).collect()
    assert len(kept) == 150 and all(texts[r.doc_id][r.start - 1] == '"' for r in kept)


def test_assigned_values_of_any_kind_are_candidates(spark):
    """The passwords are made up for the test."""
    texts = ['password = "p$9!xQ"', "DB_PASSWORD: h&7#kk2 next", "see https://me:s3cr!t@host.example/x", "plain words only", "api_key='a b-c?1'"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    rows = find_candidates(docs, ["plain"]).collect()
    assert {(r.doc_id, r.value) for r in rows} == {(0, "p$9!xQ"), (1, "h&7#kk2"), (2, "s3cr!t"), (4, "a b-c?1")}
    assert all(texts[r.doc_id][r.start:r.end] == r.value for r in rows)
