"""Steps on documents, compared with brute force on small invented texts."""

from __future__ import annotations

import os
import random
import tracemalloc

import pandas as pd
import pytest
from pyspark.sql import functions as F

from aerolith.llm import license_texts
from aerolith.llm.decontaminate import drop_leaks, find_leaks
from aerolith.llm.edits import distance, edits_by_words, fewest_edits, find, grams
from aerolith.llm.hashing import shingle_hashes
from aerolith.llm.language_id import identify_language, learn_languages
from aerolith.llm.license_scan import find_licenses, match_licenses
from aerolith.llm.license_texts import LICENSE_TEXTS
from aerolith.llm.line_dedup import drop_repeated_lines, fingerprints, lengths, letter_counts
from aerolith.llm.linking import BLOCK, likely_rows, linked_groups, pairs_apart
from aerolith.llm.minhash import BANDS, ROWS, _may_link, _sign, group_near_duplicates, keep_one_per_group
from aerolith.llm.pieces import PieceModel, apply_changes, decode_pieces, encode_pieces
from aerolith.llm.storage import Workspace

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghiklmnoprstuw") for _ in range(rng.randint(2, 8))) for _ in range(count)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", 0, "own") for i, t in enumerate(texts)], DOCS)


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_edit_distance_and_search_match_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randint(1, 9))) for _ in range(2))
        assert distance(a, b) == levenshtein(a, b)
        edits, start, end = find(a, b)
        best = min(levenshtein(a, b[i:j]) for i in range(len(b) + 1) for j in range(i, len(b) + 1))
        assert edits == best == levenshtein(a, b[start:end])


@pytest.fixture(scope="module")
def model():
    return PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), n_best=3)


def all_segmentations(model, word):
    if not word:
        return [(0.0, ())]
    out = []
    for end in range(1, len(word) + 1):
        if word[:end] in model.pieces:
            piece, score = model.pieces[word[:end]]
            out += [(score + s, (piece, *ids)) for s, ids in all_segmentations(model, word[end:])]
    return out


def test_n_best_matches_every_segmentation(model):
    for word in [" the", " nation", "ing", " a", " abcab", " 2024"]:
        want = sorted((s for s, _ in all_segmentations(model, word)), reverse=True)[:5]
        assert [s for s, _ in model.segment(word, 5)] == pytest.approx(want)
    text = "the nation of 2024"
    want = sorted((s for s, _ in all_segmentations(model, " " + text)), reverse=True)[:3]
    _, _, scores, others = model.encode([text])
    assert [scores[0], *(s for s, _ in others[0])] == pytest.approx(want)


def test_pieces_restore_every_text(spark, model):
    texts = [None, "", " ", "plain words", "▁ and\t tabs\n\n", "naïve 日本 \U0001f600 \x00", "x" * 3000, "same", "same"]
    rows = encode_pieces(documents(spark, texts), model)
    assert [r.restored for r in rows.sort("doc_id").collect()] == [None] + [True] * 8
    assert [r.text for r in decode_pieces(rows, model).sort("doc_id").collect()] == texts
    for row in rows.where("ids is not null").collect():
        for other in row.others:
            assert model.decode(apply_changes(row.ids, [tuple(c) for c in other.changes])) == texts[row.doc_id]
    assert encode_pieces(documents(spark, []), model).count() == 0


def test_line_dedup_keeps_one_of_each_group(spark):
    line = " ".join(words(1, 60))
    close = line.replace(line.split()[30], "zz")
    texts = [f"{line}\nown one", f"own two\n{line.upper()}!", f"own three\n{close}\n---", None, "", "own two"]
    rows = drop_repeated_lines(documents(spark, texts), Workspace(spark, "test")).sort("doc_id").collect()
    assert [r.text for r in rows][:2] == [texts[0], "own two"]
    assert rows[3].text is None and rows[4].text == "" and rows[5].text == "" and rows[5].removed == 1
    assert rows[2].text == "own three\n---" and rows[0].score == "own"
    assert drop_repeated_lines(documents(spark, []), Workspace(spark, "test")).count() == 0


def test_line_dedup_finds_edited_lines(spark):
    rng = random.Random(12)
    lines = [" ".join(words(100 + i, 4 + i % 50)) for i in range(150)]
    edited = []
    for line in lines:
        letters = list(line)
        for _ in range(rng.randint(1, max(1, len(line) // 40))):
            letters[rng.randrange(len(line))] = rng.choice("xyz")
        edited.append("".join(letters))
    alike = [i for i, (a, b) in enumerate(zip(lines, edited)) if levenshtein(a, b) <= 0.1 * max(len(a), len(b))]
    rows = drop_repeated_lines(documents(spark, lines + edited), Workspace(spark, "test")).where("removed = 1").collect()
    gone = {r.doc_id - len(lines) for r in rows}
    assert gone <= set(alike) and len(alike) > 140 and len(gone) >= 0.95 * len(alike)


def test_letter_counts_tell_unlike_lines_apart_and_no_like_ones():
    rng = random.Random(7)
    lines = [" ".join(words(300 + i, 12)) for i in range(200)]
    edited = []
    for line in lines:
        letters = list(line)
        for _ in range(len(line) // 10):
            letters[rng.randrange(len(line))] = rng.choice(["", "q", "é", "字", "ab"])
        edited.append(" ".join("".join(letters).split()))
    counted = []
    for group in (lines, edited):
        count = fingerprints(group)[3]
        assert lengths(group, count).tolist() == [len(line) for line in group]
        counted.append([[int(n) >> i & 15 for i in range(0, 64, 4)] for n in letter_counts(group, count)])
    apart = [[sum(abs(x - y) for x, y in zip(a, b)) for b in counted[1]] for a in counted[0]]
    assert all(apart[i][i] <= 2 * levenshtein(lines[i], edited[i]) for i in range(200))
    unlike = [apart[i][j] > 0.2 * max(len(lines[i]), len(edited[j])) for i in range(200) for j in range(200) if i != j]
    assert sum(unlike) > 0.9 * len(unlike)


def test_line_dedup_keeps_lines_with_other_numbers(spark):
    texts = ["2023-01-05 17.4", "1999-12-31 02.1", "2023 01 05 17,4"]
    rows = drop_repeated_lines(documents(spark, texts), Workspace(spark, "test")).sort("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], texts[1], ""]


def test_likely_rows_hold_all_keys_and_few_others(spark):
    rows = spark.range(5000).select(F.xxhash64("id").alias("key"), "id")
    keys = rows.where("id % 50 = 0").select("key")
    found = [r.id for r in likely_rows(rows, keys, "key").collect()]
    assert len(found) == len(set(found)) < 200
    assert set(range(0, 5000, 50)) <= set(found)
    assert likely_rows(rows, keys.limit(0), "key").count() == 0


def test_near_duplicates_form_groups(spark):
    base, other = words(5, 200), words(6, 200)
    changed = base[:100] + ["changed"] + base[101:]
    half = base[:100] + other[:100]
    texts = [" ".join(x) for x in (base, changed, half, other, base)] + [None, None, "", "two words"]
    docs = documents(spark, texts)
    groups = {r.doc_id: r.group_id for r in group_near_duplicates(docs, Workspace(spark, "test")).collect()}
    assert groups == {0: 0, 1: 0, 2: 2, 3: 3, 4: 0, 5: 5, 6: 5, 7: 7, 8: 8}
    kept = keep_one_per_group(docs.unionByName(docs), Workspace(spark, "test"))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 5, 7, 8] and kept.columns == docs.columns
    assert group_near_duplicates(documents(spark, []), Workspace(spark, "test")).count() == 0


def test_a_large_bucket_is_compared_by_several_tasks(spark):
    """Members of one bucket, of which every 50th is apart from the pivot's component."""
    size = 4 * BLOCK
    own = F.when(F.col("id") % 50 == 7, F.col("id")).otherwise(0)
    named = spark.range(size).select(
        F.lit(1).alias("bucket"), F.lit(size).alias("size"), F.lit(0).cast("long").alias("pivot"),
        F.lit(0).cast("long").alias("home"), "id", own.alias("component"), (F.col("id") % 3).alias("trait"),
    )
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        pairs = pairs_apart(named, lambda left, right: left == right)
        rows = pairs.select("a", "b", F.spark_partition_id().alias("task")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    apart = range(7, size, 50)
    want = {(a, b) for a in apart for b in range(1, size) if a % 3 == b % 3 and (b % 50 != 7 or a < b)}
    assert {(r.a, r.b) for r in rows} == want and len(rows) == len(want)
    assert len({r.task for r in rows}) > 1


def test_a_group_around_one_member_takes_one_comparison_each(spark):
    """Items 1 to 60 are linked to item 100 only, and all share a bucket."""
    rows = [(0, i) for i in [*range(1, 61), 100]] + [(i, j) for i in range(1, 61) for j in (i, 100)]
    members = spark.createDataFrame(rows, "bucket long, id long")
    asked = []

    def measure(pairs):
        asked.append(pairs.count())
        return pairs.withColumn("linked", F.greatest("a", "b") == 100)

    traits = members.select("id", F.lit(0).alias("trait")).distinct()
    groups = linked_groups(members, traits, measure, lambda left, right: left == right, Workspace(spark, "test"))
    assert {(r.id, r.component) for r in groups.collect()} == {(i, 1) for i in [*range(1, 61), 100]}
    assert sum(asked) == 60


def test_changed_copies_that_are_too_unlike_are_not_compared(spark):
    rng, base, texts = random.Random(12), words(31, 150), []
    for changes in [1, 2, 3, 4, 5, 6, 7, 8] * 8:
        copy = list(base)
        for _ in range(changes):
            copy[rng.randrange(150)] = "".join(rng.choices("xyz", k=9))
        texts.append(" ".join(copy))
    signed = pd.concat(_sign(iter([pd.DataFrame({"id": range(len(texts)), "text": texts})]), BANDS, ROWS))
    traits = spark.createDataFrame([(i, [int(x) for x in t]) for i, t in zip(signed["id"], signed["trait"])], "id int, t array<long>")
    near = _may_link(BANDS * ROWS, 0.8)(F.col("l.t"), F.col("r.t"))
    pairs = traits.alias("l").join(traits.alias("r"), F.col("l.id") < F.col("r.id")).select("l.id", "r.id", near).collect()
    bags = [set(shingle_hashes([text], 5)[0]) for text in texts]
    like = [(len(bags[a] & bags[b]) / len(bags[a] | bags[b]), found) for a, b, found in pairs]
    assert all(found for similarity, found in like if similarity >= 0.8)
    assert not any(found for similarity, found in like if similarity < 0.75)


def test_edit_distance_stops_only_beyond_its_limit():
    rng = random.Random(8)
    for _ in range(60):
        a = "".join(rng.choices("abcd ", k=rng.randint(60, 120)))
        b = list(a)
        for _ in range(rng.randint(0, 25)):
            at = rng.randrange(len(b))
            b[at:at + rng.randint(0, 2)] = rng.choice(["", "x", "yz"])
        b = "".join(b)
        exact, found = levenshtein(a, b), distance(a, b, 10)
        assert found == exact or found is None and exact > 10
    assert distance("ab" * 100, "cd" * 100, 20) is None


def test_short_items_must_occur_exactly_as_whole_words(spark):
    benchmark = spark.createDataFrame([(1, "Ten chars! "), (2, "Who was it?"), (3, "?!"), (4, None)], "item_id long, text string")
    docs = documents(spark, ["so: ten\tchars! Yes", "often chars!", "ten chars", "ten char!", "and who was it?", "?!", None])
    found = {(r.doc_id, r.item_id, r.edits, r.start, r.end) for r in find_leaks(docs, benchmark).collect()}
    first = docs.agg({"doc_id": "min"}).first()[0]
    assert found == {(first, 1, 0, 4, 14), (first + 4, 2, 0, 4, 15)}
    assert drop_leaks(docs, benchmark).count() == 5


def test_leaks_are_found_with_a_few_edits(spark):
    item = " ".join(words(9, 30))
    edited = item[:40] + "#" + item[42:90] + "q" + item[90:]
    texts = ["before " + item.upper() + " after", edited, " ".join(words(10, 500)), None, "", item[: len(item) // 2]]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in find_leaks(docs, benchmark).collect()}
    assert set(found) == {0, 1} and (found[0].edits, found[0].start) == (0, 7)
    assert found[1].edits == levenshtein(item, edited)
    assert find_leaks(docs, benchmark, block_chars=50).count() == 2
    assert sorted(r.doc_id for r in drop_leaks(docs, benchmark).collect()) == [2, 3, 4, 5]
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_licences_survive_rewording(spark):
    mit = LICENSE_TEXTS[0][1]
    notice = "Copyright (c) 2020 An Invented Name\n\n" + mit.upper().replace(",", " ,")
    texts = [notice, "words\nreleased under the mit licence\nmore", mit + " but not for you", None, ""]
    known = spark.createDataFrame(LICENSE_TEXTS, "license string, text string")
    found = {(r.doc_id, r.line_no, r.license) for r in find_licenses(documents(spark, texts), known).collect()}
    assert found == {(0, 0, "MIT"), (1, 2, "MIT")}
    assert [r.doc_id for r in match_licenses(documents(spark, texts), known).collect()] == [0]


def test_full_licence_files_are_known(spark):
    mit, isc = LICENSE_TEXTS[0][1], LICENSE_TEXTS[1][1]
    notice = "\n\nCopyright (c) 2020 An Invented Name\n\n"
    folder = os.path.join(os.path.dirname(license_texts.__file__), "licenses")
    names = sorted(name.removesuffix(".txt") for name in os.listdir(folder))
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0"} <= set(names)
    texts = ["MIT License" + notice + mit, "The MIT License (MIT)" + notice + mit, "ISC License" + notice + isc]
    for name in names:
        with open(os.path.join(folder, name + ".txt"), encoding="utf-8") as file:
            texts.append(file.read())
    known = spark.createDataFrame(LICENSE_TEXTS, "license string, text string")
    found = {r.doc_id: r.license for r in find_licenses(documents(spark, texts), known).where("line_no = 0").collect()}
    assert [found.get(i) for i in range(len(texts))] == ["MIT", "MIT", "ISC", *names]


def test_languages_of_held_out_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rows = identify_language(docs.where("doc_id % 3 = 1"), learn_languages(docs.where("doc_id % 3 <> 1"))).collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    odd = identify_language(documents(spark, [None, "", "123 !"]), learn_languages(docs)).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    assert identify_language(docs, learn_languages(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_edits_by_words_are_enough_and_few():
    rng = random.Random(21)
    for i in range(200):
        line = words(900 + i, rng.randint(1, 40))
        edited = list(line)
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(edited) + 1)
            edited[at:at + rng.randint(0, 1)] = rng.choice([[], ["qq"], ["x", "yz"]])
        a, b = " ".join(line), " ".join(edited)
        assert edits_by_words(a, b, 1000) >= distance(a, b)
        assert edits_by_words(a, b, 5) > 5 or distance(a, b) <= 5
    a = "one two three four five six"
    assert [edits_by_words(a, b, 9) for b in (a, "one two four five six", "one two three xx four five six", "one ten three four five six")] == [0, 6, 3, 3]


def test_fewest_edits_never_exceed_the_distance():
    rng = random.Random(12)
    for _ in range(300):
        a = "".join(rng.choice("ab ") for _ in range(rng.randint(0, 30)))
        b = a if rng.random() < 0.5 else "".join(rng.choice("ab ") for _ in range(rng.randint(0, 30)))
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, len(b))
            b = b[:at] + rng.choice(["", "a", "xy"]) + b[at + rng.randint(0, 1):]
        assert fewest_edits(grams(a), grams(b)) <= distance(a, b)
    assert fewest_edits(grams("one thing"), grams("quite another")) > 1


def test_short_texts_take_no_more_memory_than_long_ones():
    """Every text costs the same number of darts, so runs of short texts hold fewer of them."""
    texts = pd.DataFrame({"id": range(4000), "text": [f"word{i} and some others here" for i in range(4000)]})
    tracemalloc.start()
    rows = sum(part["buckets"].map(len).sum() for part in _sign(iter([texts]), 25, 5))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows > 0 and peak < 100e6
