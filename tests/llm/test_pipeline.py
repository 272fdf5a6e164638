"""All stages of the corpus pipeline on a few made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghiklmnoprstuw") for _ in range(rng.randint(2, 8))) for _ in range(count))


def test_only_clean_and_new_documents_are_encoded(spark, tmp_path):
    item = prose(50, 25)
    near = prose(1, 200).split()
    near[60] = near[130] = "changed"
    texts = {
        0: prose(1, 200), 1: prose(1, 200), 2: " ".join(near), 3: f"{prose(2, 40)} {item} {prose(3, 40)}", 4: prose(4, 80),
        5: None, 6: "", 7: "12 34 56", 8: f"{prose(5, 60)}\n{prose(1, 200)}",
    }
    rows = [(i, t, "de" if i % 2 else None, None, len(t or ""), "kept") for i, t in texts.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long, extra string"
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in tokens.collect()) == [0, 4, 8]
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "repeated lines", "near duplicates", "benchmark leaks", "tokens"]
