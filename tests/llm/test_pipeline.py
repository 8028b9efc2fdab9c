"""The whole pipeline on a small corpus whose documents have awkward extra columns."""

from __future__ import annotations

import corpus_pipeline
from corpus_rows import random_texts
from pyspark.sql import functions as F

EXTRA = ["copy", "n_lines", "n_dropped", "contaminated", "meta.url", "tags", "row", "_key1"]


def test_pipeline_keeps_all_columns(spark, scratch):
    texts = random_texts(300, seed=11, vocabulary=2000, longest=200)
    texts[7] = texts[8]
    texts[9] += " ".join(f"question{i}" for i in range(400))  # made up to hold a benchmark item
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, "A text without an id that is long enough to be told from all others", "en", "s1", 67)], "doc_id long, text string, lang string, source string, n_chars long")
    for name in EXTRA:
        value = F.create_map(F.lit("id"), F.col("doc_id")) if name == "tags" else F.concat(F.lit(name), F.coalesce(F.col("doc_id").cast("string"), F.lit("none")))
        docs = docs.withColumn(name, value)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(0, 300, 2)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q", " ".join(f"question{i}" for i in range(100, 140)))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, scratch)
    assert mixed.columns == docs.columns
    found = [r.asDict() for r in mixed.collect()]
    assert len(found) > 200
    for row in found:
        key = "none" if row["doc_id"] is None else str(row["doc_id"])
        assert all(row[name] == name + key for name in EXTRA if name != "tags") and row["tags"] == {"id": row["doc_id"]}
    kept = {r["doc_id"] for r in found}
    assert 9 not in kept and 8 not in kept
