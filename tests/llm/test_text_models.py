"""Classifiers by held-out accuracy, the language model and neighbours by brute force."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus_rows import no_rows, odd_rows, random_texts
from pyspark.sql import functions as F

from basketlens.llm import queries
from basketlens.llm.backoff_lm import DISCOUNT, _groups, _places, language_model_scores
from basketlens.llm.language_id import identify_languages
from basketlens.llm.quality import keep_good, quality_scores
from basketlens.llm.toxicity import toxicity_severity
from basketlens.llm.vector_tree import fit_tree, nearest_neighbours
from basketlens.session import lasting_dir


@pytest.fixture(scope="module")
def medium(data_root):
    return f"{data_root}/sf0.01"


def test_languages_of_held_out_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    held = queries.document_languages(spark, medium).filter("held_out").join(docs, "doc_id").filter(F.col("lang").isNotNull())
    right, rows = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 150 and right > 0.97


def test_quality_of_held_out_documents(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    held = queries.document_quality(spark, medium).filter("held_out").join(labels, "doc_id")
    right, rows = held.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")), F.count("*")).first()
    assert rows > 60 and right > 0.93


def test_severity_orders_texts(spark):
    # The insults and their grades are made up for this test.
    clean = random_texts(300, seed=8)
    rows = [(i, t + " vile" * (i % 4), i % 4) for i, t in enumerate(clean)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, g) for i, _, g in rows], "doc_id long, toxic int")
    found = toxicity_severity(docs, labels, learn_from=F.col("doc_id") < 200).filter("doc_id >= 200").drop("toxic").join(labels, "doc_id")
    means = [r[1] for r in found.groupBy("toxic").agg(F.avg("severity")).orderBy("toxic").collect()]
    assert means == sorted(means) and means[3] > means[1] + 1
    assert found.filter((F.col("toxic_probability") > 0.5) != (F.col("toxic") > 0)).count() == 0


def test_a_rare_kind_of_text_is_learned(spark):
    # The insult is made up for this test; one text in a hundred holds it.
    docs = spark.createDataFrame([(i, t + " vile" * (i % 100 == 0)) for i, t in enumerate(random_texts(3000, seed=5))], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 100 == 0).cast("int").alias("toxic"))
    found = toxicity_severity(docs, labels, max_rows=300)
    assert found.filter("toxic != (doc_id % 100 = 0)").count() == 0


def test_fits_do_not_depend_on_the_layout(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{name}.parquet") for name in ("documents", "labels"))
    for scores in (quality_scores, toxicity_severity):
        first, second = ({r[0]: r[1] for r in scores(d, s).collect()} for d, s in ((docs, labels), (docs.repartition(7), labels.repartition(3))))
        assert first == second


def test_a_language_of_many_copies_is_learned(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text", "lang")
    # Made up for the test: one text, very often, in a language of its own.
    copies = spark.range(4000).select((F.col("id") + 10**6).alias("doc_id"), F.lit("зима была долгой и очень холодной " * 8).alias("text"), F.lit("ru").alias("lang"))
    found = identify_languages(docs.union(copies)).filter(F.col("doc_id") >= 10**6)
    assert found.filter("lang_pred = 'ru'").count() == 4000


def plain_scores(training, texts, order):
    """Interpolated probabilities by direct recursion over n-gram counts."""

    def tokens(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(tuple(t[i : i + n]) for t in map(tokens, training) for n in range(1, order + 1) for i in range(len(t) - n + 1))
    total, distinct = sum(c for g, c in counts.items() if len(g) == 1), sum(len(g) == 1 for g in counts)
    kept = defaultdict(dict)
    for gram in counts:
        if len(gram) > 1 and counts[gram] >= 2:
            kept[gram[:-1]][gram[-1]] = counts[gram]

    def chance(context, word):
        if not context:
            return (counts[(word,)] + 1) / (total + distinct + 1)
        after = kept.get(context, {})
        spare = 1 - sum(c - DISCOUNT for c in after.values()) / counts[context] if after else 1
        return (max(after.get(word, 0) - DISCOUNT, 0) / counts[context] if after else 0) + spare * chance(context[1:], word)

    for text in texts:
        words = tokens(text)
        base = sum(math.log10(chance((), w)) for w in words)
        score = sum(math.log10(chance(tuple(words[max(0, i - order + 1) : i]), w)) for i, w in enumerate(words))
        yield len(words), sum(counts[(w,)] > 0 for w in words), total, base, score


@pytest.mark.parametrize("order,words,sequences", [(1, 0.01, 0.001), (2, 0.01, 0.001), (3, 0.0, 0.0), (3, 1.0, 1.0), (4, 0.02, 0.001)])
def test_every_repeated_sequence_counts(spark, order, words, sequences):
    texts = [*random_texts(60, seed=9, vocabulary=25), None, "", "unheard words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = language_model_scores(docs, learn_from=F.col("doc_id") % 3 > 0, order=order, word_share=words, sequence_share=sequences)
    rows = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    for i, expected in enumerate(plain_scores([t for j, t in enumerate(texts) if j % 3], texts, order)):
        assert rows[i] == pytest.approx(expected, rel=1e-9)


def test_sorted_look_ups_find_the_same_places():
    """Keys in any order, repeated or beyond both ends, belong where a plain binary search puts them."""
    values = np.array([3, 5, 9], np.uint64)
    wanted = np.array([9, 0, 5, 2**63, 4, 5, 3], np.uint64)
    assert _places(values, wanted).tolist() == np.searchsorted(values, wanted).tolist()
    order, starts = _groups(wanted)
    assert wanted[order[starts]].tolist() == [0, 3, 4, 5, 9, 2**63] and np.diff(starts, append=len(wanted)).tolist() == [1, 1, 1, 2, 1, 1]
    assert [len(part) for part in _groups(wanted[:0])] == [0, 0]


def test_scores_leave_only_small_tables(spark):
    texts = [*random_texts(40, seed=4, vocabulary=25), "unheard words"] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    folder = lasting_dir(spark, "")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    found = language_model_scores(docs, learn_from=F.col("doc_id") < 40, word_share=1.0, sequence_share=1.0)
    rows = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    for i, expected in enumerate(plain_scores(texts[:40], texts, 3)):
        assert rows[i] == pytest.approx(expected, rel=1e-9)
    # Neither the counts nor a list of the sequences in each text may stay.
    assert {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before} <= {"code", "sequence-weights", "rare-sums"}


def test_neighbours_reach_nine_tenths_of_brute_force(spark, medium):
    table = spark.read.parquet(f"{medium}/embeddings.parquet").toPandas()
    vectors = np.stack(table["embedding"]).astype(float)
    found = queries.similar_vectors(spark, medium).toPandas()
    hits = total = 0
    for query in table.index[table["vec_id"] % 20 == 0]:
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = set(table["vec_id"].to_numpy()[np.argsort(-scores)[:20]])
        own = found[found["query_id"] == table["vec_id"][query]].sort_values("rank")
        assert list(own["rank"]) == list(range(1, 21)) and (own["score"].diff().dropna() <= 0).all()
        hits, total = hits + len(best & set(own["vec_id"])), total + 20
    assert hits / total >= 0.9


def test_neighbours_with_ties_and_unusable_vectors(spark):
    bad = [None, [], [0.0, 0.0], [float("nan"), 1.0], [None, 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0]]
    rows = [(i, [1.0, 0.5]) for i in range(6)] + [(10, [2.0, 0.0]), (10, [2.0, 0.0]), (None, [1.0, 1.0])] + [(20 + i, v) for i, v in enumerate(bad)]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = nearest_neighbours(table, "id", "vector", F.col("id").isin(0, 22), count=4).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 10, 2.0), (0, 2, 1, 1.25), (0, 3, 2, 1.25), (0, 4, 3, 1.25)]
    assert nearest_neighbours(table.limit(0), "id", "vector", F.lit(True)).count() == 0


def clustered_vectors(count, size=25, seed=4):
    """Vectors of length one in tight groups, whose number grows with the table."""
    random = np.random.default_rng(seed)
    vectors = np.repeat(random.normal(size=(count // size, 16)), size, axis=0) + random.normal(scale=0.05, size=(count // size * size, 16))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_clustered_vectors_meet_a_shrinking_share_of_the_table():
    def compared(count):
        vectors = clustered_vectors(count)
        tree = fit_tree(vectors, leaf_share=100 / count)
        leaf = tree.leaves(vectors)
        rows = np.bincount(leaf, minlength=len(tree.children))
        needed = []
        for query in range(0, count, count // 40):
            order = tree.visits(vectors[query], len(tree.children))
            near = np.argsort(-(vectors @ vectors[query]))[1:21]
            needed += [order.index(at) + 1 for at in leaf[near]]
        visits = int(np.quantile(needed, 0.95))
        return np.mean([rows[tree.visits(v, visits)].sum() for v in vectors[:: count // 40]])

    assert compared(16_000) < 4 * compared(2000)


def test_a_lonely_query_opens_leaves_until_it_has_enough(spark):
    vectors = clustered_vectors(1000)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, [50.0] + [0.0] * 15)]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = nearest_neighbours(table, "id", "vector", F.col("id") % 50 == 0, count=20, leaf_rows=10)
    assert {r["count"] for r in found.groupBy("query_id").count().collect()} == {20} and found.filter("query_id = 5000").count() == 20


def test_odd_and_empty_tables(spark):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(7)] + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    docs = odd_rows(spark).withColumn("lang", F.when(F.col("doc_id") > 2, "en"))
    for table, rows in ((docs, 9), (docs.limit(0), 0), (no_rows(spark).withColumn("lang", F.lit("en")), 0)):
        languages = identify_languages(table)
        assert languages.count() == rows and languages.filter("lang_pred = 'und'").count() == min(rows, 3)
        assert quality_scores(table, labels).filter("score between 0 and 1").count() == rows
        assert keep_good(table, labels.limit(0), threshold=0.0).columns == table.columns
        assert toxicity_severity(table, labels).filter("severity is not null").count() == rows
        assert language_model_scores(table).filter("score <= 0").count() == rows
