"""Removal of repeated strings against looking up every string of every text."""

from __future__ import annotations

import time
from collections import Counter

import numpy as np
import pytest
from corpus_rows import no_rows, odd_rows, random_texts
from pyspark.sql import functions as F

from basketlens.llm.repeated_text import COVER, COVER_STEP, PLACES, remove_repeats, repeated_places
from basketlens.llm.tables import stored


def plain_removal(texts, length):
    """(bytes, removed, stretches, bytes left) of each text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    results = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        results.append((len(d), len(d) - len(kept), int((gone[1:] < gone[:-1]).sum()), kept))
    return results


def test_any_two_places_reach_the_cover_together():
    assert {(a - b) % COVER_STEP for a in COVER for b in COVER} == set(range(COVER_STEP))


@pytest.mark.parametrize("length", [40, 100])
def test_removal_equals_looking_up_every_string(spark, length):
    random = np.random.default_rng(length)
    base = random_texts(60, seed=5, longest=120)
    texts = []
    for i in range(260):  # made-up texts spliced from others, so that passages of all lengths repeat at shifted places
        parts = []
        for _ in range(random.integers(1, 4)):
            text = base[random.integers(len(base))] if random.random() < 0.6 else random_texts(1, seed=1000 + i)[0]
            low = random.integers(0, len(text))
            parts.append(text[low : low + random.integers(1, 3 * length)])
        texts.append("".join(parts))
    texts += [None, "", "é" * 90, "xy" * 70, *[base[0]] * 3, "short", "short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r[0]: (*r[1:4], bytes(r[4])) for r in remove_repeats(docs, length=length).collect()}
    expected = plain_removal(texts, length)
    assert [found[i] for i in range(len(texts))] == expected
    assert sum(0 < e[1] < e[0] for e in expected) > 50


def test_a_place_alone_in_one_task_keeps_its_partner_of_another(spark):
    def rows(shared, single):
        return [(k, 2 * k + i, 0, 1) for k in shared for i in (0, 1)] + [(k, 2 * k, 0, 1) for k in single]

    low, high = range(50), range(50, 100)
    tasks = spark.sparkContext.parallelize(rows(low, high) + rows(high, low), 2)
    found = repeated_places(spark.createDataFrame(tasks, PLACES)).collect()
    assert {r["part"] for r in found} == set(range(200))


def shuffle_files(spark) -> set[str]:
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {name for name in blocks.split("\n") if "shuffle_" in name}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    table = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "groups")
    for _ in range(50):  # files are removed in the background
        if not (left := shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left
    assert len(table.collect()) == 7


def test_odd_rows_have_defined_results(spark):
    rows = remove_repeats(odd_rows(spark), length=10).collect()
    assert sorted((r["n_bytes"], r["n_removed"]) for r in rows) == sorted([(0, 0), (0, 0), (4, 0), *[(18, 18)] * 4, (1_000_000, 1_000_000), (2, 0)])
    assert remove_repeats(no_rows(spark)).count() == 0
