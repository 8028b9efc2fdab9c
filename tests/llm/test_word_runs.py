"""Periodic runs against trying every period at every place."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from corpus_rows import no_rows, odd_rows

from basketlens.llm.queries import word_run_report
from basketlens.llm.word_runs import collapse_runs, find_runs
from basketlens.llm.words import words_of


def plain_runs(words):
    """All (start, length, period), by comparing every word with the one a period later."""
    runs = []
    for period in range(1, len(words)):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                stretch = words[start : i + period]
                if len(stretch) >= max(6, 4 * period) and not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                    runs.append((start, len(stretch), period))
                start = i + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping_texts(count, seed=3):
    """Made-up texts in which phrases repeat whole, in part, nested and next to each other."""
    random = np.random.default_rng(seed)
    texts = []
    for _ in range(count):
        words = []
        for _ in range(random.integers(1, 6)):
            phrase = [str(w) for w in random.choice(["a", "b", "B", "é", "dd"][: random.integers(1, 6)], random.integers(1, 14))]
            if random.random() < 0.3:
                phrase = phrase * 4 + ["x"]
            words += (phrase * 9)[: random.integers(1, 8 * len(phrase))]
        texts.append("".join(w + str(random.choice([" ", "\n", " \t"])) for w in words))
    return texts


def test_runs_equal_trying_every_period():
    texts = [*looping_texts(250), None, "", " a", "a " * 5, "a " * 6, "a b " * 4, "a b " * 3 + "a", "a a a b " * 5]
    seen = 0
    for run in words_of(pa.array(texts), lower=False):
        found = find_runs(run)
        for i in range(run.texts):
            words = re.findall(r"[^\x20\x09-\x0d]+", texts[run.first + i] or "")
            expected = plain_runs(words)
            assert [tuple(r[1:]) for r in found[found[:, 0] == i].tolist()] == expected, words
            seen += len(expected)
    assert seen > 250


def test_collapsed_texts_and_report(spark):
    texts = [*looping_texts(60, seed=4), None, "", "one two  three"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    report = {r["doc_id"]: r for r in word_run_report(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
        runs = plain_runs(words)
        assert (rows[i]["n_words"], rows[i]["collapsed"]) == (len(words), plain_collapse(words, runs))
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        assert (report[i]["n_runs"], report[i]["start"], report[i]["length"], report[i]["period"]) == (len(runs), *best)
        assert report[i]["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)


def test_odd_rows_have_defined_results(spark):
    rows = collapse_runs(odd_rows(spark)).collect()
    assert len(rows) == 9
    long = next(r for r in rows if r["n_words"] > 1000)
    assert [tuple(r) for r in long["runs"]] == [(0, 200_000, 1)] and long["collapsed"] == "word"
    assert sum(r["collapsed"] == "" for r in rows) == 3
    assert collapse_runs(no_rows(spark)).count() == 0
