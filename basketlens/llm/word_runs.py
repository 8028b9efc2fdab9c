"""Periodic runs: stretches of words that repeat with a fixed period, as loops of generated text do.

In a run of period q, words q apart are equal over all but its last q words.
Periods are taken in bands of a factor of two.  The shortest run of a band
guarantees an overlap with itself, shifted by its period, of so many words,
and that is the length of the band's seeds.  A seed is at least as long as the
period, so that it comes again exactly one period later and neighbouring
occurrences are all pairs that count.  Each pair is extended along its diagonal, and a table
of how far each lag is covered keeps a run from being extended twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.words import Words, mixed, words_of
from basketlens.session import ship_package

#: A run has at least so many words, and at least so many times its period.
LEAST_WORDS, LEAST_TIMES = 6, 4
_STEP = np.uint64(0x9E3779B97F4A7C15)
_CELLS = 1 << 20


def _bands(longest: int) -> Iterator[tuple[int, int, int]]:
    """Smallest and largest period of each band that fits a text, and the band's seed length."""
    low = high = 1
    while max(LEAST_WORDS, LEAST_TIMES * low) <= longest:
        yield low, high, max(LEAST_WORDS, LEAST_TIMES * low) - low
        low, high = high + 1, 2 * high


class _Seeds:
    """Hashes of equally long word sequences, made from sequences of half the length."""

    def __init__(self, words: Words) -> None:
        # With the text's number inside, no sequence equals one of another text.
        self.size, self.hash = 1, mixed(words.hash + words.text.astype(np.uint64) * _STEP)

    def at(self, places: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the sequences that start at the given places; lengths may not fall from call to call."""
        while 2 * self.size <= length:
            self.hash = mixed(self.hash[: -self.size] * _STEP + self.hash[self.size :])
            self.size *= 2
        return mixed(self.hash[places] * _STEP + self.hash[places + length - self.size])


def _recurring(seeds: _Seeds, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose sequence occurs again later, by rising place, and how far away its next occurrence is."""
    keys = seeds.at(places, length)
    cell = (keys % np.uint64(_CELLS)).astype(np.int64)
    likely = np.bincount(cell, minlength=_CELLS)[cell] > 1
    places, keys = places[likely], keys[likely]
    order = np.argsort(keys, kind="stable")
    places, keys = places[order], keys[order]
    again = np.flatnonzero(keys[1:] == keys[:-1])
    first, lag = places[again], places[again + 1] - places[again]
    order = np.argsort(first)
    return first[order], lag[order]


def _matching(hashes: np.ndarray, start: int, stop: int, lag: int) -> int:
    """How many words from ``start`` on, towards ``stop``, equal the word ``lag`` later."""
    step = 1 if stop > start else -1
    done, size = 0, 32
    while done < abs(stop - start):
        size = min(size, abs(stop - start) - done)
        low = start + done if step > 0 else start - done - size + 1
        differs = np.flatnonzero(hashes[low : low + size] != hashes[low + lag : low + lag + size])
        if len(differs):
            return done + int(differs[0] if step > 0 else size - 1 - differs[-1])
        done, size = done + size, 4 * size
    return done


def find_runs(words: Words) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, in this order; starts count from the text's first word."""
    sizes = words.per_text()
    begin = np.concatenate([[0], np.cumsum(sizes)])
    found: list[tuple[int, int, int, int]] = []
    seeds, broken = _Seeds(words), None
    for low, high, length in _bands(int(sizes.max(initial=0))):
        places = np.arange(max(0, len(words.hash) - length + 1))
        places = places[words.text[places] == words.text[places + length - 1]]
        if broken is not None:  # every shortest seed inside a longer one has to occur twice as well
            places = places[broken[places + length - shortest + 1] == broken[places]]
        if not len(places):
            continue
        first, lag = _recurring(seeds, places, length)
        if broken is None:
            shortest, whole = length, np.ones(len(words.hash) + 1, np.int64)
            whole[first] = whole[first + lag] = 0
            broken = np.concatenate([[0], np.cumsum(whole)])
        near = (lag >= low) & (lag <= high)
        first, lag = first[near], lag[near]
        order = np.lexsort((first, lag))
        first, lag = first[order], lag[order]
        fresh = np.ones(len(first), bool)  # not the next step of the pair before
        fresh[1:] = (lag[1:] != lag[:-1]) | (first[1:] != first[:-1] + 1)
        covered: dict[int, int] = {}
        for at, period in zip(first[fresh].tolist(), lag[fresh].tolist()):
            if at < covered.get(period, 0):
                continue
            text = int(words.text[at])
            start = at - _matching(words.hash, at - 1, int(begin[text]) - 1, period)
            end = at + _matching(words.hash, at, int(begin[text + 1]) - period, period)
            covered[period] = end
            if end + period - start >= max(LEAST_WORDS, LEAST_TIMES * period):
                found.append((text, start - int(begin[text]), end + period - start, period))
    runs = np.array(found, np.int64).reshape(-1, 4)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _joined(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words joined by one space."""
    start, end, text = words.start[keep], words.end[keep], words.text[keep]
    last = np.ones(len(text), bool)
    last[:-1] = text[1:] != text[:-1]
    sizes = end - start + ~last  # with the byte after the word, which becomes the space
    after = np.cumsum(sizes)
    data = words.data[np.arange(after[-1] if len(after) else 0) + np.repeat(start - after + sizes, sizes)]
    data[after[~last] - 1] = 32
    offsets = np.concatenate([[0], np.cumsum(np.bincount(text, sizes, words.texts).astype(np.int64))])
    return pa.Array.from_buffers(pa.large_string(), words.texts, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column(1), lower=False):
            sizes = words.per_text()
            begin = np.concatenate([[0], np.cumsum(sizes)])
            text, start, length, period = runs = find_runs(words).T
            dropped = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(dropped, begin[text] + start + period, 1)
            np.add.at(dropped, begin[text] + start + length, -1)
            ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=words.texts))]).astype(np.int32)
            listed = pa.StructArray.from_arrays([pa.array(column) for column in runs[1:]], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(words.first, words.texts),
                    pa.array(sizes),
                    pa.ListArray.from_arrays(pa.array(ends), listed),
                    _joined(words, np.cumsum(dropped[:-1]) == 0).cast(pa.string()),
                ],
                ["id", "n_words", "runs", "collapsed"],
            )


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find all periodic runs of words and reduce each to its first period.

    Words are what lies between ASCII white space, compared exactly.  A run is
    a stretch of at least six words and four periods that neither neighbour
    continues, listed under its smallest period.  Returns (id, ``n_words``, ``runs``,
    ``collapsed``): runs are (start, length, period) by start and period,
    starts counting words from 0; ``collapsed`` is the text without any run's words
    after its first period, joined by single spaces.  A null or empty text has
    no words, no runs and an empty ``collapsed``.  Repeated rows and null ids stay; other
    columns are ignored.  Every text is worked on alone, so nothing is shuffled.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = rows.mapInArrow(_collapse, f"id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", id_column)
