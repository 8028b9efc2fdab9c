"""Removal of long byte strings that occur more than once in a corpus, by sorting suffixes in blocks.

A string of ``length`` bytes occurs twice where two suffixes agree in their
first ``length`` bytes, so neighbours in a sorted list of suffixes show every
repeat.  Three things keep that list small enough for a corpus:

* Every window of ``length`` bytes has a smallest hash of shorter strings.
  Only windows whose smallest string occurs elsewhere can repeat; their
  passages are cut out as excerpts, and all else is left alone.
* In the excerpts, the suffixes at the places of a difference cover are
  ranked first.  Any two places reach the cover together within ``COVER_STEP`` bytes, so
  that long common passages are recognised by equal ranks, and only the first
  of each set of equal ones goes on to the last sort.
* The remaining suffixes are dealt to blocks by the hash of their first
  ``length`` bytes, and each task sorts one block, on disk if need be.  This is
  by far the longest list, so it is made and sorted in two turns, half of the hashes in each.

Suffixes are ordered by the hashes of their first bytes.  This puts equal
strings next to each other, which is all that is asked of the order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.tables import row_key, stored
from basketlens.llm.words import mixed, sliding, span_hashes, texts_of
from basketlens.session import ship_package

#: Every number below COVER_STEP is a difference of two of these, modulo COVER_STEP.
COVER_STEP = 57
COVER = (0, 1, 3, 13, 32, 36, 43, 52)
PLACES = "key long, part long, at long, span long"
#: The last sort takes this many turns, so that the disk holds only a part of its rows at a time.
TURNS = 2
#: Span of a range that holds all starts of a text.
WHOLE = 1 << 40
#: A place, its span and its state in one number, as there are very many rows; texts are shorter than 2**31 bytes.
MET = "key long, part long, packed long"
_SPAN_BITS = 28
#: State of a place that shares its key with later places of the same task, of those later ones, and of one alone with its key.
EARLIEST, SETTLED, ALONE = range(3)

_in_cover = np.isin(np.arange(COVER_STEP), COVER)


def _frame(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array(values.view(np.int64) if values.dtype == np.uint64 else values) for name, values in columns.items()})


def _sorted_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows sorted by key and place, each place once, with whether the row before and the row after have the same key."""
    held, before = None, False
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False).astype(np.int64, copy=False) for column in batch.columns]
        if len(columns) == 3:
            columns[2:] = columns[2] >> _SPAN_BITS, columns[2] & ((1 << _SPAN_BITS) - 1)
        rows = np.stack(columns)
        rows = rows if held is None else np.concatenate([held, rows], axis=1)
        if not rows.shape[1]:
            continue
        fresh = np.ones(rows.shape[1], bool)
        fresh[1:] = (rows[:3, 1:] != rows[:3, :-1]).any(axis=0)
        rows = rows[:, fresh]
        same = rows[0, 1:] == rows[0, :-1]
        linked = np.concatenate([[before], same])
        yield rows[:, :-1], linked[:-1], same
        held, before = rows[:, -1:], bool(linked[-1])
    if held is not None:
        yield held, np.array([before]), np.array([False])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within one task's rows, settle the keys that occur twice: only the first place still has to look for others."""
    for (key, part, at, span), before, after in _sorted_rows(batches):
        state = np.where(before, SETTLED, np.where(after, EARLIEST, ALONE))
        yield _frame(key=key, part=part, packed=(at << _SPAN_BITS) + 4 * span + state)


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (_, part, at, span), before, after in _sorted_rows(batches):
        span, state = span // 4, span % 4
        kept = before | after | (state < ALONE)
        yield _frame(part=part[kept], at=at[kept], span=span[kept], first=(~before & (state != SETTLED))[kept])


def repeated_places(rows: DataFrame) -> DataFrame:
    """Of rows (key, part, at, span), return those whose key occurs at another place (part, at) as well.

    ``first`` marks the smallest place of each key.  Each task first settles
    the keys that it holds several times and sends one row for each of them, so
    that a very common key doesn't meet in one task.  A place that several tasks
    send, because its text occurs in each, counts with its lowest state: one of
    them may have settled another text's key with it.
    """
    met = rows.sortWithinPartitions("key", "part", "at").mapInArrow(_meet, MET)
    dealt = F.when(F.col("packed") % 4 == SETTLED, F.xxhash64("part", "packed")).otherwise(F.col("key"))
    return met.repartition(dealt).sortWithinPartitions("key", "part", "packed").mapInArrow(_repeated, "part long, at long, span long, first boolean")


def _candidates(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Every string that is smallest in some window of ``length`` bytes, with the range of windows that hold it."""
    gram = 3 * length // 4 or 1
    width = length - gram + 1
    for batch in batches:
        for first, offsets, data in texts_of(batch.column(1)):
            starts = np.arange(max(0, len(data) - gram + 1))
            hashes = span_hashes(data)(starts, starts + gram) | np.uint64(1)  # 0 marks windows that cross texts
            if len(hashes) < width:
                continue
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            least = sliding(hashes, width, np.minimum)
            least[text[: len(least)] != text[length - 1 : length - 1 + len(least)]] = 0
            edge = np.zeros(width - 1, np.uint64)
            at = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)
            begin, end = offsets[text[at]], offsets[text[at] + 1]
            low, high = np.maximum(at - width + 1, begin), np.minimum(at, end - length)
            part = batch.column(0).to_numpy(zero_copy_only=False)[text[at] + first]
            yield _frame(key=hashes[at], part=part, at=low - begin, span=high - low + 1)


def _ranges(column: pa.Array) -> tuple[np.ndarray, pa.StructArray]:
    """Row numbers and values of all ranges in a column of lists."""
    counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), counts), column.flatten()


def _covered(offsets: np.ndarray, column: pa.Array, extra: int = 0, later: bool = False) -> np.ndarray:
    """Which bytes of some texts lie in one of their ranges, each made longer by ``extra``; ``later`` leaves out those marked first."""
    text, ranges = _ranges(column)
    at, span = (pc.struct_field(ranges, name).to_numpy(zero_copy_only=False) for name in ("at", "span"))
    low = offsets[text] + at
    high = np.minimum(low + span, offsets[text + 1] - extra)  # as many starts as the text has
    kept = high > low
    if later:
        kept &= ~pc.struct_field(ranges, "first").to_numpy(zero_copy_only=False)
    size = int(offsets[-1]) + 1
    return np.cumsum(np.bincount(low[kept], minlength=size) - np.bincount(high[kept] + extra, minlength=size))[:-1] > 0


def _stretches(marked: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches that are marked, cut where texts meet."""
    edge = np.zeros(len(marked) + 1, bool)
    edge[offsets] = True
    inside = np.concatenate([[False], marked, [False]])
    return np.flatnonzero(inside[1:] & (~inside[:-1] | edge)), np.flatnonzero(inside[:-1] & (~inside[1:] | edge))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ranges of each row, its last column, where they touch."""
    for batch in batches:
        row, ranges = _ranges(batch.column(batch.num_columns - 1))
        at, span = (pc.struct_field(ranges, name).to_numpy(zero_copy_only=False) for name in ("at", "span"))
        low = row * (2 * WHOLE) + at  # far enough apart that rows never touch
        order = np.argsort(low)
        low, end = low[order], np.maximum.accumulate((low + span)[order])
        fresh = np.flatnonzero(np.concatenate([np.ones(min(1, len(low)), bool), low[1:] > end[:-1]]))
        start, stop = low[fresh], end[np.concatenate([fresh[1:], [len(low)]])[: len(fresh)] - 1]
        ends = np.searchsorted(start, np.arange(batch.num_rows + 1) * (2 * WHOLE)).astype(np.int32)
        merged = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(start % (2 * WHOLE)), pa.array(stop - start)], ["at", "span"]))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], merged], batch.schema.names)


def _merged(rows: DataFrame) -> DataFrame:
    return rows.mapInArrow(_merge, rows.schema)


def _excerpts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, offsets, data in texts_of(batch.column(2)):
            marked = _covered(offsets, batch.column(3).slice(first, len(offsets) - 1), length - 1)
            low, high = _stretches(marked, offsets)
            text = np.searchsorted(offsets, low, "right") - 1
            rows, ends = pa.array(text + first), np.concatenate([[0], np.cumsum(high - low)])
            cut = pa.Array.from_buffers(pa.large_binary(), len(low), [None, pa.py_buffer(ends), pa.py_buffer(data[marked])]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(low - offsets[text]), cut], ["_key1", "_key2", "low", "excerpt"])


def _starts(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all strings of ``length`` bytes that lie in one text, and these texts."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.arange(len(text))
    inside = at + length <= offsets[text + 1]
    return at[inside], text[inside]


def _cover_suffixes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Suffixes at the cover's places; equal keys share all strings of ``length`` bytes up to the next such place."""
    for batch in batches:
        for first, offsets, data in texts_of(batch.column(1)):
            at, text = _starts(offsets, length)
            sampled = _in_cover[(at - offsets[text]) % COVER_STEP]
            at, text = at[sampled], text[sampled]
            size = np.minimum(length + COVER_STEP - 1, offsets[text + 1] - at)
            part = batch.column(0).to_numpy(zero_copy_only=False)[text + first]
            yield _frame(key=mixed(span_hashes(data)(at, at + size) + size.astype(np.uint64)), part=part, at=at - offsets[text], span=size - length + 1)


def _last_suffixes(batches: Iterator[pa.RecordBatch], length: int, turn: int) -> Iterator[pa.RecordBatch]:
    """The turn's suffixes but those that equal an earlier one by rank; span 0 marks known repeats, which others may still match."""
    for batch in batches:
        for first, offsets, data in texts_of(batch.column(1)):
            ranges = batch.column(2).slice(first, len(offsets) - 1)
            known, later = _covered(offsets, ranges), _covered(offsets, ranges, later=True)
            at, text = _starts(offsets, length)
            at, text = at[~later[at]], text[~later[at]]
            key = span_hashes(data)(at, at + length)
            now = key % np.uint64(TURNS) == turn
            key, at, text = key[now], at[now], text[now]
            part = batch.column(0).to_numpy(zero_copy_only=False)[text + first]
            yield _frame(key=key, part=part, at=at - offsets[text], span=(~known[at]).astype(np.int64))


def _remove(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, offsets, data in texts_of(batch.column(1)):
            gone = _covered(offsets, batch.column(2).slice(first, len(offsets) - 1), length - 1)
            spans = np.bincount(np.searchsorted(offsets, _stretches(gone, offsets)[0], "right") - 1, minlength=len(offsets) - 1)
            after = np.concatenate([[0], np.cumsum(~gone)])[offsets]
            kept = pa.Array.from_buffers(pa.large_binary(), len(spans), [None, pa.py_buffer(after), pa.py_buffer(data[~gone])]).cast(pa.binary())
            sizes = np.diff(offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(spans)), pa.array(sizes), pa.array(sizes - np.diff(after)), pa.array(spans), kept], ["id", "n_bytes", "n_removed", "n_spans", "kept"]
            )


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """Return (_key1, _key2, ranges): per text the places, as (at, span), where a string starts that starts elsewhere too.

    ``texts`` has (_key1, _key2, text), the keys standing for the text.
    """
    ranges = F.collect_list(F.struct("at", "span")).alias("ranges")
    smallest = texts.select("_key1", "text").mapInArrow(partial(_candidates, length=length), PLACES)
    zones = stored(_merged(repeated_places(smallest).groupBy(F.col("part").alias("_key1")).agg(ranges)), "repeat-zones")
    cut = texts.join(zones, "_key1").select("_key1", "_key2", "text", "ranges").mapInArrow(partial(_excerpts, length=length), "_key1 long, _key2 long, low long, excerpt binary")
    excerpts = stored(cut.dropDuplicates(["_key1", "_key2", "low"]).withColumn("part", F.monotonically_increasing_id()), "repeat-excerpts")
    ranks = repeated_places(excerpts.select("part", "excerpt").mapInArrow(partial(_cover_suffixes, length=length), PLACES))
    ranked = stored(ranks.groupBy("part").agg(F.collect_list(F.struct("at", "span", "first")).alias("ranges")), "cover-ranks")
    known = excerpts.join(ranked, "part", "left").select("part", "excerpt", "ranges")
    turns = [known.mapInArrow(partial(_last_suffixes, length=length, turn=turn), PLACES) for turn in range(TURNS)]
    first, *others = [stored(repeated_places(last).filter("span > 0").groupBy("part").agg(ranges), "repeat-singles") for last in turns]
    single = reduce(DataFrame.union, others, first).groupBy("part").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))
    found = _merged(single).union(ranked.select("part", F.transform("ranges", lambda r: F.struct(r["at"], r["span"]))))
    placed = found.join(excerpts.select("part", "_key1", "_key2", "low"), "part").select(
        "_key1", "_key2", F.transform("ranges", lambda r: F.struct((r["at"] + F.col("low")).alias("at"), r["span"].alias("span"))).alias("ranges")
    )
    copied = texts.groupBy("_key1", "_key2").count().filter("count > 1")
    whole = copied.select("_key1", "_key2", F.array(F.struct(F.lit(0).cast("long").alias("at"), F.lit(WHOLE).alias("span"))).alias("ranges"))
    return _merged(placed.union(whole).groupBy("_key1", "_key2").agg(F.flatten(F.collect_list("ranges")).alias("ranges")))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 400) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which starts at another place too.

    The other place may be in the same text, also overlapping, or in any other
    row; repeats are judged on the input, so no copy is kept.  Texts are their UTF-8
    bytes, null being empty.  Returns (id, ``n_bytes``, ``n_removed``, ``n_spans``,
    ``kept``): ``n_spans`` counts the stretches removed and ``kept`` is
    binary, since a cut may split a character.  Rows repeated as a whole count as
    copies of each other.  Null ids stay; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(*row_key(text_column), F.col(text_column).alias("text"))
    ranges = stored(repeated_ranges(texts, length), "repeat-ranges")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *row_key(text_column))
    id_type = docs.schema[id_column].dataType.simpleString()
    judged = rows.join(ranges, ["_key1", "_key2"], "left").select("id", "text", "ranges")
    return judged.mapInArrow(partial(_remove, length=length), f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_column)
