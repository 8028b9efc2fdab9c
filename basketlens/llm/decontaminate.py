"""Detection of benchmark passages in training documents by winnowing.

Of the hashes of ``GRAM`` consecutive words, only the smallest of every
sliding window is kept as a fingerprint.  Any shared run of ``span`` words
then shares a fingerprint, so joining the fingerprints finds every pair of
texts that may share one.  Each pair's hits are extended to the runs of ``span`` words that
both texts have, which decides it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.llm.tables import row_key, stored, whole_row
from basketlens.llm.words import NOT_ALPHANUMERIC, Words, sliding, words_of
from basketlens.session import ship_package

GRAM = 5
#: Cells of the filter that drops fingerprints no benchmark item has before they are joined.
FILTER_CELLS = 1 << 22


def winnowed(words: Words, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the fingerprints: every gram that is smallest in some window of ``span`` words of one text."""
    grams, _ = words.grams(GRAM)
    width = span - GRAM + 1
    if len(grams) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams |= np.uint64(1)  # 0 marks windows that cross texts
    least = sliding(grams, width, np.minimum)
    least[words.text[: len(least)] != words.text[span - 1 : span - 1 + len(least)]] = 0
    edge = np.zeros(width - 1, np.uint64)
    kept = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), width, np.maximum) == grams)
    return kept, grams[kept]


def _fingerprints(batches: Iterator[pa.RecordBatch], span: int, lengths: list[int], wanted: Broadcast) -> Iterator[pa.RecordBatch]:
    """Each text's fingerprints, and hashes of all runs as long as some benchmark item too short for them, if ``wanted`` has their cell."""
    for batch in batches:
        for words in words_of(batch.column(2), NOT_ALPHANUMERIC):
            for length in [0, *lengths]:
                if length:
                    grams, whole = words.grams(length)
                    at = np.flatnonzero(whole)
                    hashes = grams[at] + np.uint64(length)
                else:
                    at, hashes = winnowed(words, span)
                likely = wanted.value[hashes % np.uint64(FILTER_CELLS)]
                text, hashes = words.text[at[likely]], hashes[likely]
                order = np.lexsort((hashes, text))
                text, hashes = text[order], hashes[order]
                fresh = np.ones(len(text), bool)  # a repetitive text has the same fingerprint very often
                fresh[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
                rows = pa.array(text[fresh] + words.first)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(hashes[fresh].view(np.int64))], ["_key1", "_key2", "print"])


def _item_fingerprints(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    """Fingerprints of benchmark items; an item under ``span`` words has one, of all its words, and its length beside it."""
    for batch in batches:
        for words in words_of(batch.column(1), NOT_ALPHANUMERIC):
            sizes = words.per_text()
            begin = np.concatenate([[0], np.cumsum(sizes)])
            at, hashes = winnowed(words, span)
            short = np.flatnonzero((sizes > 0) & (sizes < span))
            whole = [words.grams(size)[0][begin[text]] + np.uint64(size) for text, size in zip(short, sizes[short])]
            text = np.concatenate([words.text[at], short])
            columns = [
                batch.column(0).take(pa.array(text + words.first)),
                pa.array(np.concatenate([hashes, np.array(whole, np.uint64)]).view(np.int64)),
                pa.array(np.where(sizes[text] < span, sizes[text], 0)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["number", "print", "length"])


def _extend(document: Words, item: Words, span: int, hit: np.ndarray) -> bool:
    """Mark the document's words in runs of ``span`` words, or the whole of a shorter item, that the item has as well; say if there are any."""
    need = min(span, len(item.hash))
    at = np.flatnonzero(np.isin(document.grams(need)[0], item.grams(need)[0])) if need else np.zeros(0, np.int64)
    for i in range(need if len(at) else 0):
        hit[at + i] = True
    return len(at) > 0


def _judge(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, hits = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
        found: list[list[str]] = [[] for _ in range(batch.num_rows)]
        candidates, known = batch.column(2), {}
        for words in words_of(batch.column(1), NOT_ALPHANUMERIC):
            sizes[words.first : words.first + words.texts] = words.per_text()
            begin = np.concatenate([[0], np.cumsum(words.per_text())])
            for text in range(words.texts):
                if (likely := candidates[words.first + text]).is_valid:
                    inside = slice(begin[text], begin[text + 1])
                    document = words._replace(text=words.text[inside], hash=words.hash[inside])
                    hit = np.zeros(len(document.hash), bool)
                    items = set()
                    for candidate in likely.as_py():
                        item = candidate["text"]
                        if item not in known:
                            known[item] = next(words_of(pa.array([item]), NOT_ALPHANUMERIC))
                        if _extend(document, known[item], span, hit) and candidate["item"] is not None:
                            items.add(candidate["item"])
                    hits[words.first + text], found[words.first + text] = hit.sum(), sorted(items)
        digests = [hashlib.sha256(",".join(items).encode()).hexdigest() for items in found]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(hits), pa.array(found, pa.list_(pa.string())), pa.array(digests)], ["row", "n_words", "n_hit", "items", "items_sha256"])


def _judged(docs: DataFrame, benchmark: DataFrame, row: Column, row_type: T.DataType, text_column: str, item_column: str, item_text_column: str, span: int) -> DataFrame:
    """Return (row, n_words, n_hit, items, items_sha256, contaminated) for every document."""
    ship_package(docs.sparkSession)
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text")).filter("text is not null").distinct()
    items = stored(items.withColumn("number", F.monotonically_increasing_id()), "benchmark-items")
    index = stored(items.select("number", "text").mapInArrow(partial(_item_fingerprints, span=span), "number long, print long, length long").distinct(), "benchmark-fingerprints")
    lengths = [row[0] for row in index.select("length").distinct().filter("length > 0").collect()]  # fewer than span values
    wanted = np.zeros(FILTER_CELLS, bool)
    wanted[index.select(F.pmod("print", F.lit(FILTER_CELLS)).alias("cell")).distinct().toArrow()["cell"].to_numpy()] = True
    texts = docs.select(*row_key(text_column), F.col(text_column).alias("text"))
    prints = texts.mapInArrow(partial(_fingerprints, span=span, lengths=lengths, wanted=spark.sparkContext.broadcast(wanted)), "_key1 long, _key2 long, print long")
    # Each item's text goes once to each text that may hold a passage of it.
    pairs = prints.join(index, "print").select("_key1", "_key2", "number").distinct().join(items, "number")
    candidates = stored(pairs.groupBy("_key1", "_key2").agg(F.collect_list(F.struct("item", "text")).alias("likely")), "benchmark-candidates")
    rows = docs.select(*row_key(text_column), row.alias("row"), F.col(text_column).alias("text")).join(candidates, ["_key1", "_key2"], "left")
    schema = T.StructType().add("row", row_type).add("n_words", "long").add("n_hit", "long").add("items", T.ArrayType(T.StringType())).add("items_sha256", "string")
    judged = rows.select("row", "text", "likely").mapInArrow(partial(_judge, span=span), schema)
    return judged.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", span: int = 13
) -> DataFrame:
    """Find the words of each document that lie in a passage of ``span`` words shared with a benchmark item.

    Words are runs of digits, letters a-z (A-Z lower-cased) and characters
    beyond ASCII.  An item of fewer than ``span`` words counts when all of it
    occurs.  Returns one row per document: id, ``n_words``, ``n_hit`` (words inside shared
    passages), ``items`` (sorted ids, as text, of the items found), their
    ``items_sha256`` and ``contaminated``: a twentieth or more of the words are hit.
    A null or empty text has no words and is clean; an item without words finds
    nothing, one without an id marks words but is not listed.  Repeated rows are judged alike.
    """
    judged = _judged(docs, benchmark, F.col(id_column), docs.schema[id_column].dataType, text_column, item_column, item_text_column, span)
    return judged.withColumnRenamed("row", id_column)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", span: int = 13
) -> DataFrame:
    """Keep the documents that ``benchmark_overlap`` finds clean, all columns unchanged."""
    judged = _judged(docs, benchmark, whole_row(docs), docs.schema, text_column, item_column, item_text_column, span)
    return judged.filter("not contaminated").select(*[F.col("row")[c].alias(c) for c in docs.columns])
