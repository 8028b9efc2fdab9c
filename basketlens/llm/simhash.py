"""Near-duplicate detection by SimHash fingerprints and a covering code.

Fingerprints of 64 bits that differ in at most ``distance`` bits are linked.
They are cut into blocks, one more than half the distance, so that two linked
fingerprints differ in at most one bit of some block.  Within a block the
anchors are the words of a covering code: a Hamming code over the first bits
and all values of the bits left over.  Every block value has one anchor within
the covering radius, its home.  A value one bit away has that anchor within
the radius plus one, so each fingerprint is sent to every anchor that near and
compared with the fingerprints at home there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.components import components
from basketlens.llm.tables import row_key, row_values, stored, whole_row
from basketlens.session import ship_package

HASH_SEED = 42
#: Anchors with more fingerprints than this are compared in several tasks.
TILE_ROWS = 50_000
#: Anchors with more fingerprints than this yield one star per component instead of all links.
DENSE_ROWS = 200


def fingerprint(text: str | None, words_per_shingle: int = 4) -> int:
    """The SimHash of a text's word shingles; 0 without words.

    A bit is 1 if it is set in over half of the shingles' XXH64 values.
    """
    words = (text or "").encode().lower().split()  # on bytes, only A-Z and ASCII white space count
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - words_per_shingle + 1)
    starts, ends = starts[:n], ends[-n:]
    votes = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 15):
        spans = zip(starts[i : i + (1 << 15)].tolist(), ends[i : i + (1 << 15)].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64).astype(">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch], words_per_shingle: int) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the text, by its fingerprint."""
    for batch in batches:
        *others, texts = batch.columns
        bits = np.array([fingerprint(text.as_py(), words_per_shingle) for text in texts], np.uint64)
        yield pa.RecordBatch.from_arrays([*others, pa.array(bits.view(np.int64))], [*batch.schema.names[:-1], "bits"])


def anchors(bits: np.ndarray, distance: int, check_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row number, anchor, whether it is the row's home) for all anchors each fingerprint is sent to."""
    blocks = max(3, distance // 2 + 1)
    code = (1 << check_bits) - 1

    def nearest(values: np.ndarray) -> np.ndarray:
        syndrome = np.zeros(len(values), np.int64)
        for i in range(code):
            syndrome ^= (values >> i & 1) * (i + 1)
        return values ^ (np.int64(1) << syndrome >> 1)  # syndrome 0: already a codeword

    for block in range(blocks):
        low, high = 64 * block // blocks, 64 * (block + 1) // blocks
        values = (bits >> np.uint64(low) & np.uint64((1 << (high - low)) - 1)).astype(np.int64)
        home = nearest(values)
        near = np.stack([home, *(nearest(values ^ (1 << i)) for i in range(high - low))], axis=1)
        near.sort(axis=1)
        fresh = np.ones(near.shape, bool)
        fresh[:, 1:] = near[:, 1:] != near[:, :-1]
        row, column = np.nonzero(fresh)
        anchor = near[row, column]
        yield row, anchor * blocks + block, anchor == home[row]


def _send(batches: Iterator[pa.RecordBatch], distance: int, check_bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = batch.column(0).to_numpy(zero_copy_only=False)
        for i in range(0, len(bits), 20_000):
            part = bits[i : i + 20_000]
            for row, anchor, home in anchors(part.view(np.uint64), distance, check_bits):
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(part[row]), pa.array(home)], ["anchor", "bits", "home"])


def _stars(bits: np.ndarray, distance: int) -> list[np.ndarray]:
    """Link every fingerprint to the first of its component, each being compared with those not reached yet."""
    links, rest = [], np.unique(bits)
    while len(rest):
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached.pop()) <= distance
            if near.any():
                found, rest = rest[near], rest[~near]
                reached.extend(found)
                links.append(np.stack([np.full(len(found), root), found]))
    return links


def _compare(key: np.ndarray, bits: np.ndarray, home: np.ndarray, distance: int) -> list[np.ndarray]:
    """Links among the fingerprints of each key; rows are sorted by key."""
    edges = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
    sizes = np.diff(edges)
    links = []
    for i in np.flatnonzero(sizes > DENSE_ROWS):
        links += _stars(bits[edges[i] : edges[i + 1]], distance)
    small = np.repeat(sizes <= DENSE_ROWS, sizes)
    key, bits, home = key[small], bits[small], home[small]
    homes, at = bits[home], key[home]
    low, high = np.searchsorted(at, key, "left"), np.searchsorted(at, key, "right")
    for i in range(0, len(key), 20_000):
        counts = (high - low)[i : i + 20_000]
        guest = np.repeat(bits[i : i + 20_000], counts)
        offset = np.arange(len(guest)) - np.repeat(np.cumsum(counts) - counts, counts)
        host = homes[np.repeat(low[i : i + 20_000], counts) + offset]
        linked = (guest < host) & (np.bitwise_count(guest ^ host) <= distance)
        links.append(np.stack([guest[linked], host[linked]]))
    return links


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Compare rows sorted by key, holding only the keys that are not complete yet."""
    held: list[tuple[np.ndarray, ...]] = []

    def compared(upto: int | None) -> Iterator[pa.RecordBatch]:
        key, bits, home = (np.concatenate(parts) for parts in zip(*held))
        end = len(key) if upto is None else int(np.searchsorted(key, key[-1], "left"))
        held[:] = [(key[end:], bits[end:], home[end:])]
        if end and (links := _compare(key[:end], bits[:end].view(np.uint64), home[:end], distance)):
            a, b = np.concatenate(links, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    waiting = 0
    for batch in batches:
        held.append(tuple(column.to_numpy(zero_copy_only=False) for column in batch.columns))
        waiting += batch.num_rows
        if waiting > 200_000:
            yield from compared(0)
            waiting = 0
    if held:
        yield from compared(None)


def fingerprint_links(fingerprints: DataFrame, distance: int = 4, check_bits: int = 4) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``distance`` bits into the same components.

    ``fingerprints`` holds distinct 64-bit values in one column.  With
    ``check_bits`` r, each block's first 2**r - 1 bits carry a Hamming code:
    a larger r sends fewer copies and makes larger groups.  4 suits up to some
    hundred million fingerprints; 3 or 0 suits more.
    """
    sent = fingerprints.mapInArrow(partial(_send, distance=distance, check_bits=check_bits), "anchor long, bits long, home boolean")
    # At most one row in TILE_ROWS comes from here; the planner broadcasts it if its files are small.
    crowded = stored(sent.groupBy("anchor").count().filter(F.col("count") > TILE_ROWS).select("anchor", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("slots")), "crowded-anchors")
    slot = F.pmod(F.xxhash64("bits"), F.col("slots")).cast("int")
    tiles = F.when(F.col("slots").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.coalesce("slots", F.lit(1)) - 1), lambda other: F.least(slot, other) * F.col("slots") + F.greatest(slot, other))
    )
    # Sorting by one hash of anchor and tile keeps each tile together.
    tiled = sent.join(crowded, "anchor", "left").withColumn("tile", F.explode(tiles)).select(F.xxhash64("anchor", "tile").alias("key"), "bits", "home")
    return tiled.repartition("key").sortWithinPartitions("key").mapInArrow(partial(_links, distance=distance), "a long, b long").distinct()


def _with_roots(first: DataFrame, distance: int, check_bits: int) -> DataFrame:
    """Add to a table of distinct fingerprints the smallest one of each one's component."""
    roots = components(fingerprint_links(first.select("bits"), distance, check_bits)).withColumnRenamed("node", "bits")
    return first.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))


def simhash_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words_per_shingle: int = 4, distance: int = 4, check_bits: int = 4) -> DataFrame:
    """Return (id, fingerprint, component_id): one row per document, grouped by linked fingerprints.

    ``component_id`` is the smallest id reachable through links of at most
    ``distance`` bits, the document itself included.  A null or empty text has
    fingerprint zero, linked like any other.  Shorter texts than a shingle
    count as one shingle.  Repeated rows stay and share their component; a
    null id stays null and never names a component unless all its ids are
    null.  Other columns are ignored; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema[id_column].dataType.simpleString()
    prints = stored(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(partial(_fingerprints, words_per_shingle=words_per_shingle), f"id {id_type}, bits long"), "fingerprints")
    first = stored(prints.groupBy("bits").agg(F.min("id").alias("first")), "distinct-fingerprints")
    grouped = _with_roots(first, distance, check_bits)
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "root").select("bits", "component_id")
    return prints.join(named, "bits").select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words_per_shingle: int = 4, distance: int = 4, check_bits: int = 4) -> DataFrame:
    """Keep one row of each group of ``simhash_groups``, all columns unchanged.

    It is the row with the smallest id; a row without an id is kept only where
    the whole group has none.  Among rows that share the id, a hash of all
    columns decides, and of fully equal rows one stays.
    """
    ship_package(docs.sparkSession)
    key = ["_key1", "_key2"]
    # As one value, the columns can't clash with the key's names.
    keyed = docs.select(whole_row(docs).alias("doc"), *row_key(*row_values(docs)))
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), *row_key(*row_values(docs)), F.col(text_column).alias("text"))
    prints = texts.mapInArrow(partial(_fingerprints, words_per_shingle=words_per_shingle), f"id {id_type}, _key1 long, _key2 long, bits long")
    rows = prints.groupBy("bits", "id", *key).agg(F.count("*").alias("copies"))
    first = stored(rows.groupBy("bits").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", *key, "copies")).alias("first")), "distinct-fingerprints")
    keep = stored(_with_roots(first, distance, check_bits).groupBy("root").agg(F.min("first").alias("first")).select("first.*").select(*key, "copies"), "kept-rows")
    # Stored apart, so that the planner sees how few rows have equal copies.
    repeated = stored(keep.filter("copies > 1").select(*key), "repeated-rows")
    single = keyed.join(keep.filter("copies = 1").select(*key), key, "left_semi")
    return single.union(keyed.join(repeated, key, "left_semi").dropDuplicates(key)).select("doc.*")
