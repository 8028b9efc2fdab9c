"""The tree of shared conversation beginnings, with sums over every subtree.

Conversations that start with the same turns share the nodes of these turns.
A walk around the tree enters and leaves every node once.  Written as a linked
list of these steps, the walk needs no recursion: the steps are numbered by
shortening the list until it is small, and a subtree is then whatever lies
between entering and leaving its top, so that its sums are differences of
running totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil, isqrt, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.tables import stored
from basketlens.llm.words import span_hashes
from basketlens.session import ship_package

#: A list of at most about so many steps is numbered at once.
SHORT_LIST = 1 << 15
#: Children of one node are chained in so many groups, so that no node's children meet in one task.
SIBLING_GROUPS = 1024
#: Ids joined into one piece of text before it is hashed.
PIECE_IDS = 50_000
END = -1


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each beginning of each conversation, the empty one included; keys stand for the turns so far."""
    for batch in batches:
        turns = batch.column(1)
        counts = np.diff(turns.offsets.to_numpy())
        chat = np.repeat(np.arange(len(counts)), counts + 1)
        begin = np.cumsum(counts) - counts
        depth = np.arange(len(chat)) - np.repeat(np.cumsum(counts + 1) - counts - 1, counts + 1)
        flat = turns.flatten()
        columns = {"chat": batch.column(0).take(pa.array(chat)), "depth": depth, "last": depth == counts[chat]}
        for i, name in enumerate(("h1", "h2")):
            hashes = span_hashes(flat.field(name).to_numpy(zero_copy_only=False).view(np.uint64))
            for key, back in ((f"key{i + 1}", 0), (f"above{i + 1}", 1)):
                columns[key] = np.where(depth > back, hashes(begin[chat], begin[chat] + np.maximum(depth - back, 0)), 0).astype(np.uint64).view(np.int64)
        size = np.zeros(len(chat), np.int64)
        size[depth > 0] = flat.field("size").to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_pydict({name: values if isinstance(values, pa.Array) else pa.array(values) for name, values in (columns | {"size": size}).items()})


def _walk(nodes: DataFrame) -> DataFrame:
    """The walk around a tree of (node, parent) as a list (step, next): 2 * node enters, 2 * node + 1 leaves."""
    group = F.pmod(F.xxhash64("node"), F.lit(SIBLING_GROUPS)).alias("group")
    children = nodes.filter("parent is not null").select("node", "parent", group)
    groups = stored(children.groupBy("parent", "group").agg(F.min("node").alias("first")), "sibling-groups")
    chained = groups.withColumn("then", F.lead("first").over(Window.partitionBy("parent").orderBy("group")))
    within = children.withColumn("sibling", F.lead("node").over(Window.partitionBy("parent", "group").orderBy("node")))
    sibling = F.coalesce("sibling", "then")
    leave = within.join(chained, ["parent", "group"]).select((2 * F.col("node") + 1).alias("step"), F.coalesce(2 * sibling, 2 * F.col("parent") + 1).alias("next"))
    top = nodes.filter("parent is null").select((2 * F.col("node") + 1).alias("step"), F.lit(END).cast("long").alias("next"))
    eldest = groups.groupBy(F.col("parent").alias("node")).agg(F.min_by("first", "group").alias("child"))
    enter = nodes.select("node").join(eldest, "node", "left").select((2 * F.col("node")).alias("step"), F.coalesce(2 * F.col("child"), 2 * F.col("node") + 1).alias("next"))
    return leave.union(top).union(enter)


def _number_short(steps: pa.Table) -> pa.Table:
    """Number a short list by following it from its start."""
    step, after, width = (steps[name].to_pylist() for name in ("step", "next", "width"))
    following = dict(zip(step, zip(after, width)))
    at, place, places = next(iter(set(step) - set(after)), END), 0, []
    while at != END:
        places.append((at, place))
        at, more = following[at]
        place += more
    return pa.table({"step": pa.array([p[0] for p in places], pa.int64()), "place": pa.array([p[1] for p in places], pa.int64())})


def numbered(steps: DataFrame, count: int, short: int = SHORT_LIST) -> DataFrame:
    """Number the ``count`` steps of a linked list (step, next) from 0: (step, place).

    In each round every step has a random side, and a step takes over the next
    one where it stands on one side and the next on the other.  That shortens the
    list by a quarter.  When about ``short`` steps are left, they are numbered at
    once; then each round's steps get their number from the one that took them.
    """
    spark = steps.sparkSession
    steps = steps.withColumn("width", F.lit(1).cast("long"))
    taken = []
    for i in range(ceil(log(max(1.0, count / short)) / log(4 / 3))):
        takes = (F.col("next") != END) & (F.xxhash64("step", F.lit(i)) < 0) & (F.xxhash64("next", F.lit(i)) >= 0)
        takers = steps.filter(takes).select(F.col("next").alias("step"), F.col("step").alias("taker"), F.col("width").alias("before"))
        joined = stored(steps.withColumn("takes", takes).join(takers, "step", "left"), "shortened-list")
        gone = joined.filter("taker is not null")
        taken.append(gone.select("step", "taker", "before"))
        steps = gone.select(F.col("taker").alias("step"), "next", (F.col("before") + F.col("width")).alias("width")).union(joined.filter("taker is null and not takes").select("step", "next", "width"))
    places = spark.createDataFrame(_number_short(steps.toArrow()))  # about ``short`` rows
    for gone in reversed(taken):
        known = places.select(F.col("step").alias("taker"), "place")
        places = places.union(stored(gone.join(known, "taker").select("step", (F.col("place") + F.col("before")).alias("place")), "numbered-steps"))
    return places


def _running_totals(rows: DataFrame, count: int, values: list[str]) -> DataFrame:
    """Add the sums of ``values`` up to each row by ``place``, which runs from 0 to ``count``."""
    size = max(1 << 14, isqrt(count))
    rows = rows.withColumn("block", F.floor(F.col("place") / size))
    totals = rows.groupBy("block").agg(*[F.sum(v).alias(v) for v in values])
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    offsets = totals.select("block", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"{v}_before") for v in values])
    inside = Window.partitionBy("block").orderBy("place")
    summed = rows.select("*", *[F.sum(v).over(inside).alias(f"{v}_sum") for v in values]).join(offsets, "block")
    return summed.withColumns({f"{v}_sum": F.col(f"{v}_sum") + F.col(f"{v}_before") for v in values})


def prefix_tree(turns: DataFrame, chats: DataFrame | None = None, chat_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Return the nodes of all shared beginnings, and the conversations that end at each.

    Nodes: ``node`` (a number), ``depth`` (turns so far, 0 for the root), ``first_chat``
    (smallest conversation), ``parent_chat`` (that of the parent), ``n_chats``,
    ``n_children``, and of the subtree ``n_leaves`` and ``saved_bytes``: the text that need not be
    kept or computed again, each node's last text once for every conversation beyond the first.
    Ends: (node, chat).

    Turns are taken by turn number, null first, equal ones by content; a null role or text is
    empty.  ``chats`` may list conversations without turns, which end at the root.  A
    conversation is held as the hashes of its turns, 32 bytes each.  Turns without
    a conversation are left out; other columns are ignored.  Without any conversation there are no nodes.
    """
    ship_package(turns.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_column, text_column))
    chat = F.col(chat_column).alias("chat")
    turn = F.struct(F.col(turn_column).alias("turn"), F.xxhash64(F.lit(1), role, text).alias("h1"), F.xxhash64(F.lit(2), role, text).alias("h2"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(chat, turn.alias("turn"))
    if chats is not None:
        rows = rows.union(chats.select(chat, F.lit(None).cast(rows.schema["turn"].dataType)))
    gathered = rows.filter("chat is not null").groupBy("chat").agg(F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["h1"], t["h2"], t["size"])).alias("turns"))
    chat_type = turns.schema[chat_column].dataType.simpleString()
    keys = ", ".join(f"{name}{i} long" for i in (1, 2) for name in ("key", "above"))
    members = stored(gathered.mapInArrow(_prefixes, f"chat {chat_type}, depth long, last boolean, {keys}, size long"), "chat-prefixes")
    own = [F.min(c).alias(c) for c in ("depth", "above1", "above2", "size")]
    nodes = stored(members.groupBy("key1", "key2").agg(F.min("chat").alias("first_chat"), F.count("*").alias("n_chats"), *own).withColumn("node", F.monotonically_increasing_id()), "prefix-nodes")
    above = nodes.select(F.col("key1").alias("above1"), F.col("key2").alias("above2"), F.col("node").alias("parent"), F.col("first_chat").alias("parent_chat"))
    below = nodes.filter("depth > 0").join(above, ["above1", "above2"])
    root = nodes.filter("depth = 0").withColumns({"parent": F.lit(None).cast("long"), "parent_chat": F.lit(None).cast(chat_type)})
    tree = stored(below.unionByName(root).drop("above1", "above2"), "prefix-tree")
    count = 2 * tree.count()

    children = tree.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = tree.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    value = tree.select((2 * F.col("node")).alias("step"), (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_chats") - 1) * F.col("size")).alias("saved"))
    walk = stored(_walk(tree.select("node", "parent")), "tree-walk")
    placed = numbered(walk, count).join(value, "step", "left").select("step", "place", *[F.coalesce(v, F.lit(0)).alias(v) for v in ("leaf", "saved")])
    totals = _running_totals(placed, count, ["leaf", "saved"])
    # Both sums never fall along the walk: a node's smaller one is from entering it, the larger from leaving it.
    inside = totals.groupBy(F.floor(F.col("step") / 2).alias("node")).agg(*[(F.max(f"{v}_sum") - F.min(f"{v}_sum") + F.sum(v)).alias(name) for v, name in (("leaf", "n_leaves"), ("saved", "saved_bytes"))])
    result = tree.join(inside, "node").select("node", "depth", "first_chat", "parent_chat", "n_chats", "n_children", "n_leaves", "saved_bytes")
    return result, members.filter("last").join(nodes.select("key1", "key2", "node"), ["key1", "key2"]).select("node", "chat")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join sorted ids of one node into pieces of text."""
    for batch in batches:
        node = batch.column(0).to_numpy(zero_copy_only=False)
        edges = np.unique(np.concatenate([np.flatnonzero(node[1:] != node[:-1]) + 1, np.arange(0, len(node) + PIECE_IDS, PIECE_IDS).clip(max=len(node))]))
        ids = pa.LargeListArray.from_arrays(pa.array(edges), batch.column(1).cast(pa.string()))
        yield pa.RecordBatch.from_arrays([pa.array(node[edges[:-1]]), batch.column(1).take(pa.array(edges[:-1])), pa.array([",".join(i) for i in ids.to_pylist()], pa.string())], ["node", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, read one after the other."""
    now, digest = None, None
    for batch in batches:
        done = []
        for node, piece in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if node == now:
                digest.update(b",")
            else:
                if now is not None:
                    done.append((now, digest.hexdigest()))
                now, digest = node, hashlib.sha256()
            digest.update(piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["node", "digest"])
    if now is not None:
        yield pa.RecordBatch.from_arrays([pa.array([now], pa.int64()), pa.array([digest.hexdigest()])], ["node", "digest"])


def chat_digests(ends: DataFrame) -> DataFrame:
    """Return (node, digest): the SHA-256 of each node's conversation ids, ascending and joined by commas.

    Ids are joined into pieces on all tasks first, so that a node at which very many
    conversations end costs one task the hashing of its text only.
    """
    chat_type = ends.schema["chat"].dataType.simpleString()
    pieces = ends.repartitionByRange("node", "chat").sortWithinPartitions("node", "chat").mapInArrow(_pieces, f"node long, first {chat_type}, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digests, "node long, digest string")
