"""Removal of lines that many documents share, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.tables import row_key, stored, whole_row

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lower(bare: Column) -> Column:
    """The text with A-Z lower-cased."""
    # lower() also changes letters beyond ASCII, so only lines without any may take that fast path.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def shared_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Find the lines to drop: (_key1, _key2, gone), positions of dropped lines per distinct document row.

    Lines are compared by two 64-bit hashes of their normalised form.  The
    count of distinct documents spreads a very common line over tasks before
    its counts meet.
    """
    lines = F.split(F.coalesce(F.col(text_column), F.lit("")), "\n", -1)
    each = docs.select(F.col(id_column).alias("id"), *row_key(id_column, text_column), F.posexplode(lines).alias("at", "line"))
    bare = each.withColumn("line", F.btrim("line", F.lit(" \t\n\x0b\f\r"))).filter(F.length("line") >= min_chars)
    keyed = bare.withColumn("line", _lower(F.col("line")))
    # Stored without the text, so that texts are split and hashed once for the count and the join.
    hashed = stored(keyed.select("id", "_key1", "_key2", "at", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")), "line-hashes")
    per_doc = hashed.filter("id is not null").select("h1", "h2", "id").distinct()
    shared = per_doc.groupBy("h1", "h2").agg(F.count("*").alias("docs"), F.min("id").alias("keeper")).filter(F.col("docs") >= min_docs).select("h1", "h2", "keeper")
    # Stored, so that the join below is apart from the count: Spark can then broadcast it or split a very common line.
    shared = stored(shared, "shared-lines")
    return hashed.join(shared, ["h1", "h2"]).filter("id <> keeper").groupBy("_key1", "_key2").agg(F.collect_set("at").alias("gone"))


def drop_shared_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 10, min_docs: int = 2, size_column: str | None = None, counts: bool = True) -> DataFrame:
    """Drop lines found in ``min_docs`` or more documents, except in the document with the smallest id.

    Lines are compared without outer ASCII white space and with A-Z
    lower-cased; those under ``min_chars`` characters always stay.  Returns the
    columns of ``docs`` with the text rebuilt from the lines left, then
    ``n_lines`` (before dropping) and ``n_dropped``, which replace columns of these names; without
    ``counts`` only the columns of ``docs``.  A null or empty text is
    one empty line, and comes back as an empty text.  ``size_column`` names a column of text
    lengths to bring up to date.  Rows that repeat an id
    count as one document; rows without an id are not counted and keep every
    line.  Only positions of dropped lines are grouped, never a shared line's
    documents.
    """
    gone = shared_lines(docs, id_column, text_column, min_chars, min_docs)
    text = F.coalesce(F.col("_row")[text_column], F.lit(""))
    # The input row travels as one struct, so that none of its names can clash.
    rows = docs.select(whole_row(docs).alias("_row"), *row_key(id_column, text_column)).join(gone, ["_key1", "_key2"], "left").withColumn("_lines", F.split(text, "\n", -1))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("gone"))
    rebuilt = F.when(F.col("gone").isNull(), text).otherwise(F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n"))
    rows = rows.withColumn("_text", rebuilt)
    changed = {text_column: F.col("_text"), size_column: F.length("_text").cast("long")}
    own = {c: changed.get(c, F.col("_row")[c]).alias(c) for c in docs.columns}
    if not counts:
        return rows.select(*own.values())
    return rows.select(
        *[value for c, value in own.items() if c.lower() not in ("n_lines", "n_dropped")],
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )
