"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.tables import stored


def _nearer(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    ``links`` run from a larger ``a`` to a smaller ``b``.  The minimum is a
    combined aggregate joined back, not a window, so that a node with very
    many neighbours is spread over tasks.
    """
    if smaller_only:
        sides = links
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        kept = sides.join(least, "a").select(F.col("b").alias("x"), F.col("least"))
        own = least.select(F.col("a").alias("x"), F.col("least"))
        moved = kept.union(own)
    else:
        sides = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = sides.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("least"))
        moved = sides.filter("b > a").join(least, "a").select(F.col("b").alias("x"), F.col("least"))
    return moved.filter("x <> least").select(F.col("x").alias("a"), F.col("least").alias("b")).distinct()


def components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Return (node, root) for every linked node other than the roots, root being the component's smallest node.

    ``links`` has two columns of one orderable type; direction, repeats,
    loops and rows with a null are ignored.  Alternates the large-star and
    small-star steps, which keep components whole and end in stars after a
    number of rounds logarithmic in the longest path.  Every round is stored,
    so no lineage grows.  Raises if ``max_rounds`` did not suffice.
    """
    a, b = (F.col(c) for c in links.columns)
    now = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    before = None
    for _ in range(max_rounds):
        # Equal count and hash sum of two successive rounds: nothing moved.
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
        now = stored(_nearer(_nearer(now, smaller_only=False), smaller_only=True), "links")
    raise RuntimeError(f"links did not settle in {max_rounds} rounds")
