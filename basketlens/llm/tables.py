"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.session import remove_own_folder, work_dir

#: Spark's setting for removing the shuffle files of a query as soon as it has ended.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders that ``stored`` made in this process, by the table it returned.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the cluster's shared folder and read it back.

    This cuts the lineage, so that a lost executor costs one reread, and it
    gives the planner the table's true size: a join with a small stored table
    becomes a broadcast only when the files are below Spark's own limit.
    Shuffles of the write are not needed again, so their files go when it ends,
    not when the driver happens to collect its garbage.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, name)
    before = spark.conf.get(CLEAN_SHUFFLES, "false")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def drop_stored(table: DataFrame) -> None:
    """Remove the files of a table that ``stored`` returned, once nothing reads them any more."""
    remove_own_folder(table.sparkSession, _FOLDERS.pop(table))


def row_key(*columns: str | Column) -> list[Column]:
    """Two independent 64-bit hashes that stand for a row's values.

    Rows with equal values share the key, and null values are allowed, so the
    key joins results back to rows where an id may repeat or be null.
    """
    values = [F.col(quoted(c)) if isinstance(c, str) else c for c in columns]
    return [F.xxhash64(F.lit(salt), *[part for v in values for part in (v, v.isNull())]).alias(name) for salt, name in ((1, "_key1"), (2, "_key2"))]


def quoted(column: str) -> str:
    """A column name that also holds when it has a dot or a backtick in it."""
    return f"`{column.replace('`', '``')}`"


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct, so that none of their names can clash."""
    return F.struct(*[F.col(quoted(c)) for c in df.columns])


def row_values(df: DataFrame) -> list[Column]:
    """All columns in a form that can be hashed; Spark can't hash maps, so those are taken as text."""
    columns = [(F.col(quoted(field.name)), field.dataType.simpleString()) for field in df.schema]
    return [F.to_json(F.struct(column.alias("m"))) if "map<" in kind else column for column, kind in columns]


def in_remainder(id_column: str, divisor: int, remainder: int) -> Column:
    """Whether the CRC-32 of the id's text leaves the given remainder: a split that no partitioning changes."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % divisor == remainder, F.lit(False))
