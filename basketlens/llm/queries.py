"""Corpus jobs over the tables of one folder, one per operator.

Every job takes the session and the folder that holds ``documents``,
``labels``, ``benchmark``, ``embeddings`` and ``conversations``, and works on
the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.backoff_lm import language_model_scores
from basketlens.llm.chat import format_chats
from basketlens.llm.decontaminate import benchmark_overlap
from basketlens.llm.language_id import identify_languages
from basketlens.llm.line_dedup import drop_shared_lines
from basketlens.llm.mixing import mix_sources
from basketlens.llm.prefix_tree import chat_digests, prefix_tree
from basketlens.llm.quality import quality_scores
from basketlens.llm.repeated_text import remove_repeats
from basketlens.llm.simhash import simhash_groups
from basketlens.llm.tables import in_remainder
from basketlens.llm.toxicity import toxicity_severity
from basketlens.llm.vector_tree import nearest_neighbours
from basketlens.llm.word_runs import collapse_runs

#: Documents from this score on count as good.
GOOD_QUALITY = 0.7

#: DuckDB statement of the shared-line removal.
SHARED_LINES_SQL = r"""
with lines as (
  select doc_id, unnest(string_split(coalesce(text, ''), chr(10))) as line, generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) as place
  from documents
), keyed as (
  select *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as key
  from lines
), shared as (
  select key, min(doc_id) as keeper from keyed where length(key) >= 10 group by key having count(distinct doc_id) >= 2
), judged as (
  select k.*, s.key is not null and k.doc_id <> s.keeper as gone from keyed k left join shared s on k.key = s.key
)
select doc_id, count(*) as n_lines, count(*) filter (where gone) as n_dropped,
  sha256(coalesce(string_agg(line, chr(10) order by place) filter (where not gone), '')) as kept_sha256
from judged group by doc_id
"""


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones; ``held_out`` marks the rest."""
    docs = _table(spark, tables_dir, "documents")
    held_out = in_remainder("doc_id", 5, 0)
    return identify_languages(docs, learn_from=~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document id of its near-duplicate group."""
    return simhash_groups(_table(spark, tables_dir, "documents"), words_per_shingle=4, distance=4)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones; ``held_out`` marks the rest."""
    held_out = in_remainder("doc_id", 4, 2)
    scores = quality_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), learn_from=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def formatted_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations as canonical turns, with missing and inconsistent roles recovered."""
    return format_chats(_table(spark, tables_dir, "conversations"))


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and a digest of every document after lines that other documents hold are dropped."""
    kept = drop_shared_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"), min_chars=10, min_docs=2)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of the corpus; ``held_out`` marks the rest."""
    held_out = in_remainder("doc_id", 7, 2)
    scores = language_model_scores(_table(spark, tables_dir, "documents"), learn_from=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    return nearest_neighbours(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0, count=20)


def balanced_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with sources brought to shares in proportion to the square root of their size, shuffled."""
    return mix_sources(_table(spark, tables_dir, "documents"), power=0.5)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected toxicity grade of every document."""
    return toxicity_severity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in 13-word passages of benchmark items, and in which."""
    found = benchmark_overlap(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), span=13)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items_sha256", "contaminated")


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte counts and a digest of every document after strings of 400 bytes that occur elsewhere are removed."""
    kept = remove_repeats(_table(spark, tables_dir, "documents"), length=400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def word_run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs its words have, the one with most periods, and digests of all runs and of the collapsed text."""

    def longer(best: Column, run: Column) -> Column:
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    found = collapse_runs(docs).withColumn("best", F.aggregate("runs", F.get("runs", F.lit(0)), longer))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"].cast("string"), run["length"].cast("string"), run["period"].cast("string")))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def shared_beginnings(turns: DataFrame, chats: DataFrame | None = None) -> DataFrame:
    """All beginnings that conversations share, with what keeping each once would save, and a digest of the conversations ending there."""
    nodes, ends = prefix_tree(turns, chats)
    return nodes.join(chat_digests(ends), "node", "left").select(
        F.col("first_chat").alias("conv_id"),
        "depth",
        F.col("parent_chat").alias("parent_conv_id"),
        F.col("n_chats").alias("n_convs"),
        "n_children",
        "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
