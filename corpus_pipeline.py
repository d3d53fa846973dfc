"""From raw documents to packed training sequences, in five filtering stages.

Each stage takes the documents that the stage before it kept, and its result is
written as Parquet before the next one reads it, so a lost executor costs no earlier
stage. It is deleted once the next stage is written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.llm.decontamination import find_items
from lakewarden.llm.exact_dedup import duplicate_groups
from lakewarden.llm.importance import resample
from lakewarden.llm.ngram_join import similar_documents
from lakewarden.llm.packing import pack_documents
from lakewarden.llm.queries import labelled_ids, rank_file
from lakewarden.sources.store import remove
from lakewarden.sources.tables import fresh_dir, load_table, materialize


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose row_id is in the column doc_id of ``dropped``.

    The ids are written first, so that Spark knows their size before it decides
    whether the texts have to be shuffled.
    """
    ids = materialize(dropped.select(F.col("doc_id").alias("_dropped")).distinct(), "dropped")
    return docs.join(ids, docs["row_id"] == ids["_dropped"], "left_anti")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that do not read like those labelled as good, and number the others.

    A doc_id may be missing, repeated or shared by different texts, so the later
    stages tell rows apart by ``row_id``. It is stored with this stage's result, as it
    depends on how rows are dealt; a column of that name is replaced.
    """
    good = labelled_ids(load_table(spark, sf_dir, "labels"), "quality", 1)
    drawn = resample(docs.select("doc_id", "text", F.struct("*").alias("row")), good)
    return drawn.select("row.*").withColumn("row_id", F.monotonically_increasing_id())


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, that with the largest doc_id, of each group of equal texts."""
    ranked = docs.select(F.struct("doc_id", "row_id").alias("rank"), "text")
    copies = duplicate_groups(ranked, "rank").where("not kept")
    return without(docs, copies.select(F.col("doc_id.row_id").alias("doc_id")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies."""
    return without(docs, similar_documents(docs, "row_id").where("doc_id != class_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return without(docs, find_items(docs, load_table(spark, sf_dir, "benchmark"), "row_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the remaining documents in sequences of at most 2048 tokens.

    Pieces belong together by ``row_id``; ``doc_id`` is the document's own id.
    """
    packed = pack_documents(docs, rank_file(), id_col="row_id").withColumnRenamed("doc_id", "row_id")
    named = docs.select("row_id", "doc_id").join(packed, "row_id")
    return named.select("doc_id", *packed.columns)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the result is the packed sequences."""
    docs, folder = load_table(spark, sf_dir, "documents"), fresh_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            remove(spark, f"{folder}/{number - 1}")
    return docs
