"""The operators of this package over whole tables, with production parameters.

Every function takes the session and the folder that holds the tables
``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.llm.credentials import BASE_KINDS, find_credentials, span_list
from lakewarden.llm.decontamination import find_items
from lakewarden.llm.exact_dedup import duplicate_groups, lower_ascii
from lakewarden.llm.importance import resample
from lakewarden.llm.language_id import predict, train
from lakewarden.llm.manifest import folded_root, leaf_hash, merkle_paths, proof_hash
from lakewarden.llm.ngram_join import similar_documents
from lakewarden.llm.packing import pack_documents
from lakewarden.llm.sharding import shard_documents
from lakewarden.llm.toxicity import learn_grammar, toxicity
from lakewarden.llm.url_rules import Rule, judge_urls
from lakewarden.llm.whitening import whiten
from lakewarden.sources.tables import load_table

#: Labelled rows that a model is fitted on, at most, per label.
LABELLED_SAMPLE = 10_000
#: Score from which a document counts as toxic.
TOXIC_FROM = 0.7
URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def labelled_ids(labels: DataFrame, label: str, value: int, most: int = LABELLED_SAMPLE) -> DataFrame:
    """At most ``most`` ids of documents labelled ``value``, the same at every run."""
    chosen = labels.where((F.col(label) == value) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, from a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def rank_file() -> str:
    """The byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold, so that they can be kept out of training;
    ``short`` marks those that may be ordinary wording."""
    return find_items(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"), short_items=True)


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn for their likeness to those labelled as good, with their weights."""
    good = labelled_ids(load_table(spark, tables_dir, "labels"), "quality", 1)
    return resample(load_table(spark, tables_dir, "documents"), good).select("doc_id", "log_weight", "sample_key")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document. A fifth of the documents is held
    out from training, so their stored languages measure the accuracy."""
    docs = load_table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    model = train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document. A third of the documents is held out from learning."""
    docs = load_table(spark, tables_dir, "documents")
    labels = load_table(spark, tables_dir, "labels").where(fold("doc_id", 3) != 1)
    sample = [labelled_ids(labels, "toxic", value).withColumn("toxic", F.lit(value)) for value in (0, 1)]
    grammar = learn_grammar(docs.select("doc_id", "text").join(F.broadcast(sample[0].unionByName(sample[1])), "doc_id"))
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), grammar).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of up to 2048 tokens: which piece of which document lies where."""
    return pack_documents(load_table(spark, tables_dir, "documents"), rank_file())


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24 shards of nearly equal bytes for all documents."""
    sharded = shard_documents(load_table(spark, tables_dir, "documents"), shards=24)
    return sharded.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(load_table(spark, tables_dir, "pages"), URL_RULES)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each group that stays."""
    return duplicate_groups(load_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word n-grams."""
    return similar_documents(load_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 strongest uncorrelated components of every embedding, each of variance 1."""
    return whiten(load_table(spark, tables_dir, "embeddings"))


def leaked_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets, with a digest of those that are plain by themselves."""
    found = find_credentials(load_table(spark, tables_dir, "documents"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    plain = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(span_list(plain), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Merkle tree of all documents, and an audit of it: every fifth document or so
    is checked against the root with its text in lower case, which must not pass."""
    docs = load_table(spark, tables_dir, "documents")
    fields = ("doc_id", "source", "lang", "n_chars")
    whole = leaf_hash(*map(F.col, fields), F.col("text"))
    altered = F.when(fold("doc_id", 5) == 0, leaf_hash(*map(F.col, fields), lower_ascii(F.col("text"))))
    found = merkle_paths(docs, "doc_id", "source", whole, {"doc_id": F.col("doc_id"), "altered": altered})
    folded = found.withColumns({"proof_sha256": proof_hash(F.col("path")), "folded_root": folded_root(F.coalesce("altered", "leaf"), F.col("path"))})
    return folded.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
