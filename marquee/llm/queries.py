"""Jobs over a folder of corpus tables: each reads its whole table and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe, exact_dedup, jaccard_join, language_id, mixing, quality, sharding, substring_dedup, vector_search

MIX_WEIGHTS = [5, 2, 1]
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose texts are equal but for white space and name the one that stays."""
    return exact_dedup.duplicate_groups(_read(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal documents into 40 shards that can be skipped by language, source or length."""
    placed = sharding.hilbert_shards(_read(spark, folder, "documents"), ["lang", "source", "text"], 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at weights 5, 2, 1 takes of each document."""
    return mixing.mix(_read(spark, folder, "documents"), MIX_WEIGHTS)


def _fold(parts: int) -> Column:
    """Which of so many parts a document's id falls into."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model learned from four fifths of the labels."""
    docs = _read(spark, folder, "documents")
    model = quality.fit(docs.where(_fold(5) != 0), _read(spark, folder, "labels").where(_fold(5) != 0))
    return (docs.select("doc_id", (_fold(5) == 0).alias("held_out"), quality.score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= quality.GOOD).cast("int")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from profiles of three quarters of them."""
    docs = _read(spark, folder, "documents")
    prototypes = language_id.language_prototypes(docs.where(_fold(4) != 2))
    return (language_id.identify(docs, prototypes)
            .select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector, all in 64ths rounded down."""
    rows = _read(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = "not exists(x, v -> v is null or isnan(v) or abs(v) = double('Infinity'))"
    vectors = rows.where(finite).select("vec_id", F.transform("x", lambda v: F.floor(v * 64)).alias("vector"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)


def token_ids(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the decoded bytes.

    ``tokenizer_dir`` holds the vocabulary file; by default the environment's TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    ranks = bpe.read_ranks(path)
    found = bpe.decode(bpe.encode(_read(spark, folder, "documents"), ranks), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share most of their runs of four words."""
    return jaccard_join.similar_documents(_read(spark, folder, "documents"), words=4, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 13 words and more that a document with a smaller id has too."""
    found = substring_dedup.remove_repeated(_read(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
