"""From raw documents to token ids for training, in five stages.

Each stage takes the session, the documents that the stage before it kept and the folder of
the corpus tables. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe, exact_dedup, jaccard_join, mixing, quality
from marquee.llm.queries import MIX_WEIGHTS, VOCABULARY
from marquee.scratch import Scratch

#: Characters that a task encodes at once; it also holds the texts that the ids decode to.
ENCODED_TOGETHER = 2_000_000


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.score(model, F.col("text")) >= quality.GOOD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of texts that share four fifths of their runs of five words."""
    return jaccard_join.drop_similar(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source as much text as its weight asks for, repeating or leaving out documents."""
    mixed = mixing.mixed_texts(docs, MIX_WEIGHTS)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else mixed


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text that they decode to: ``doc_id, n_tokens, ids, text``."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    found = bpe.decode(bpe.encode(docs, ranks, chunk_chars=ENCODED_TOGETHER), ranks)
    return found.select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("byte-level BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is stored before the next stage reads it."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = scratch.write(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
