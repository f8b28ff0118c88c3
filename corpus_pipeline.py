"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents its predecessor
kept and the folder of tables, and returns documents with the same columns; the last returns
packed pieces. ``run`` applies them all, writing each step's result as Parquet and reading it
again, so that a lost executor never costs more than one step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm import exact_copies, mixing, near_copies, packing, quality, queries
from feedrank.session import checkpoint_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learnt from all labels, rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality.fit(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return quality.with_scores(docs, model).filter("score >= 0.5").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin out documents until the sources have their target weights."""
    size = queries.word_count()
    sources = queries.alternating_weights(mixing.source_sizes(docs, size))
    copies = mixing.with_copies(docs, mixing.with_targets(sources, share=1.5, most=2.0))
    return mixing.repeated(copies).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place their pieces in sequences of 2,048 tokens."""
    return packing.pack(packing.cut_pieces(docs, capacity=2048), capacity=2048)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near-copy dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
