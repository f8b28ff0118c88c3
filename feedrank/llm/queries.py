"""The corpus operators applied, with production parameters, to whole tables.

Each function takes the session and the folder that holds the tables as Parquet and
returns the operator's result in a form that is easy to compare: counts, hashes and spans
instead of texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm import (
    chat,
    exact_copies,
    mixing,
    near_copies,
    neighbours,
    packing,
    phrases,
    quality,
    secret_scan,
    sharding,
    text_model,
    token_counts,
)
from feedrank.llm.frames import WORD
from feedrank.operators.ranking import global_rank


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def alternating_weights(sources: DataFrame) -> DataFrame:
    """Weights 5, 2, 1, repeating, over the sources in code-point order, NULL last."""
    ranked = global_rank(sources, [F.col("source").asc_nulls_last()])
    weights = F.array(F.lit(5.0), F.lit(2.0), F.lit(1.0))
    return ranked.withColumn("weight", weights[(F.col("rank") - 1) % 3]).drop("rank")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix of half as much again as the corpus takes of each document."""
    docs = documents(spark, tables).select("doc_id", "source", word_count().alias("size"))
    sources = alternating_weights(mixing.source_sizes(docs, F.col("size")))
    copies = mixing.with_copies(docs, mixing.with_targets(sources, share=1.5, most=2.0))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return copies.select("doc_id", "size", "source_size", "target", taken)


def exact_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document with the one that stays for its text."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    marked = exact_copies.mark_copies(documents(spark, tables).withColumn("text_sha256", digest))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    pieces = packing.cut_pieces(documents(spark, tables), capacity=2048)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048)


def formatted_chats(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation, as counts and hashes."""

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            # One conversation at a time, as its tokens take more room than its text.
            for formatted, *tokens in zip(*(batch.column(c) for c in ("formatted", "starts", "ends", "loss"))):
                formatted = formatted.as_py()
                said = chat.read_turns(formatted)
                learnt = "".join(chat.masked_texts(formatted, *[t.values.to_numpy() for t in tokens]))
                whole = "".join(f"{role}\n{text}\n" for role, text in said)
                hashes = [hashlib.sha256(x.encode()).hexdigest() for x in (whole, learnt)]
                rows.append((len(said), hashes[0], len(learnt), hashes[1], len(formatted)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id"), *[pa.array(c) for c in zip(*rows)]], columns
                )

    return chat.format_conversations(turns).drop("ids").mapInArrow(
        digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
        " formatted_chars long",
    )


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """The credentials in each document: counts by kind, and all spans."""
    found = secret_scan.find_secrets(documents(spark, tables))
    basic = ("assign", "access", "hex")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def joined(spans: Column) -> Column:
        as_text = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(as_text, ",")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in basic],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of every document, learnt from the labels that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = documents(spark, tables).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").filter(~held_out)
    model = quality.fit(docs, labels.select("doc_id", F.col("quality").alias("label")))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return quality.with_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of each document over five-word shingles and a similarity of 0.75."""
    return near_copies.near_copy_groups(documents(spark, tables)).select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
    )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one by inner product."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return neighbours.nearest(vectors, "vec_id % 20 = 0", k=20)


def text_log_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """How probable each text is under a model learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = documents(spark, tables).select(F.col("doc_id").alias("id"), "text", (~held_out).alias("learnt"))
    return text_model.score_texts(docs).select(
        F.col("id").alias("doc_id"),
        (F.crc32(F.col("id").cast("string")) % 7 == 2).alias("held_out"),
        F.col("tokens").alias("n_tokens"),
        F.col("known").alias("n_known"),
        F.col("learnt_tokens").alias("train_tokens"),
        F.col("base").alias("base_score"),
        "score",
    )


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """The number of tokens of each document, as a training budget counts them."""
    docs = documents(spark, tables).select("doc_id", "source", "text")
    return token_counts.with_token_counts(docs).select("doc_id", "source", "n_tokens")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of each document, of 24 near-equal ones sorted by source, language and size."""
    docs = documents(spark, tables).select(
        "doc_id",
        "source",
        "lang",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    placed = sharding.assign_shards(docs, by=["source", "lang", "size"], size="size", shards=24)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
        "lang",
    )


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 two- and three-word phrases of each language that stick together most."""
    return phrases.collocations(documents(spark, tables))
