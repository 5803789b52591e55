"""The text operators over a folder of corpus tables.

Each function reads ``documents``, ``labels``, ``benchmark`` or ``conversations``
of a folder whole and returns one row per document or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.llm import (contamination, conversations, language_model, merkle, personal_data, piece_codec, quality,
                         rules, segment_bpe, similar_sets, token_files, toxicity, whitening)
from revlake.llm.rows import fold
from revlake.sources.paths import fresh_dir
from revlake.sources.tables import read_table


def tokenizer_folder() -> str:
    """The folder of tokenizer files that TOKENIZER_DIR names."""
    return os.environ["TOKENIZER_DIR"]


def with_fold(scores: DataFrame, held_out: Column, least: float, *more: str) -> DataFrame:
    """Scores with whether labels of the row were held out, and the prediction at ``least``."""
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"), *more)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document and its offending sentences, learned from four fifths of the labels."""
    documents, held_out = read_table(spark, folder, "documents"), fold(F.col("doc_id"), 5) == 0
    model = toxicity.train(documents, read_table(spark, folder, "labels"), ~held_out)
    return with_fold(toxicity.score_documents(documents, model), held_out, 0.5, "sentences")


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, spans, and terms that disclose it."""
    documents = read_table(spark, folder, "documents")
    found = personal_data.sanitise(documents, personal_data.disclosing_terms(documents))
    of_kind = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
    patterns = F.filter("spans", lambda span: span["kind"] != "term")
    return found.select("doc_id", *map(of_kind, personal_data.KINDS[:4]),
                        F.sha2(written(patterns), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE of every document, and the digest of what its ids decode to."""
    return segment_bpe.encode_documents(read_table(spark, folder, "documents"), tokenizer_folder()).drop("ids")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the good labels and unlabelled text."""
    documents, held_out = read_table(spark, folder, "documents"), fold(F.col("doc_id"), 4) == 2
    model = quality.train(documents, read_table(spark, folder, "labels"), ~held_out)
    return with_fold(quality.score_documents(documents, model), held_out, quality.GOOD)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether fixed limits and learned rules keep it."""
    documents = read_table(spark, folder, "documents")
    learned = rules.train(documents, read_table(spark, folder, "labels"), F.lit(True))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rules.document_statistics(documents).select(
        "doc_id", *rules.COUNTS[:5], failed.alias("base_failed"), (~failed & rules.verdict(learned)).alias("kept"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under word counts and a log-bilinear model of four fifths of them."""
    documents, held_out = read_table(spark, folder, "documents"), fold(F.col("doc_id"), 5) == 1
    return language_model.score_documents(documents, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of what formatted conversations (conv_id, turn, role, text) hold when read back."""
    found = conversations.format_branches(conversations.as_tree(turns))
    said = F.transform(conversations.read_turns(F.col("text")), lambda turn: F.concat(turn["role"], F.lit("\n"), turn["said"], F.lit("\n")))
    learned = conversations.learned_text(F.col("text"), F.col("learn"))
    return found.select(
        F.col("tree").alias("conv_id"), F.size(said).cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_sets.near_duplicates(read_table(spark, folder, "documents"), width=3, threshold=0.9)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten-word windows of benchmark items."""
    found = contamination.report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        "contaminated")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in binary token files, read back from them."""
    store = fresh_dir(spark, "token-files")
    files = token_files.write_token_files(read_table(spark, folder, "documents"), store, tokenizer_folder())
    files = spark.createDataFrame(files.toArrow())
    return token_files.read_token_files(spark, store, files)


def piece_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece encoding of every document, and the digest of the text its ids decode to."""
    return piece_codec.encode_documents(read_table(spark, folder, "documents"), tokenizer_folder()).drop("ids")


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a Merkle manifest, checked against a copy that lost line breaks in half of the texts."""
    documents = read_table(spark, folder, "documents")
    text, breaks = F.col("text"), F.lit("\n")
    damaged = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.contains(text, breaks)
    leaves = documents.select("doc_id", "source", merkle.document_digest(documents, text).alias("digest"),
                              F.when(damaged, merkle.document_digest(documents, F.replace(text, breaks))).alias("received"))
    beside = F.transform("path", lambda step: F.concat(step["before"], step["after"]))
    found = merkle.prove(leaves, "source", ["doc_id"]).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"),
        merkle.folded(F.coalesce("received", "digest"), F.col("path")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))
