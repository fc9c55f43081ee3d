"""Ready-to-run text-preparation jobs over a folder of tables.

Each function takes ``(spark, tables_dir)``, reads whole tables stored there as
Parquet, applies one operator with its production parameters and returns its
full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm import secret_scan
from hourglass.llm.bin_completion import pack_sequences
from hourglass.llm.exact_dedup import exact_groups
from hourglass.llm.hard_negatives import hard_negatives
from hourglass.llm.language_id import fit, held_out, identify
from hourglass.llm.main_text import extracted
from hourglass.llm.near_vectors import vector_groups
from hourglass.llm.ngram_join import Similarity, ngram_components
from hourglass.llm.packed_ids import packed_matrix
from hourglass.llm.repeated_lines import without_repeated_lines
from hourglass.llm.sampled_pieces import sampled_segmentations
from hourglass.llm.token_alignment import alignment_summary


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def ngram_jaccard_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates: four-word shingles, similarity of 0.85 or more."""
    return ngram_components(_table(spark, tables_dir, "documents"), Similarity(words=4, share=85))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stays of all with its text."""
    return exact_groups(_table(spark, tables_dir, "documents")).drop("file", "row")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack_sequences(_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from a network trained on two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    found = identify(docs.select("doc_id", "text"), fit(docs))
    return found.select("doc_id", held_out(found["doc_id"]).alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: counts and a digest of those the rules find, and all spans."""
    docs = _table(spark, tables_dir, "documents")
    found = docs.select("doc_id", secret_scan.secret_spans(docs["text"], secret_scan.fit(docs)).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kinds: list[str]) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(kinds))

    rules = list(secret_scan.RULES)
    counts = [F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in rules]
    return found.select("doc_id", *counts, F.sha2(joined(of(rules)), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its links of cosine 0.95 or more and the group they lead to."""
    return vector_groups(_table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", extracted(pages["html"]).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def packed_id_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as rows of 2048 token ids."""
    return packed_matrix(_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def sampled_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three different segmentations of every turn of the conversations."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sampled_segmentations(_table(spark, tables_dir, "conversations"), model, ["conv_id", "turn"])


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, a seventh of all labels being shifted by one."""
    vectors = _table(spark, tables_dir, "embeddings")
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", shifted), F.col("vec_id") % 100 == 0)


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model fit each other in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment_summary(_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def lines_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that five or more share: counts, and a digest of what stays."""
    found = without_repeated_lines(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
