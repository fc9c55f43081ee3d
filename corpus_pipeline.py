"""From raw documents to packed training sequences.

``run`` applies the stages to the documents table.  Each stage takes all rows
the one before it kept, is written to shared storage as Parquet, and can be run
alone.  Every stage but the last returns the columns of the documents table, whatever
they are called: what a stage works out stands beside the document, never among its columns.
Rows that share an id are different documents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm import language_id, secret_scan
from hourglass.llm.bin_completion import pack_sequences
from hourglass.llm.exact_dedup import exact_groups
from hourglass.llm.graph import stored
from hourglass.llm.ngram_join import Similarity, ngram_components


#: Documents whose best language is less sure than this are no text in any language known.  With
#: four languages, 600 held-out texts scored 0.58 or more; random letters and Chinese 0.37 and 0.44.
#: Six other unknown languages scored 0.54 to 0.99: the score can't tell them from known ones, and they stay.
MIN_LANGUAGE_SCORE = 0.5


def _whole(docs: DataFrame) -> Column:
    """A document with all its columns as one value, so that columns beside it can have any name."""
    return F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter and those that no learned language fits.

    Without labels to learn from, all documents with a letter stay.
    """
    model = language_id.fit(docs)
    if model is None:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    found = language_id.identify(docs.select(_whole(docs), "text"), model)
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of all that hold the same text: the one with the smallest doc_id."""
    gone = exact_groups(docs).where("NOT kept").select("file", "row")
    place = docs.metadataColumn("_metadata")
    located = docs.select(_whole(docs), place["file_path"].alias("file"), place["row_index"].alias("row"))
    return located.join(gone, ["file", "row"], "left_anti").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest doc_id.

    Where ids are null or repeated, rows are told apart by their place in the table, and the first stays.
    """
    rule = Similarity(words=5, share=80)
    rows, ids = docs.agg(F.count("*"), F.countDistinct("doc_id")).first()
    if rows == ids:
        groups = ngram_components(docs, rule)
        return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    numbered = stored(docs.select(_whole(docs), "text", F.monotonically_increasing_id().alias("place")), "numbered-documents")
    groups = ngram_components(numbered, rule, id_col="place")
    return numbered.join(groups.where("place <> component_id").select("place"), "place", "left_anti").select("document.*")


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark; all documents stay, the others untouched.

    ``n_chars``, if there is such a column, is counted anew where a text changes.
    """
    cleaned = docs.select(_whole(docs), secret_scan.redacted(docs["text"], secret_scan.fit(docs)).alias("clean"))
    own = {c: F.col("document")[c] for c in docs.columns}
    if "n_chars" in own:
        counted = F.when(own["text"] != F.col("clean"), F.length("clean")).otherwise(own["n_chars"])
        own["n_chars"] = counted.cast(docs.schema["n_chars"].dataType)
    own["text"] = F.col("clean")
    return cleaned.select(*[value.alias(c) for c, value in own.items()])


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's place in training sequences of 4096 tokens."""
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("secret removal", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again as the next one's input."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
