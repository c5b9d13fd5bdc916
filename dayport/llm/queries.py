"""The corpus operators applied to a folder of Parquet tables.

Each function takes the session and the folder and returns its operator's
digest of every row of the table it works on.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayport.llm import (
    exact_dedup,
    fingerprints,
    jaccard,
    languages,
    manifest,
    mixing,
    pages,
    passages,
    pieces,
    secrets,
    toxicity,
    vector_codes,
)
from dayport.session import read_table


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which row of each group stays."""
    marked = exact_dedup.mark_copies(read_table(spark, tables_dir, "documents"), keep="largest")
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


#: What exact_copies returns.
EXACT_COPIES_SQL = """
WITH d AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm
    FROM documents
)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER g
           AND row_number() OVER (PARTITION BY norm ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(norm) AS text_sha256
FROM d WINDOW g AS (PARTITION BY norm)
"""


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts, and where they lie."""
    base = [rule.kind for rule in secrets.BASE_RULES]
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s.kind.isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(joined(of(*base)), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def held_out() -> Column:
    """Whether a document's label is kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, by a model that four fifths of the labels teach."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    return docs.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), toxicity.score(model, "text").alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    plan = mixing.plan_mix(read_table(spark, tables_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    cut = passages.drop_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = pages.extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def piece_model(path: str | None = None) -> bytes:
    """A SentencePiece BPE model; by default the one in the folder TOKENIZER_DIR."""
    return pieces.read_model(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def varied_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document as piece ids with merge-dropout, and whether they decode to its text."""
    model = piece_model(model_path)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = docs.withColumn("pieces", pieces.encode("text", model, key="doc_id"))
    return coded.select(
        "doc_id",
        F.size("pieces").cast("long").alias("n_pieces"),
        (pieces.decode("pieces", model) == F.coalesce("text", F.lit(""))).alias("lossless"),
        "pieces",
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are alike to 85 % or more."""
    groups = jaccard.group_similar(read_table(spark, tables_dir, "documents"), n=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")


def fingerprint_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited copy, and how alike they are."""
    return fingerprints.compare_with_edits(read_table(spark, tables_dir, "documents"))


def coded_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as four bytes, by codebooks fitted to all of them."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.fit_codebooks(vectors)
    coded = vector_codes.with_group_error(vector_codes.compress(vectors, books))
    return coded.select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        F.col("group_error").alias("label_error"),
        F.lit(vector_codes.books_sha256(books)).alias("codebooks_sha256"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    kept_back = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = languages.identify(languages.train(docs.where(~kept_back)), "text")
    return docs.select("doc_id", kept_back.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.margin"
    )


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle manifest of all documents, and whether each passes the check when some are tampered with."""
    docs = read_table(spark, tables_dir, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    n_chars = F.when(tampered, F.col("n_chars").cast("long") + 1).otherwise(F.col("n_chars"))
    found = manifest.dataset_manifest(
        docs, ["doc_id", "source", "lang", "n_chars", "text"], changes={"n_chars": n_chars}
    )
    return found.drop("copied").withColumn("verified", F.col("folded_root") == F.col("root"))
