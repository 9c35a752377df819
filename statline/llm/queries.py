"""Ready-made queries over a folder of tables: each takes (spark, source_dir).

The tokenizer vocabulary is the file byte_bpe_50k.json in the folder that the environment
variable TOKENIZER_DIR names; every executor must be able to read it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm import bpe, language, licenses, line_dedup, main_text, near_text, near_vectors, packing, pii, quality, whitening
from statline.session import table_path


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, source_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name)).select(*columns)


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of ids and text."""
    vocabulary = default_vocabulary()
    coded = bpe.decode(bpe.encode(_table(spark, source_dir, "documents", "doc_id", "text"), vocabulary), vocabulary)
    return coded.select(
        "doc_id",
        F.expr("bigint(octet_length(ids) div 4)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts, distances to the languages' references and the verdict on every document."""
    documents = _table(spark, source_dir, "documents", "doc_id", "text", "lang")
    return quality.judge(documents.select("doc_id", "text"), quality.learn_references(documents)).drop("text")


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: strict spans per kind, their digest, and all spans."""
    found = pii.find(_table(spark, source_dir, "documents", "doc_id", "text"))
    written = "transform({}, s -> concat_ws(':', s.kind, s.start, s.end))"
    return found.select(
        "doc_id",
        *[F.expr(f"bigint(size(filter(spans, s -> s.strict and s.kind = '{kind}')))").alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2(F.array_join(F.expr(written.format("filter(spans, s -> s.strict)")), ","), 256).alias("base_sha256"),
        F.array_join(F.expr(written.format("spans")), ",").alias("spans"),
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text.extract(_table(spark, source_dir, "pages", "page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to."""
    return near_text.link_similar(_table(spark, source_dir, "documents", "doc_id", "text")).drop("text")


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate vectors of each label: links, groups and which vector of a group stays."""
    return near_vectors.link_near(_table(spark, source_dir, "embeddings", "vec_id", "embedding", "label")).drop("embedding", "label")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    documents = _table(spark, source_dir, "documents", "doc_id", "text")
    pieces = packing.token_pieces(documents, default_vocabulary()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, packing.count_pieces(documents))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = _table(spark, source_dir, "documents", "doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.learn(documents.where(~held_out), default_vocabulary())
    return language.predict(documents.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences named or quoted in every document, with the best match."""
    found = licenses.scan(_table(spark, source_dir, "documents", "doc_id", "text"))
    best = F.expr("array_max(transform(matches, m -> named_struct('dice', m.dice, 'license', m.license)))")
    return found.select(
        "doc_id",
        F.size("matches").cast("bigint").alias("n_matches"),
        best["license"].alias("license"),
        best["dice"].alias("dice"),
        F.expr("array_join(transform(matches, m -> concat_ws(':', m.license, m.start, m.end)), ',')").alias("matches"),
    )


def lines_kept(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the longer lines that five or more documents repeat: counts and digest."""
    kept = line_dedup.drop_repeated_lines(_table(spark, source_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector on up to 16 whitened components, with what each explains and how exact the fit is.

    The grid is shifted so that all its numbers are positive. deviation is NULL beyond a bigint.
    """
    vectors = _table(spark, source_dir, "embeddings", "vec_id", "embedding")
    model = whitening.learn(vectors, shift=1_000_000)
    explained = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    return (
        whitening.whiten(vectors, model)
        .select("vec_id", F.expr("try_cast(deviation as bigint)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(model.count).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            explained[F.col("at")].alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )
