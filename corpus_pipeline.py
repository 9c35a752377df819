"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, source_dir) and returns what it keeps. ``run`` writes every
stage's result as Parquet to the shared folder and reads it again for the next one, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm import language, near_text, packing, pii, quality
from statline.llm.queries import default_vocabulary
from statline.session import new_run_folder, table_path


def _set_aside(docs: DataFrame) -> DataFrame:
    """The text, and all other columns in one struct, out of the way of the operators' columns."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_row"), "text")


def _restore(df: DataFrame, columns: list[str], **changed) -> DataFrame:
    """The original columns in order, some of them changed."""
    return df.select(
        *[changed.get(c, F.col("text") if c == "text" else F.col(f"_row.`{c}`")).alias(c) for c in columns]
    )


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Set each document's language; documents without a letter or a likely language go."""
    model = language.learn(docs, default_vocabulary())
    known = language.predict(_set_aside(docs), model).where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.5))
    return _restore(known, docs.columns, lang=F.col("lang_pred"))


def keep_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that fail the quality rules go."""
    return _restore(quality.judge(_set_aside(docs), quality.learn_references(docs)).where("kept"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id stays."""
    groups = near_text.link_similar(docs.select("doc_id", "text")).where("component_id <> doc_id").select("doc_id")
    return docs.join(groups.distinct(), "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Personal data in the texts is replaced by its kind; no document goes."""
    return _restore(pii.redact(_set_aside(docs)), docs.columns, n_chars=F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of all documents, placed in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs, default_vocabulary()), packing.count_pieces(docs))


STAGES = [
    ("language", identify_language),
    ("quality", keep_quality),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
