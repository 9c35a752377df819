"""Lines that many documents repeat: menus, disclaimers, licence headers, boilerplate.

Each document gives the hashes of its longer lines, white space trimmed and A-Z in lower case.
Hashes are counted over distinct documents, and lines over the threshold go from every document
but one, so that no text is lost altogether. The other lines are put together again in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.llm.columns import attach, texts
from statline.session import ensure_checkpoint_dir

SPACE = " \t\n\v\f\r"
#: Lines found in more than this share of all (line, document) pairs are fewer than its inverse.
COMMON = 1000


def line_key(line: str, min_chars: int) -> bytes | None:
    """The hash that equal lines share; None for lines that are too short to count."""
    line = line.strip(SPACE)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= min_chars else None


def _keys(documents: DataFrame, min_chars: int) -> DataFrame:
    """(key, id): each document once for each different line."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                keys, rows = [], []
                for row, text in enumerate(texts(part, "text")):
                    own = {line_key(line, min_chars) for line in text.split("\n")} - {None}
                    keys += own
                    rows += [row] * len(own)
                ids = part.column("id").take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), ids], names=["key", "id"])

    return documents.mapInArrow(explode, f"key binary, id {documents.schema['id'].dataType.simpleString()}")


def drop_repeated_lines(
    df: DataFrame, min_documents: int = 5, min_chars: int = 40, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Drop lines of ``min_chars`` or more that ``min_documents`` or more documents hold.

    The document with the largest id keeps them, repeats within it included. Adds n_lines (before
    dropping) and n_dropped. A NULL or empty text is one empty line and becomes an empty text.
    Rows that repeat an id are one document: its lines count once, and stay or go in all its rows.
    Rows without an id are not counted and keep all lines. Every row and other column stays.
    """
    ensure_checkpoint_dir(df.sparkSession)
    documents = df.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    found = _keys(documents.where("id is not null"), min_chars).distinct().checkpoint(eager=True)
    repeated = (
        found.groupBy("key").agg(F.count("*").alias("documents"), F.max("id").alias("keeper")).where(F.col("documents") >= min_documents)
    )
    # The most common lines are few by arithmetic, so they reach every task and the rest is joined by key.
    is_common = F.col("documents") > found.count() / COMMON
    common = F.broadcast(repeated.where(is_common).select("key", F.col("keeper").alias("common_keeper")))
    marked = found.join(common, "key", "left")
    dropped = (
        marked.where("common_keeper is null")
        .join(repeated.where(~is_common), "key")
        .select("key", "id", "keeper")
        .unionByName(marked.where("common_keeper is not null").select("key", "id", F.col("common_keeper").alias("keeper")))
        .where("id <> keeper")
        .groupBy("id")
        .agg(F.collect_list("key").alias("keys"))
    )

    def reassemble(batch: pa.RecordBatch) -> list[pa.Array]:
        kept, counts, gone = [], [], []
        for value, keys in zip(texts(batch, "text"), batch.column("keys").to_pylist()):
            lines = value.split("\n")
            counts.append(len(lines))
            if keys:
                drop = set(keys)
                lines = [line for line in lines if line_key(line, min_chars) not in drop]
            gone.append(counts[-1] - len(lines))
            kept.append("\n".join(lines))
        return [pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(gone, pa.int64())]

    others = [c for c in df.columns if c.lower() not in (text.lower(), "n_lines", "n_dropped")]
    rows = df.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"))
    result = attach(rows.join(dropped, "id", "left"), "text string, n_lines bigint, n_dropped bigint", lambda: reassemble, rows=500)
    columns = [F.col("text").alias(c) if c.lower() == text.lower() else F.col(f"row.`{c}`") for c in df.columns if c in others or c.lower() == text.lower()]
    return result.select(*columns, "n_lines", "n_dropped")
