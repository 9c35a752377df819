"""Quality rules: repetition counts, and divergence from what a language's texts look like.

A document is compared with reference histograms of character classes and common words, one
pair for each language, learned from all documents. Its distance is the Jensen-Shannon distance
to the nearest reference. Short documents are too noisy for that and pass on the counts alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.llm.columns import attach, texts

SPACE = " \t\n\r\v\f"
SYMBOLS = "#*$%&|<>"
#: The most frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is that it for was on are with as be "
    "der die und den von zu das mit sich des auf für ist im dem nicht "
    "de la le et les du un une que est pour qui dans par sur au "
    "el en y los se del las con no su para es al lo como más"
).split()
WINDOW = 8


def _character_classes() -> np.ndarray:
    """A class for each byte: lower, upper, digit, space, punctuation, symbol, not ASCII."""
    classes = np.full(256, 5)
    for number, members in enumerate(
        ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", SPACE, ".,;:!?'\"()-")
    ):
        classes[list(members.encode())] = number
    classes[128:] = 6
    return classes


CLASSES = _character_classes()
CLASS_COUNT = 7
_WORD_CODE = {word.encode(): i for i, word in enumerate(dict.fromkeys(COMMON_WORDS))}
WORD_COUNT = len(_WORD_CODE) + 1  # the last bin holds all other words


@dataclass(frozen=True)
class References:
    """Histograms of the languages, one row each: shares of character classes and of words."""

    characters: np.ndarray
    words: np.ndarray


def histograms(text: str) -> np.ndarray:
    """Counts of character classes, then of common words, over the whole text."""
    data = text.encode()
    words = data.lower().split()
    codes = np.fromiter(map(_WORD_CODE.get, words, repeat(WORD_COUNT - 1)), np.int64, len(words))
    return np.r_[
        np.bincount(CLASSES[np.frombuffer(data, np.uint8)], minlength=CLASS_COUNT),
        np.bincount(codes, minlength=WORD_COUNT),
    ]


def learn_references(
    df: DataFrame, min_words: int = 60, text: str = "text", language: str = "lang", min_documents: int = 10
) -> References:
    """Average the histograms of all documents of each language that have ``min_words`` words.

    Each different text weighs the same. A language with fewer than ``min_documents`` of them gives
    no reference, so that a few odd texts with a label of their own are not their own measure. One
    row per language reaches the driver.
    """

    def start():
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            return [pa.array([histograms(t).tolist() for t in texts(batch, text)], pa.list_(pa.int64()))]

        return compute

    counted = attach(df.select(text, language).dropna(), "counts array<bigint>", start).withColumn("_print", F.xxhash64(text))
    shares = {}
    for first, size in ((0, CLASS_COUNT), (CLASS_COUNT, WORD_COUNT)):
        total = f"aggregate(slice(counts, {first + 1}, {size}), 0D, (s, x) -> s + x)"
        for i in range(first, first + size):
            shares[f"s{i}"] = F.avg(F.expr(f"counts[{i}] / {total}"))
    words = f"aggregate(slice(counts, {CLASS_COUNT + 1}, {WORD_COUNT}), 0L, (s, x) -> s + x)"
    rows = (
        counted.where(F.expr(f"{words} >= {min_words}"))
        .groupBy(language, "_print")
        .agg(F.first("counts").alias("counts"))
        .groupBy(language)
        .agg(*[column.alias(name) for name, column in shares.items()], F.count("*").alias("_documents"))
        .where(F.col("_documents") >= min_documents)
        .orderBy(language)
        .drop(language, "_documents")
        .collect()
    )
    table = np.array([list(row) for row in rows], float).reshape(len(rows), CLASS_COUNT + WORD_COUNT)
    return References(table[:, :CLASS_COUNT], table[:, CLASS_COUNT:])


def divergence(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each histogram to its nearest reference."""
    p = counts[:, None, :] / np.maximum(counts.sum(axis=1), 1)[:, None, None]
    q = references[None, :, :]
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / middle), 0).sum(axis=2) for x in (p, q)]
    return np.sqrt(np.maximum((parts[0] + parts[1]) / 2, 0)).min(axis=1)


def repeated_words(documents: list[list[bytes]]) -> np.ndarray:
    """For each document, its words inside 8-word windows that occur twice or more in it."""
    owner = np.repeat(np.arange(len(documents)), [len(words) for words in documents])
    if len(owner) < WINDOW:
        return np.zeros(len(documents), np.int64)
    code = np.fromiter((hash(word) for words in documents for word in words), np.int64, len(owner)).view(np.uint64)
    width = 1
    for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9):
        code = (code[:-width] * np.uint64(factor)) ^ (code[width:] + (code[width:] >> np.uint64(29)))
        code = code * np.uint64(0xBF58476D1CE4E5B9)
        width *= 2
    inside = np.flatnonzero(owner[: len(code)] == owner[WINDOW - 1 :])
    key = code[inside] ^ (owner[inside].astype(np.uint64) * np.uint64(0x94D049BB133111EB))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    found = inside[order[np.r_[False, same] | np.r_[same, False]]] if len(key) else inside
    edges = np.zeros(len(owner) + 1, np.int64)
    np.add.at(edges, found, 1)
    np.add.at(edges, found + WINDOW, -1)
    covered = np.cumsum(edges[:-1]) > 0
    return np.bincount(owner[covered], minlength=len(documents))


def _duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return len(lines) - len(set(lines))


def judge(
    df: DataFrame,
    references: References,
    text: str = "text",
    min_words: int = 60,
    max_distance: float = 0.26,
    short_text_slack: float = 2.2,
) -> DataFrame:
    """Add counts over the whole text, the two distances and the verdicts base_failed and kept.

    base_failed: under 20 words, or over 30 % of them inside repeated 8-word windows. kept: not
    base_failed, and the two distances to the nearest language add up to at most
    ``max_distance`` + ``short_text_slack`` / sqrt(words), as histograms of fewer words scatter
    more. Texts under ``min_words`` words skip the distances (0). NULL texts have no words, so
    they fail. Every row stays.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def start():
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            whole = texts(batch, text)
            split = [t.encode().split() for t in whole]
            size = np.array([len(words) for words in split])
            repeated = repeated_words(split)
            counts = [
                size,
                np.array([len(t) - sum(map(t.count, SPACE)) for t in whole]),
                np.array([sum(map(t.count, SYMBOLS)) for t in whole]),
                np.array([_duplicate_lines(t) for t in whole]),
                repeated,
            ]
            failed = (size < 20) | (100 * repeated > 30 * size)
            character, word = np.zeros(len(whole)), np.zeros(len(whole))
            long = np.flatnonzero(size >= min_words)
            if len(long) and len(references.words):
                table = np.array([histograms(whole[i]) for i in long])
                character[long] = divergence(table[:, :CLASS_COUNT], references.characters)
                word[long] = divergence(table[:, CLASS_COUNT:], references.words)
            kept = ~failed & (character + word <= max_distance + short_text_slack / np.sqrt(np.maximum(size, 1)))
            return [pa.array(c, pa.int64()) for c in counts] + [pa.array(c) for c in (failed, character, word, kept)]

        return compute

    schema = ", ".join(f"{name} bigint" for name in names)
    return attach(
        df,
        f"{schema}, base_failed boolean, character_distance double, word_distance double, kept boolean",
        start,
    )
