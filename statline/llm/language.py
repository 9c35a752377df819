"""Language identification by unigram piece models, summed over all segmentations.

For every language the probability of each piece of a fixed public vocabulary is learned from
labelled texts. The probability of a word is the sum over all ways to cut it into pieces, found
by a forward pass over its bytes; a text's is the product over its words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.llm.bpe import SEPARATOR, TEXTS, TOGETHER, BytePairEncoder, encoder
from statline.llm.columns import attach, texts

LETTERS = re.compile(r"[^\W\d_]+")
#: Prediction for texts without a letter.
UNKNOWN = "und"
#: After so many bytes of a word its forward sums are scaled back to 1, so that none gets lost.
RESCALED = 16
#: Counts added to every piece, so that no word is impossible.
SMOOTHING = 0.05
#: Keeps forward sums near 1: about the inverse probability of one byte.
BYTE_SCALE = 5.0
#: Scored words each worker remembers before it starts afresh (bounds memory, not work).
REMEMBERED = 500_000
#: Distinct words of all languages counted before they are cut into pieces.
COUNTED = 200_000


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities, one column per language."""

    vocabulary: str
    languages: list[str]
    pieces: np.ndarray


def _words(text: str) -> list[str]:
    return LETTERS.findall(text.lower())


def learn(df: DataFrame, vocabulary: str, text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn piece probabilities from all rows that have a text and a language.

    Only sums per language and piece reach the driver: at most the vocabulary's size for each
    language. Without any labelled text the model has no language and predicts ``und``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(vocabulary)
        sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(codec.size, np.int64))
        seen: dict[str, Counter] = defaultdict(Counter)

        def cut() -> None:
            for name, words in seen.items():
                ids = codec.encode_words([" " + word for word in words])
                weight = np.repeat(np.fromiter(words.values(), np.int64, len(words)), [len(i) // 4 for i in ids])
                np.add.at(sums[name], np.frombuffer(b"".join(ids), "<u4"), weight)
            seen.clear()

        for batch in batches:
            for value, name in zip(batch.column(0), batch.column(1).to_pylist()):
                seen[name].update(_words(value.as_py()))
                if sum(map(len, seen.values())) > COUNTED:
                    cut()
        cut()
        for name, total in sums.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used)), pa.array(used), pa.array(total[used])], names=["language", "piece", "n"]
            )

    labelled = df.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    rows = (
        labelled.mapInArrow(count, "language string, piece bigint, n bigint")
        .groupBy("language", "piece")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    names = sorted(set(rows.column("language").to_pylist()))
    pieces = np.full((encoder(vocabulary).size, len(names)), SMOOTHING)
    column = np.searchsorted(names, rows.column("language").to_pylist()) if names else []
    pieces[rows.column("piece").to_numpy(), column] += rows.column("n").to_numpy()
    return LanguageModel(vocabulary, names, pieces / pieces.sum(axis=0))


class Scorer:
    """Scores whole texts; words are scored once for all languages and remembered."""

    def __init__(self, model: LanguageModel) -> None:
        codec: BytePairEncoder = encoder(model.vocabulary)
        self.languages = model.languages
        self.trie = codec.trie
        size = np.array([len(token) for token in codec.tokens])
        self.pieces = model.pieces * BYTE_SCALE ** size[:, None]
        self.forget()

    def forget(self) -> None:
        self.row: dict[str, int] = {}
        self.scores = np.zeros((1024, len(self.languages)))

    def words(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language: the forward algorithm, all words at once."""
        if not words:
            return np.zeros((0, len(self.languages)))
        raw = [(" " + word).encode() for word in words]
        lengths = np.fromiter(map(len, raw), int, len(raw))
        starts = np.cumsum(lengths + 1) - lengths - 1
        data = np.frombuffer(SEPARATOR.join(raw), np.uint8)
        pieces = []
        for _, start, piece in self.trie.matches(data):
            pieces.append(np.full(len(data), -1))
            pieces[-1][start] = piece
        forward = np.zeros((len(data) + 1, len(self.languages)))
        forward[starts] = 1.0
        scale = np.zeros((len(raw), len(self.languages)))
        live = np.arange(len(raw))
        for step in range(1, int(lengths.max()) + 1):
            live = live[lengths[live] >= step]
            end = starts[live] + step
            total = np.zeros((len(live), len(self.languages)))
            for length in range(1, min(step, len(pieces)) + 1):
                piece = pieces[length - 1][end - length]
                some = np.flatnonzero(piece >= 0)
                total[some] += forward[end[some] - length] * self.pieces[piece[some]]
            forward[end] = total
            if step % RESCALED == 0:  # with everything that later pieces can reach back to
                forward[end[:, None] - np.arange(min(step, len(pieces)))] /= total[:, None]
                scale[live] += np.log(total)
        return np.log(forward[starts + lengths]) + scale - lengths[:, None] * np.log(BYTE_SCALE)

    def _learn(self, words: set[str]) -> None:
        new = list(words.difference(self.row))
        first, last = len(self.row), len(self.row) + len(new)
        if last > len(self.scores):
            self.scores = np.r_[self.scores, np.zeros((max(last - len(self.scores), len(self.scores)), len(self.languages)))]
        for at in range(0, len(new), TOGETHER):
            some = new[at : at + TOGETHER]
            self.scores[first + at : first + at + len(some)] = self.words(some)
        self.row.update(zip(new, range(first, last)))

    def predict(self, batch: list[str]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its share of the probability."""
        if len(self.row) > REMEMBERED:
            self.forget()
        split = [_words(text) for text in batch]
        self._learn(set().union(*split))
        names, shares = [], []
        for words in split:
            if words and self.languages:
                rows = np.fromiter(map(self.row.__getitem__, words), np.int64, len(words))
                total = self.scores[rows].sum(axis=0)
                odds = np.exp(total - total.max())
                best = int(odds.argmax())
                names.append(self.languages[best])
                shares.append(float(odds[best] / odds.sum()))
            else:
                names.append(UNKNOWN)
                shares.append(0.0)
        return names, shares


def predict(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred and score (0 to 1) from the whole text alone.

    Texts that are NULL, empty or hold no letter get ``und`` with score 0. Every row stays.
    """

    def start():
        scorer = Scorer(model)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            names, shares = scorer.predict(texts(batch, text))
            return [pa.array(names, pa.string()), pa.array(shares, pa.float64())]

        return compute

    return attach(df, "lang_pred string, score double", start, TEXTS)
