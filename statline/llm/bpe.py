"""Byte-pair encoding and decoding with the vocabulary file of a public tokenizer.

Words are encoded by speculation: the greedy longest match proposes tokens for all new words
of a batch at once, every pair of neighbouring tokens is tested for whether the merge rules
could have left the two side by side, and only words that fail are merged step by step. A
sequence whose neighbours all pass is exactly what the merge rules produce.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from statline.llm.columns import attach, texts
from statline.llm.tables import IntMap, Trie

#: How byte-level vocabularies split a text before merging.
WORDS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: A space that does not start a new chunk of text by itself, and the general chunk boundary.
LOOSE_SPACE = re.compile(r" (?=\s|$)")
CHUNK = re.compile(r" (?=\S)")
#: Encoded chunks each worker remembers before it starts afresh (bounds memory, not work).
REMEMBERED = 200_000
#: Words proposed and tested together: enough to keep the arrays busy, few enough to keep them small.
TOGETHER = 8_192
#: Texts that are split into words at once.
TEXTS = 250
#: Bytes above which a word is merged with a queue instead of together with others.
LONG_WORD = 64
#: A byte that no UTF-8 text holds.
SEPARATOR = b"\xff"
NEVER = np.iinfo(np.int64).max


def _byte_letters() -> list[str]:
    """The character that stands for each byte in byte-level vocabulary files."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int], list[tuple[bytes, bytes]]]:
    """Ids of the tokens' bytes, ids of the special tokens, and the merge rules in their order."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte_of = {letter: byte for byte, letter in enumerate(_byte_letters())}
    special = {token["content"]: token["id"] for token in spec.get("added_tokens") or []}
    ids = {
        bytes(map(byte_of.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special
    }
    merges = []
    for rule in spec["model"]["merges"]:
        a, b = rule.split(" ") if isinstance(rule, str) else rule
        merges.append((bytes(map(byte_of.__getitem__, a)), bytes(map(byte_of.__getitem__, b))))
    return ids, special, merges


class BytePairEncoder:
    """One vocabulary with its merge rules. Ids travel as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str) -> None:
        ids, self.special, merges = read_vocabulary(path)
        self.size = 1 + max([*ids.values(), *self.special.values()])
        self.tokens: list[bytes] = [b""] * self.size
        for token, i in ids.items():
            self.tokens[i] = token
        for content, i in self.special.items():
            self.tokens[i] = content.encode()
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._byte_ids = np.array([ids[bytes([b])] for b in range(256)])

        self.left = np.full(self.size, -1)
        self.right = np.full(self.size, -1)
        self.rank = np.full(self.size, -1)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(merges):
            whole = ids[a + b]
            self.merges[ids[a], ids[b]] = (rank, whole)
            if self.rank[whole] < 0:
                self.left[whole], self.right[whole], self.rank[whole] = ids[a], ids[b], rank
        self._made = np.array([whole for _, whole in self.merges.values()])
        self._ranks = IntMap(
            np.array([a * self.size + b for a, b in self.merges]), np.arange(len(self.merges)), NEVER
        )
        self._stable = self._self_made()
        self.trie = Trie([(token, i) for token, i in ids.items() if SEPARATOR not in token])
        self._after_space: dict[str, bytes] = {}
        self._at_start: dict[str, bytes] = {}

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self._ranks.get(a * self.size + b)

    def _left_apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether no merge across the border of tokens a and b comes before rank ``until``.

        The pieces at the border are followed back in time: the one formed last is split
        again, and a merge of the two pieces must not rank before the merge that used either.
        On equal ranks the merge further left comes first.
        """
        a, b = a.copy(), b.copy()
        a_used = np.broadcast_to(until, a.shape).copy()
        b_used = a_used.copy()
        b_used[b_used < NEVER] -= 1
        fine = np.ones(len(a), bool)
        live = np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            merge = self._merge_rank(x, y)
            fine[live[(merge < a_used[live]) & (merge <= b_used[live]) & (merge < NEVER)]] = False
            left_last = self.rank[x] > self.rank[y]
            go = fine[live] & (np.maximum(self.rank[x], self.rank[y]) >= 0)
            one, two = live[go & left_last], live[go & ~left_last]
            a_used[one], a[one] = self.rank[a[one]], self.right[a[one]]
            b_used[two], b[two] = self.rank[b[two]], self.left[b[two]]
            live = live[go]
        return fine

    def _self_made(self) -> np.ndarray:
        """Tokens that their own bytes merge into; others never come out of a greedy match."""
        merged = np.flatnonzero(self.rank >= 0)
        stable = np.ones(self.size, bool)
        stable[merged] = self._left_apart(self.left[merged], self.right[merged], self.rank[merged])
        while True:
            next_stable = stable.copy()
            next_stable[merged] &= stable[self.left[merged]] & stable[self.right[merged]]
            if (next_stable == stable).all():
                return stable
            stable = next_stable

    def merge(self, word: bytes) -> list[int]:
        """Apply the merge rules to one word, lowest rank first, leftmost first."""
        ids = self._byte_ids[list(word)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(rule[0], i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (rule := self.merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, i, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = self.merges[a, b][1], -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < len(ids) and (rule := self.merges.get((ids[x], ids[y]))):
                    heapq.heappush(queue, (rule[0], x, ids[x], ids[y]))
        return [i for i in ids if i >= 0]

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Apply the merge rules to many words at once, one rank per word and round."""
        result: list[bytes] = [b""] * len(words)
        short = [i for i, word in enumerate(words) if len(word) <= LONG_WORD]
        for i, word in enumerate(words):
            if len(word) > LONG_WORD:
                result[i] = np.array(self.merge(word), "<u4").tobytes()
        ids = self._byte_ids[np.frombuffer(b"".join([words[i] for i in short]), np.uint8)]
        owner = np.repeat(np.array(short, int), [len(words[i]) for i in short])
        while len(ids):
            rank = np.full(len(ids), NEVER)
            rank[:-1] = np.where(owner[1:] == owner[:-1], self._merge_rank(ids[:-1], ids[1:]), NEVER)
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(ids)])
            best = np.minimum.reduceat(rank, starts)
            over = best == NEVER
            if over.any():
                packed = ids.astype("<u4").tobytes()
                for i, start, size in zip(owner[starts[over]].tolist(), starts[over].tolist(), sizes[over].tolist()):
                    result[i] = packed[start * 4 : (start + size) * 4]
            hit = (rank == np.repeat(best, sizes)) & (rank < NEVER)
            # Of overlapping pairs in a run of equal tokens, every second one is merged.
            place = np.arange(len(ids))
            first = hit & ~np.r_[False, hit[:-1]]
            hit &= (place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0
            ids[hit] = self._made[rank[hit]]
            keep = np.repeat(~over, sizes) & ~np.r_[False, hit[:-1]]
            ids, owner = ids[keep], owner[keep]
        return result

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word. Memory follows ``TOGETHER``, not the number of words."""
        return [ids for at in range(0, len(words), TOGETHER) for ids in self._encode_together(words[at : at + TOGETHER])]

    def _encode_together(self, words: list[str]) -> list[bytes]:
        raw = [word.encode() for word in words]
        lengths = np.fromiter(map(len, raw), int, len(raw))
        starts = np.cumsum(lengths + 1) - lengths - 1
        data = np.frombuffer(SEPARATOR.join(raw), np.uint8)
        longest, token = np.zeros(len(data), int), np.zeros(len(data), int)
        for length, start, found in self.trie.matches(data):
            longest[start], token[start] = length, found
        taken = np.zeros(len(data) + 1, bool)
        at, end = starts[lengths > 0], (starts + lengths)[lengths > 0]
        while len(at):
            taken[at] = True
            at = at + longest[at]
            at, end = at[at < end], end[at < end]
        place = np.flatnonzero(taken)
        ids = token[place]
        bounds = np.r_[np.searchsorted(place, starts), len(place)]
        owner = np.repeat(np.arange(len(raw)), np.diff(bounds))
        same = owner[1:] == owner[:-1]
        apart = self._left_apart(ids[:-1][same], ids[1:][same])
        failed = np.zeros(len(raw), bool)
        failed[owner[1:][same][~apart]] = True
        failed[owner[~self._stable[ids]]] = True
        packed = ids.astype("<u4").tobytes()
        bounds = (bounds * 4).tolist()
        result = [packed[start:end] for start, end in zip(bounds, bounds[1:])]
        again = np.flatnonzero(failed).tolist()
        for i, merged in zip(again, self.merge_words([raw[i] for i in again])):
            result[i] = merged
        return result

    def _learn(self, chunks: set[str], lead: str, into: dict[str, bytes]) -> None:
        new = list(chunks.difference(into))
        plain = [chunk for chunk in new if chunk.isalpha()]
        into.update(zip(plain, self.encode_words([lead + chunk for chunk in plain])))
        mixed = [chunk for chunk in new if not chunk.isalpha()]
        split = [WORDS.findall(lead + chunk) for chunk in mixed]
        words = list({word for found in split for word in found})
        known = dict(zip(words, self.encode_words(words)))
        for chunk, found in zip(mixed, split):
            into[chunk] = b"".join([known[word] for word in found])

    def encode(self, batch: list[str]) -> list[bytes]:
        """Ids of each text. A special token's string in a text becomes that token."""
        for memory in (self._after_space, self._at_start):
            if len(memory) > REMEMBERED:
                memory.clear()
        parts: list[list[list[str] | bytes]] = []
        for text in batch:
            pieces = self._special.split(text) if self._special else [text]
            row: list[list[str] | bytes] = []
            for i, piece in enumerate(pieces):
                if i % 2:
                    row.append(self.special[piece].to_bytes(4, "little"))
                elif piece:
                    # A space before a visible character always starts a new word.
                    row.append(CHUNK.split(piece) if LOOSE_SPACE.search(piece) else piece.split(" "))
            parts.append(row)
        runs = [run for row in parts for run in row if isinstance(run, list)]
        self._learn(set().union(*[run[1:] for run in runs]), " ", self._after_space)
        self._learn({run[0] for run in runs}, "", self._at_start)
        after = self._after_space.__getitem__
        return [
            b"".join(
                [run if isinstance(run, bytes) else self._at_start[run[0]] + b"".join(map(after, run[1:])) for run in row]
            )
            for row in parts
        ]

    def decode(self, ids: bytes) -> str:
        """The text of the ids; bytes that are no valid UTF-8 become replacement characters."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.tokens.__getitem__, numbers)).decode("utf-8", "replace")


@cache
def encoder(path: str) -> BytePairEncoder:
    """The encoder of a vocabulary file, loaded once per Python process."""
    return BytePairEncoder(path)


def encode(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every whole text, packed as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the path of a byte-level tokenizer file that every executor can read.
    NULL and empty texts have no ids. Rows are neither dropped nor merged.
    """

    def start():
        codec = encoder(vocabulary)
        return lambda batch: [pa.array(codec.encode(texts(batch, text)), pa.binary())]

    return attach(df, f"`{ids}` binary", start, TEXTS)


def decode(df: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that packed token ids stand for; NULL ids give an empty text."""

    def start():
        codec = encoder(vocabulary)
        return lambda batch: [pa.array([codec.decode(v or b"") for v in batch.column(ids).to_pylist()], pa.string())]

    return attach(df, f"`{text}` string", start)
