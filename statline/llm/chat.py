"""Formatting conversations as training windows of a token budget, with a loss mask.

Prefix sums of the turns' token counts choose spans of whole turns. Every window starts with the
conversation's system turn and a limited repeat of the turns before its span; the loss mask
covers assistant turns when they appear first, never when they are repeated.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.llm.bpe import encoder

#: Control strings of common chat templates, this one's included; a backslash disarms them.
_CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\]|<SYS>>|</SYS>>)")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\]|<SYS>>|</SYS>>)")
_TURN = re.compile(r"<\|turn ([^|]*)\|>(.*?)<\|end\|>", re.DOTALL)

WINDOWS = (
    "conv_id bigint, window bigint, repeated int, n_tokens bigint, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def escape(text: str) -> str:
    """Disarm control strings by a backslash after their first character; ``unescape`` undoes it."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


class _Conversation:
    """Cuts one conversation into windows while its turns arrive, keeping only what may repeat."""

    def __init__(self, conv_id: int | None, budget: int, history: int) -> None:
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.system: tuple | None = None
        self.turns: list[tuple[str, str, int]] = []  # role, escaped text, tokens up to and with it
        self.first = 0  # of the turns not yet written
        self.window = 0

    def _tokens(self, start: int, end: int) -> int:
        return self.turns[end - 1][2] - (self.turns[start - 1][2] if start else 0) if end > start else 0

    def add(self, role: str, text: str, tokens: int) -> Iterator[dict]:
        if self.system is None and not self.turns and not self.window and role == "system":
            self.system = (role, text, tokens)
            return
        self.turns.append((role, text, tokens + (self.turns[-1][2] if self.turns else 0)))
        room = self.budget - (self.system[2] if self.system else 0)
        repeat = self._history()
        if self.first < len(self.turns) - 1 and self._tokens(repeat, len(self.turns)) > room:
            yield self.write(len(self.turns) - 1)

    def _history(self) -> int:
        """The first turn to repeat before the unwritten ones: within a budget of its own."""
        start = self.first
        while start and self._tokens(start - 1, self.first) <= self.history:
            start -= 1
        return start

    def write(self, end: int) -> dict:
        """A window with the unwritten turns up to ``end``."""
        start = self._history()
        lead = [self.system] if self.system else []
        shown = lead + self.turns[start:end]
        repeated = self.first - start + (len(lead) if self.window else 0)
        system_first = bool(lead) and not self.window
        parts, spans, at = [], [], 0
        for i, (role, text, _) in enumerate(shown):
            head = f"<|turn {quote(role, safe='')}|>"
            new = i >= len(lead) + self.first - start or (system_first and i == 0)
            if role == "assistant" and new:
                spans.append({"start": at + len(head), "end": at + len(head) + len(text)})
            parts.append(f"{head}{text}<|end|>")
            at += len(parts[-1])
        row = {
            "conv_id": self.conv_id,
            "window": self.window,
            "repeated": repeated,
            "n_tokens": self._tokens(start, end) + (lead[0][2] if lead else 0),
            "text": "".join(parts),
            "loss_spans": spans,
        }
        self.window += 1
        self.first = end
        keep = self._history()
        before = self.turns[keep - 1][2] if keep else 0
        self.turns = [(role, text, total - before) for role, text, total in self.turns[keep:]]
        self.first -= keep
        return row

    def finish(self) -> Iterator[dict]:
        if self.first < len(self.turns) or not self.window:
            yield self.write(len(self.turns))


def format_windows(df: DataFrame, vocabulary: str, budget: int = 2048, history: int = 256) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) as windows of at most ``budget`` tokens.

    Turns follow by turn number, then role and text; repeated rows are turns of their own, and
    NULL roles and texts are empty. Up to ``history`` tokens of earlier turns are repeated before
    a span. A turn that exceeds the budget by itself stands whole in a window of its own behind
    the system turn and that history. A conversation's turns pass through one task as a stream,
    of which only the turns of the current window are held.

    Returns conv_id, window (from 0), repeated (leading turns shown before), n_tokens, text and
    loss_spans (code points of the text, end exclusive), ordered within each partition.
    """
    turns = (
        df.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(vocabulary)
        frame = 8  # tokens of a turn's markers, rounded up
        current: _Conversation | None = None
        rows: list[dict] = []
        schema = pa.schema(
            [("conv_id", pa.int64()), ("window", pa.int64()), ("repeated", pa.int32()), ("n_tokens", pa.int64()), ("text", pa.string()), ("loss_spans", _SPANS)]
        )
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids, roles = part.column("conv_id").to_pylist(), part.column("role").to_pylist()
                texts = [escape(text) for text in part.column("text").to_pylist()]
                for conv_id, role, text, tokens in zip(ids, roles, texts, codec.encode(texts)):
                    if current is None or current.conv_id != conv_id:
                        if current:
                            rows += current.finish()
                        current = _Conversation(conv_id, budget, history)
                    rows += current.add(role, text, len(tokens) // 4 + frame)
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        if current:
            yield pa.RecordBatch.from_pylist(list(current.finish()), schema)

    return turns.mapInArrow(run, WINDOWS)


def parse(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of one formatted window."""
    return [(unquote(role), unescape(body)) for role, body in _TURN.findall(text)]


def read_back(windows: DataFrame) -> DataFrame:
    """Read whole conversations back from their windows and summarise them.

    ``windows`` must be ordered as ``format_windows`` returns them. Per conversation: n_turns,
    turns_sha256 (over role, newline, text, newline of each turn, repeats left out), loss_chars
    and loss_sha256 (the text under the loss mask, unescaped) and formatted_chars.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        state: list | None = None

        def row(states: list[list]) -> pa.RecordBatch:
            rows = [[s[0], s[1], s[2].hexdigest(), s[3], s[4].hexdigest(), s[5]] for s in states]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

        for batch in batches:
            done = []
            for window in batch.to_pylist():
                if state is None or state[0] != window["conv_id"]:
                    if state:
                        done.append(state)
                    state = [window["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = window["text"]
                for role, body in parse(text)[window["repeated"] :]:
                    state[1] += 1
                    state[2].update(f"{role}\n{body}\n".encode())
                for span in window["loss_spans"]:
                    body = unescape(text[span["start"] : span["end"]])
                    state[3] += len(body)
                    state[4].update(body.encode())
                state[5] += len(text)
            yield row(done)
        if state:
            yield row([state])

    return windows.mapInArrow(
        run,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )
