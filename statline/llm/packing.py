"""Packing tokenised documents into training sequences of a fixed length.

Documents are cut into pieces that fit a sequence; pieces are dealt into groups of a few
thousand, and each group is packed by best fit and improved by a local search that swaps and
moves pieces between underfull sequences until no emptier sequence can be emptied further.
A group leaves at most its last sequences underfull, so the loss stays a fraction of a percent
at every size, and no task ever holds more than one group.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from statline.llm.bpe import WORDS, read_vocabulary
from statline.llm.columns import attach, texts

#: Pieces dealt into one packing group on average.
GROUP_ROWS = 4096


@cache
def _tokenizer(path: str) -> tiktoken.Encoding:
    ids, special, _ = read_vocabulary(path)
    return tiktoken.Encoding(path, pat_str=WORDS.pattern, mergeable_ranks=ids, special_tokens=special)


def _encode(vocabulary: str, text: str):
    """Packed token ids of whole texts; the tokenizer library is several times faster here than ``bpe``."""

    def start():
        tokenizer = _tokenizer(vocabulary)

        def ids(value: str) -> bytes:
            return tokenizer.encode_to_numpy(value, allowed_special="all").astype("<u4", copy=False).tobytes()

        return lambda batch: [pa.array([ids(value) for value in texts(batch, text)], pa.binary())]

    return start


def token_pieces(
    df: DataFrame, vocabulary: str, capacity: int = 2048, keys: tuple[str, ...] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """Encode whole texts, end each with id 0 and cut the longer ones to ``capacity`` tokens.

    Returns the ``keys`` and piece (from 0), start (tokens before it in its document), length
    and ids (packed little-endian unsigned 32-bit integers). The first piece of a cut document
    may be shorter, all others are full. NULL and empty texts give one piece with id 0 alone.
    """
    ids = attach(df.select(*keys, text), "ids binary", _encode(vocabulary, text)).select(
        *keys, F.concat("ids", F.unhex(F.lit("00000000"))).alias("ids")
    )
    total = "octet_length(ids) div 4"
    count = f"({total} + {capacity - 1}) div {capacity}"
    first = f"{total} - ({count} - 1) * {capacity}"
    start = f"if(p = 0, 0L, {first} + (p - 1) * {capacity})"
    length = f"if(p = 0, {first}, {capacity}L)"
    pieces = F.expr(
        f"""transform(sequence(0L, {count} - 1), p -> named_struct(
            'piece', int(p), 'start', bigint({start}), 'length', bigint({length}),
            'ids', substring(ids, int(({start}) * 4 + 1), int(({length}) * 4))))"""
    )
    return ids.select(*keys, F.inline(pieces))


def count_pieces(df: DataFrame, capacity: int = 2048, text: str = "text") -> int:
    """About how many pieces the documents give, taking four bytes for a token."""
    pieces = F.coalesce(F.octet_length(text), F.lit(0)) / (4 * capacity)
    return df.agg(F.sum(F.ceil(pieces + 1 / capacity))).first()[0] or 0


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put each item, longest first, into the fullest bin that still has room for it."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []  # (free, bin) in order
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(room, (lengths[item], -1))
        if at == len(room):
            bins.append([])
            free, target = capacity, len(bins) - 1
        else:
            free, target = room.pop(at)
        bins[target].append(item)
        if free > lengths[item]:
            insort(room, (free - lengths[item], target))
    return bins


def _best_step(source: int, size: np.ndarray, home: np.ndarray, fill: np.ndarray, capacity: int) -> tuple:
    """The step that takes most from a bin: tokens gained, items given, the item taken back, the other bin."""
    free = capacity - fill
    free[(fill == 0) | (fill < fill[source])] = 0
    free[source] = 0
    own = np.flatnonzero(home == source).tolist()
    # Offers of equal length are alike, so there are no more than the capacity.
    offers = {int(size[i] + size[j]): (i, j) for n, i in enumerate(own) for j in own[n + 1 :]}
    offers |= {int(size[i]): (i,) for i in own}
    others = np.flatnonzero(free[home] > 0)
    lengths, room = size[others], free[home[others]]
    best = (0, None, None, None)
    for total, give in offers.items():
        if len(give) == 1 and total > best[0] and (fits := np.flatnonzero(free >= total)).size:
            best = (total, give, None, int(fits[free[fits].argmin()]))
        gain = np.where(total - lengths <= room, total - lengths, 0)
        if len(others) and gain.max() > best[0]:
            back = int(others[gain.argmax()])
            best = (int(gain.max()), give, back, int(home[back]))
    return best


def empty_bins(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Local search: take from the emptiest bin whatever makes a fuller bin fuller still.

    A step moves an item over, or exchanges one or two items of the emptiest bin for one
    shorter item of another. When a bin has no such step left, the next emptiest gives, round after
    round. Each step raises the sum of squared fills, so the search ends; empty bins are dropped.
    """
    size = np.array(lengths)
    fill = np.array([size[b].sum() for b in bins])
    home = np.empty(len(lengths), int)
    for i, b in enumerate(bins):
        home[b] = i
    least = -(-int(size.sum()) // capacity)
    improved = True
    while improved:
        improved = False
        for source in np.argsort(fill, kind="stable").tolist():
            while fill[source] and (fill > 0).sum() > least:
                gained, give, back, target = _best_step(source, size, home, fill, capacity)
                if not gained:
                    break
                home[list(give)] = target
                if back is not None:
                    home[back] = source
                fill[target] += gained
                fill[source] -= gained
                improved = True
    order = np.argsort(home, kind="stable")
    return [b.tolist() for b in np.split(order, np.flatnonzero(np.diff(home[order])) + 1) if len(b)]


def pack(df: DataFrame, rows: int, capacity: int = 2048, length: str = "length") -> DataFrame:
    """Add sequence_id and offset, which place each row's tokens in a sequence of ``capacity``.

    ``rows`` is the approximate number of rows, which sets the number of packing groups.
    Sequences are filled without gaps from offset 0. Lengths must lie between 1 and
    ``capacity``. Repeated rows are placed one by one; other columns are carried along.
    """
    names = [c for c in df.columns if c.lower() not in ("sequence_id", "offset")]
    schema = StructType([df.schema[c] for c in names] + [StructField(c, LongType()) for c in ("sequence_id", "offset")])
    groups = max(1, -(-rows // GROUP_ROWS))
    dealt = df.select(*names).withColumn(
        "_group", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in names if c != "ids"]), F.lit(groups))
    )

    def place(table: pa.Table) -> pa.Table:
        group = table.column("_group")[0].as_py()
        lengths = table.column(length).to_pylist()
        if min(lengths) < 1 or max(lengths) > capacity:
            raise ValueError(f"lengths must lie between 1 and {capacity}")
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        whole = [i for i, n in enumerate(lengths) if n == capacity]
        part = [i for i, n in enumerate(lengths) if n < capacity]
        sizes = [lengths[i] for i in part]
        bins = [[i] for i in whole]
        if part:
            bins += [[part[i] for i in b] for b in empty_bins(best_fit(sizes, capacity), sizes, capacity)]
        for number, items in enumerate(bins):
            at = 0
            for i in items:
                sequence[i], offset[i] = (group << 32) + number, at
                at += lengths[i]
        return table.select(names).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return dealt.groupBy("_group").applyInArrow(place, schema)
