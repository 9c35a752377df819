"""Near-duplicate documents: a Jaccard join on word shingles by parity sketches.

Every shingle flips one bit of a long sketch, so two sketches differ in at most as many bits as
the two sets differ in shingles. Sets of similar size (the same band) cut their sketches into
the same blocks. Sets at the threshold differ in too few shingles to touch every block, so they
share blocks; documents that share a block are candidates, a short sketch rules out most of the
unrelated ones, and the rest are verified on their shingles.

Equal sets are joined first and count as one. First each document is compared with the document
it shares most blocks with, which joins families of near copies. Then documents still apart are
compared with all others of their blocks. A block that many documents share, because it lies in a common
passage, is compared as matrices of sketches, in tasks of bounded size; no pair is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statline.llm.columns import attach, texts
from statline.operators.components import connected_components
from statline.session import ensure_checkpoint_dir

WORDS = 5
#: Similar sets share each block with a chance above 0.43 at the threshold of 0.75, so 48
#: blocks miss a pair once in 10^11; smaller sets use every shingle as a block and miss none.
BLOCKS = 48
SMALL_BAND = 6
#: Up to so many comparisons for each document of a group are made as joined rows, all others as
#: matrices of sketches in tasks of PART by PART documents.
JOINED = 8
PART = 8192
SALTS = 16


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    Words are separated by ASCII white space and A-Z count as a-z. A text of fewer than five
    words is one shingle; a text without words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    code = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + code[i : len(words) - width + 1 + i]
        total ^= total >> np.uint64(32)
    return np.unique(_mix(total))


def _block_keys(found: np.ndarray, band: int) -> np.ndarray:
    """Keys of the blocks that sets of this band compare; empty blocks have none."""
    if band < SMALL_BAND:
        return found
    shift = np.uint64(64 - band)
    part = found[: np.searchsorted(found, np.uint64(BLOCKS) << shift)] if BLOCKS < 2**band else found
    if not len(part):
        return part
    block = part >> shift
    first = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
    return _mix(np.bitwise_xor.reduceat(_mix(part), first) + block[first] * np.uint64(64) + np.uint64(band))


def _sketch(found: np.ndarray, band: int) -> bytes:
    """Parity of the shingles in two to four times as many bits."""
    bits = max(64, 2 ** (band + 2))
    counts = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def _fold(sketches: np.ndarray, words: int) -> np.ndarray:
    """Sketches (one row each) of a smaller number of 64-bit words, as if they had been made so."""
    while sketches.shape[1] > words:
        half = sketches.shape[1] // 2
        sketches = sketches[:, :half] ^ sketches[:, half:]
    return sketches


def _apart(a: bytes, b: bytes) -> int:
    """Bits in which two sketches differ, the longer one folded to the shorter one's length."""
    x, y = (np.frombuffer(sketch, np.uint64)[None] for sketch in (a, b))
    words = min(x.shape[1], y.shape[1])
    return int(np.bitwise_count(_fold(x, words) ^ _fold(y, words)).sum())


def _describe(batch: pa.RecordBatch) -> list[pa.Array]:
    sizes, prints, keys, sketches = [], [], [], []
    for text in texts(batch, "text"):
        found = shingles(text)
        sizes.append(len(found))
        if not len(found):
            prints.append(b""), keys.append([]), sketches.append(b"")
            continue
        again = _mix(found + np.uint64(1))
        prints.append(np.array([np.bitwise_xor.reduce(again), again.sum()], np.uint64).tobytes())
        band = len(found).bit_length() - 1
        own = [_block_keys(found, band)]
        if 3 * len(found) < 4 * 2**band and band:  # partners may lie in the band below
            own.append(_block_keys(found, band - 1))
        keys.append(np.unique(np.concatenate(own)).view(np.int64))
        sketches.append(_sketch(found, band))
    return [
        pa.array(sizes, pa.int64()),
        pa.array(prints, pa.binary()),
        pa.array(keys, pa.list_(pa.int64())),
        pa.array(sketches, pa.binary()),
    ]


def _possible(pairs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sizes and sketches allow the similarity."""
    sketches = described.select("id", "n_shingles", "sketch")

    def rule_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("na", "nb", "sa", "sb")]
            # At this similarity, sets differ in at most this share of their sizes' sum.
            keep = [_apart(sa, sb) * (100 + percent) <= (100 - percent) * (na + nb) for na, nb, sa, sb in zip(*columns)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(sketches.toDF("a", "na", "sa"), "a")
        .join(sketches.toDF("b", "nb", "sb"), "b")
        .where(f"100 * least(na, nb) >= {percent} * greatest(na, nb)")
        .mapInArrow(rule_out, "a bigint, b bigint")
    )


def _verify(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets reach the threshold."""
    near = pairs.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)).cast("int")).checkpoint(eager=True)
    # Each hub's text leads the texts compared with it; a popular hub is spread over salts.
    wanted = near.unionByName(near.select("a", F.col("a").alias("b"), "salt").distinct())
    lined_up = (
        wanted.join(documents.select(F.col("id").alias("b"), "text"), "b")
        .repartition("a", "salt")
        .sortWithinPartitions("a", "salt", F.col("a") != F.col("b"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, own = None, np.empty(0, np.uint64)
        for batch in batches:
            linked = []
            for a, b, text in zip(*[batch.column(name).to_pylist() for name in ("a", "b", "text")]):
                found = shingles(text or "")
                if a == b:
                    hub, own = a, found
                elif a == hub and len(own):
                    at = np.minimum(np.searchsorted(own, found), len(own) - 1)
                    shared = int((own[at] == found).sum())
                    if 100 * shared >= percent * (len(own) + len(found) - shared):
                        linked.append((a, b))
            yield pa.RecordBatch.from_arrays(
                [pa.array([pair[i] for pair in linked], pa.int64()) for i in (0, 1)], names=["src", "dst"]
            )

    return lined_up.mapInArrow(compare, "src bigint, dst bigint").checkpoint(eager=True)


def _match(percent: int):
    def match(table: pa.Table) -> pa.Table:
        """Pairs of different components in one part of a group that sizes and sketches allow.

        Guests are documents of other components than the group's main one. They meet the
        documents that have their home in this part. Two documents that share several groups are
        reported by the first of them only.
        """
        ids, size, component = (table.column(c).to_numpy() for c in ("id", "n_shingles", "component"))
        home, guest, other = (table.column(c).to_numpy(zero_copy_only=False) for c in ("home", "guest", "other"))
        sketches = table.column("sketch").to_pylist()
        lists = table.column("earlier").combine_chunks()
        begin, keys = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
        earlier = cache(lambda row: frozenset(keys[begin[row] : begin[row + 1]].tolist()))
        words = np.array([len(sketch) // 8 for sketch in sketches])
        stacked = {n: np.flatnonzero(words == n) for n in np.unique(words)}
        bits = {n: np.frombuffer(b"".join([sketches[i] for i in rows]), np.uint64).reshape(-1, n) for n, rows in stacked.items()}
        pairs = []
        for n, rows in stacked.items():
            for m, others in stacked.items():
                left, right = rows[guest[rows]], others[home[others]]
                x, y = _fold(bits[n][guest[rows]], min(n, m)), _fold(bits[m][home[others]], min(n, m))
                step = max(1, 2**22 // max(1, y.size))
                for at in range(0, len(left), step):
                    a = left[at : at + step, None]
                    apart = np.bitwise_count(x[at : at + step, None] ^ y).sum(axis=2, dtype=np.int64)
                    total, least = size[a] + size[right], np.minimum(size[a], size[right])
                    near = (apart * (100 + percent) <= (100 - percent) * total) & (100 * least >= percent * (total - least))
                    near &= (component[a] != component[right]) & (~other[right] | (ids[a] < ids[right]))
                    i, j = np.nonzero(near)
                    met = [both for both in zip(a[i, 0].tolist(), right[j].tolist()) if earlier(both[0]).isdisjoint(earlier(both[1]))]
                    pairs.append(np.sort(ids[np.array(met, np.int64).reshape(-1, 2).T], axis=0))
        found = np.concatenate([np.zeros((2, 0), np.int64), *pairs], axis=1)
        return pa.table({"a": found[0], "b": found[1]})

    return match


def _pairs_apart(members: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents of different components that share a key and may be similar.

    ``members`` has key, id and component. Every group is compared whole, however large it is.
    """
    sizes = (
        members.groupBy("key", "component")
        .agg(F.count("*").alias("own"))
        .groupBy("key")
        .agg(F.max_by("component", "own").alias("main"), F.max("own").alias("most"), F.sum("own").alias("size"), F.sum(F.col("own") * F.col("own")).alias("joined"))
        .where("size * size > joined")
        .select("key", "main", "size", F.expr("size - most").alias("others"), F.expr("(size * size - joined) / (2 * size)").alias("load"))
    )
    members = members.join(sizes, "key").checkpoint(eager=True)
    group, crowds = members.where(F.col("load") <= JOINED), members.where(F.col("load") > JOINED)
    # Most members of a large group are often joined already: only the others meet all members.
    pairs = (
        group.where("component <> main")
        .select("key", F.col("id").alias("a"), F.col("component").alias("of_a"))
        .join(group.select("key", "main", F.col("id").alias("b"), F.col("component").alias("of_b")), "key")
        .where("of_a <> of_b and (of_b = main or a < b)")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    )
    # A document has a bounded number of blocks.
    blocks = crowds.groupBy("id").agg(F.collect_list("key").alias("blocks"))
    parts, benches = (F.ceil(F.col(count) / PART).cast("int") for count in ("size", "others"))
    placed = (
        crowds.join(blocks, "id")
        .select("key", "id", "component", (F.col("component") != F.col("main")).alias("other"), parts.alias("parts"), benches.alias("benches"), F.expr("filter(blocks, block -> block < key)").alias("earlier"))
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .withColumn("seat", F.pmod(F.xxhash64("id", F.lit(1)), F.col("benches")).cast("int"))
    )
    # Each part of a group meets each bench of guests in a task of its own.
    at_home = placed.withColumn("bench", F.explode(F.sequence(F.lit(0), F.col("benches") - 1)))
    elsewhere = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda part: part != F.col("part"))
    away = placed.where("other and parts > 1").withColumn("part", F.explode(elsewhere)).withColumn("bench", F.col("seat"))
    dealt = (
        at_home.withColumn("home", F.lit(True))
        .unionByName(away.withColumn("home", F.lit(False)))
        .withColumn("guest", F.expr("other and bench = seat"))
        .drop("parts", "benches", "seat")
        .join(described.select("id", "n_shingles", "sketch"), "id")
    )
    matched = dealt.groupBy("key", "part", "bench").applyInArrow(_match(percent), "a bigint, b bigint")
    return _possible(pairs.distinct(), described, percent).unionByName(matched).distinct()


def link_similar(df: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """Add n_shingles and component_id: documents link at a Jaccard similarity of ``percent`` or more.

    component_id is the smallest id reachable by links, itself included. Texts that are NULL or
    have no words have no shingles and link with nothing. Rows that repeat an id are one
    document, and its rows stay.
    """
    if percent < 75:
        raise ValueError("the blocks are laid out for a similarity of 75 percent or more")
    ensure_checkpoint_dir(df.sparkSession)
    documents = df.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    described = (
        attach(
            documents,
            "n_shingles bigint, fingerprint binary, keys array<bigint>, sketch binary",
            lambda: _describe,
            rows=500,
        )
        .drop("text")
        .checkpoint(eager=True)
    )
    copies = described.where("n_shingles > 0").select("id", "fingerprint", "n_shingles")
    first = copies.groupBy("fingerprint", "n_shingles").agg(F.min("id").alias("first"))
    alone = described.join(first.select(F.col("first").alias("id")), "id", "left_semi")

    together = Window.partitionBy("key")
    shared = (
        alone.select("id", F.explode("keys").alias("key"))
        .withColumn("hub", F.min("id").over(together))
        .withColumn("size", F.count("*").over(together))
        .where("size > 1")
        .checkpoint(eager=True)
    )
    closest = (
        shared.where("id <> hub")
        .groupBy("id", "hub")
        .count()
        .groupBy("id")
        .agg(F.max_by("hub", F.struct("count", -F.col("hub"))).alias("hub"))
        .select(F.col("hub").alias("a"), F.col("id").alias("b"))
    )
    links = _verify(_possible(closest, described, percent), documents, percent)

    groups = connected_components(shared.select(F.col("id").alias("node")), links)
    members = shared.select("id", "key").join(groups.withColumnRenamed("node", "id"), "id")
    links = links.unionByName(_verify(_pairs_apart(members, alone, percent), documents, percent))
    groups = connected_components(
        copies.select(F.col("id").alias("node")),
        links.unionByName(copies.join(first, ["fingerprint", "n_shingles"]).select(F.col("id").alias("src"), F.col("first").alias("dst"))),
    )
    result = (
        described.select("id", "n_shingles")
        .distinct()
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(F.col("id").alias("_id"), "n_shingles", F.coalesce("component", "id").alias("component_id"))
    )
    kept = df.select(*[c for c in df.columns if c.lower() not in ("n_shingles", "component_id")])
    return kept.join(result, F.col(doc_id) == F.col("_id"), "left").drop("_id")
