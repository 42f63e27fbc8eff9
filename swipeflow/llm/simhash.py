"""SimHash near-duplicates through Gray-ordered hierarchical indexes.

A document's fingerprint has a bit set where over half of its shingle hashes
have it.  Documents are linked when their fingerprints differ in at most
``MAX_BITS`` bits, and linked documents form components.

Equal fingerprints collapse first, with partial aggregation, so copies cost
nothing further.  The 64 bits are cut into ``MAX_BITS + SHARED`` blocks; two
close fingerprints agree in ``SHARED`` blocks at least, whatever bits differ.
Fingerprints therefore meet in one group per choice of blocks, and each group
is searched through an index of its own: sorted by Gray rank, neighbours share
most bits, and each upper node keeps the bits that all below it share.  A
search adds up differences from the top and drops a node with everything below
once there are too many.

A group larger than ``TILE`` is cut into chunks that meet pairwise, so no task
holds more than two chunks and no pair is missed.  Each group reports its
members linked to one of them, never all pairs.  Components over all groups
follow by repeatedly linking neighbours to the smallest one; every round is
written to the shared checkpoint folder.

Joins ask for a sorted merge: the planner judges tables by the size of their
files, which hides how many rows a compressed or exploded table has, and a
table that it broadcasts passes through the driver whole.

Defined results: null and empty texts have fingerprint zero and are linked
like any other; rows that share an id count as one document; a null id is
ignored when groups are linked, and its row gets the component of its
fingerprint, or null if no row with an id has that fingerprint.
"""

from __future__ import annotations

from collections import deque
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipeflow.llm.common import staged

MAX_BITS = 4
SHARED = 3
TILE = 2048
FANOUT = 16
SHINGLES_AT_ONCE = 1 << 16


def fingerprint_of(text: str, shingle: int) -> int:
    """SimHash of a text's word shingles, A-Z in lower case."""
    words = text.encode().lower().split()  # bytes: only ASCII letters and blanks count
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        some = words[start : min(n, start + SHINGLES_AT_ONCE) + shingle - 1]
        parts = zip(*(some[i:] for i in range(shingle)), strict=False) if len(some) >= shingle else [some]
        hashes = [xxhash.xxh64_intdigest(b" ".join(p), 42) for p in parts]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """Fingerprint of a text column, as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint_of(value.as_py() or "", shingle) for value in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return simhash(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Levels of nodes over codes in Gray order: the bits shared below, and their mask."""

    def __init__(self, codes: np.ndarray) -> None:
        ones, zeros = codes, ~codes
        self.levels = [(ones, ones | zeros)]
        while len(ones) > FANOUT:
            starts = np.arange(0, len(ones), FANOUT)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
            self.levels.append((ones, ones | zeros))

    def near(self, code: np.uint64, max_bits: int) -> np.ndarray:
        """Places of the codes within ``max_bits`` of ``code``."""
        shared, mask = self.levels[-1]
        nodes = np.arange(len(shared))
        differing = np.bitwise_count((shared ^ code) & mask).astype(np.int64)
        for (own, own_mask), (_, upper_mask) in zip(self.levels[-2::-1], self.levels[:0:-1], strict=True):
            close = differing <= max_bits
            nodes, differing = nodes[close], differing[close]
            below = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            real = below < len(own)
            upper = np.repeat(nodes, FANOUT)[real]
            below = below[real]
            new_bits = own_mask[below] & ~upper_mask[upper]
            differing = np.repeat(differing, FANOUT)[real] + np.bitwise_count((own[below] ^ code) & new_bits)
            nodes = below
        return nodes[differing <= max_bits]


def link_group(codes: np.ndarray, ids: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """(id, smallest id of its component) for members linked within one group.

    Breadth-first: what a search reaches leaves the index, so a dense cluster
    is read once and not once per member.
    """
    order = np.argsort(gray_rank(codes), kind="stable")
    codes, ids = codes[order], ids[order]
    left, links = np.arange(len(codes)), []
    index, gone = GrayIndex(codes), np.zeros(len(codes), bool)
    for seed in range(len(codes)):
        if gone[seed]:
            continue
        gone[seed], component, waiting = True, [seed], deque([seed])
        while waiting:
            near = left[index.near(codes[waiting.popleft()], max_bits)]
            near = near[~gone[near]]
            if len(near):
                gone[near] = True
                component += near.tolist()
                waiting.extend(near.tolist())
                if gone[left].mean() > 0.5 and not gone.all():
                    left = left[~gone[left]]
                    index = GrayIndex(codes[left])
            if gone.all():
                break
        if len(component) > 1:
            members = ids[component]
            links += [(int(i), int(members.min())) for i in members if i != members.min()]
    return links


def block_masks(max_bits: int, shared: int) -> list[int]:
    """Masks of every choice of ``shared`` out of ``max_bits + shared`` blocks, as signed integers."""
    edges = np.linspace(0, 64, max_bits + shared + 1).astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(blocks, shared)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def close_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """(high, low): documents linked to a smaller one of the same group.

    ``codes`` holds distinct fingerprints ``code`` and an ``id`` for each.
    """
    masks = F.array(*[F.lit(mask) for mask in block_masks(max_bits, SHARED)])
    keyed = codes.select("code", "id", F.posexplode(masks).alias("choice", "mask")).select(
        "code", "id", "choice", F.col("code").bitwiseAND(F.col("mask")).alias("shared")
    )
    sizes = keyed.groupBy("choice", "shared").agg(F.count("*").alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / TILE)
    own = F.pmod(F.xxhash64("code"), chunks)
    others = F.filter(F.sequence(F.lit(0).cast("long"), chunks - 1), lambda j: (j != F.col("own")) | (F.col("n") <= TILE))
    met = (
        keyed.join(sizes.hint("merge"), ["choice", "shared"])
        .withColumn("own", own)
        .withColumn("other", F.explode(others))
        .groupBy("choice", "shared", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
        .agg(F.collect_list(F.struct("code", "id")).alias("members"))
        .where(F.size("members") > 1)
    )

    @F.arrow_udf("array<struct<high:long,low:long>>")
    def linked(groups: pa.Array) -> pa.Array:
        found = []
        for group in groups:
            own_codes = group.values.field("code").to_numpy(zero_copy_only=False).view(np.uint64)
            own_ids = group.values.field("id").to_numpy(zero_copy_only=False)
            if len(own_codes) == 2 and int(own_codes[0] ^ own_codes[1]).bit_count() > max_bits:
                found.append([])
                continue
            links = link_group(own_codes, own_ids, max_bits)
            found.append([{"high": high, "low": low} for high, low in links])
        return pa.array(found, pa.list_(pa.struct([("high", pa.int64()), ("low", pa.int64())])))

    return met.select(F.inline(linked("members"))).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(high, low): every linked id with the smallest id of its component.

    Each round links the neighbours of every id to the smallest among them,
    first those above it, then those below, until nothing changes.
    """

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    edges = staged(links.where("high > low"), "links")
    before, now = None, state(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        lowest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        upward = (
            both.join(lowest.hint("merge"), "high")
            .where(F.col("low") > F.col("high"))
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .distinct()
        )
        lowest = upward.groupBy("high").agg(F.min("low").alias("least"))
        downward = (
            upward.join(lowest.hint("merge"), "high")
            .where(F.col("low") != F.col("least"))
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
        )
        edges = staged(
            downward.unionByName(lowest.withColumnRenamed("least", "low")).distinct(), "links"
        )
        before, now = now, state(edges)
    return edges


def components(
    documents: DataFrame, shingle: int, max_bits: int = MAX_BITS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``code`` (the fingerprint) and ``component_id``, the smallest linked id, of every row."""
    marked = staged(
        documents.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("code")), "fingerprints"
    )
    codes = marked.where("doc_id is not null").groupBy("code").agg(F.min("doc_id").alias("id"))
    # An id on rows with different fingerprints ties these together.
    repeated = (
        marked.where("doc_id is not null")
        .groupBy("doc_id")
        .agg(F.min("code").alias("first"), F.max("code").alias("last"))
        .where("first != last")
        .select("doc_id")
    )
    ties = (
        marked.join(repeated.hint("merge"), "doc_id")
        .join(codes.hint("merge"), "code")
        .select(F.greatest("doc_id", "id").alias("high"), F.least("doc_id", "id").alias("low"))
    )
    roots = smallest_reachable(close_links(codes, max_bits).unionByName(ties))
    by_code = codes.join(roots.hint("merge"), codes["id"] == roots["high"], "left").select(
        "code", F.coalesce("low", "id").alias("component_id")
    )
    return marked.join(by_code.hint("merge"), "code", "left").select("doc_id", "code", "component_id")


def keep_one_per_group(documents: DataFrame, shingle: int, max_bits: int = MAX_BITS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with the smallest id of each component, with their columns as they came.

    Rows without an id can't be told apart and stay.
    """
    found = components(documents, shingle, max_bits, doc_id, text)
    dropped = found.where("doc_id != component_id").select(F.col("doc_id").alias("dropped")).distinct()
    return documents.join(dropped, F.col(f"`{doc_id}`") == F.col("dropped"), "left_anti")
