"""Exact removal of repeated passages by prefix-free parsing and suffix sorting.

A byte is removed if a string of ``LENGTH`` bytes covers it that also starts
in a document with a smaller id.  All strings are judged on the input.

*Parse.*  A rolling hash over ``TRIGGER`` bytes picks a trigger for every
string of ``LENGTH`` bytes: the smallest hash inside it.  Neighbouring strings
with the same trigger form a phrase, which holds them in full.  As triggers
depend on content alone, equal strings always lie in phrases of equal trigger,
and those are sent to the same bucket.

*Dictionary.*  Equal phrases collapse to one with its first document, first
within each batch of documents and then within the bucket; every later
document loses the phrase whole.  A passage that a third of all documents
share therefore reaches its bucket once per batch.

*Suffix order.*  What remains are different phrases around one trigger, which
overlap at the ends of shared passages.  Their suffixes are sorted by the
first ``LENGTH`` bytes, eight at a time, dropping those that are alone with
their prefix; suffixes that stay together are equal strings, and the smallest
first document among them decides.

Removed stretches go back to their documents by id.  Texts cross a shuffle
compressed and once as phrases, once to be cut.

Defined results: null texts are empty; rows with a null id neither lose nor
remove anything; rows that repeat an id count as one document, and lose what
any of them loses at that place.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeflow.llm.common import staged

LENGTH = 50
TRIGGER = 12
#: Bytes of text parsed at once; longer texts are parsed in overlapping parts.
BATCH_BYTES = 4 << 20
BUCKETS_PER_PARTITION = 8
PARSED = "bucket int, texts binary, sizes binary, triggers binary, ids binary, starts binary"
REMOVED = "id long, start int, stop int"


def rolling_hashes(text: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes that start at each byte, by doubling."""
    power, base = text.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15
    done, result, size, factor = 0, None, 1, base
    while True:
        if width & size:
            if result is None:
                result = power
            else:
                n = len(power) - done
                result = result[:n] * np.uint64(factor) + power[done : done + n]
            done += size
        if 2 * size > width:
            break
        power = power[:-size] * np.uint64(factor) + power[size:]
        factor = factor * factor % (1 << 64)
        size *= 2
    result = result[: len(text) - width + 1]
    result = (result ^ (result >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return result ^ (result >> np.uint64(32))


def running_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def phrases(text: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, strings, trigger offset, trigger hash) of the phrases of joined documents.

    ``ends`` holds where each document ends; no phrase crosses an end.
    """
    none = np.empty(0, np.int64)
    if len(text) < LENGTH:
        return none, none, none, none.astype(np.uint64)
    hashes = rolling_hashes(np.frombuffer(text, np.uint8), TRIGGER)
    low = np.uint64(63)  # the low bits tell where the trigger stands, modulo 64
    hashes = (hashes & ~low) | (np.arange(len(hashes), dtype=np.uint64) & low)
    smallest = running_minimum(hashes, LENGTH - TRIGGER + 1)
    whole = np.ones(len(smallest), bool)
    for end in ends:
        whole[max(0, end - LENGTH + 1) : end] = False
    trigger = smallest >> np.uint64(6)
    new = np.ones(len(trigger), bool)
    new[1:] = (trigger[1:] != trigger[:-1]) | ~whole[:-1]
    edges = np.flatnonzero(new | ~whole)
    counts = np.diff(np.append(edges, len(trigger)))
    real = whole[edges]
    starts, counts = edges[real], counts[real]
    offsets = ((smallest[starts] & low).astype(np.int64) - starts) % 64
    return starts, counts, offsets, trigger[starts]


def packed(values: np.ndarray) -> bytes:
    """Differences of whole numbers, compressed."""
    return zstandard.compress(np.diff(values, prepend=values.dtype.type(0)).tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), kind), dtype=kind)


def first_of_equals(own: list[bytes], ids: np.ndarray) -> np.ndarray:
    """For each phrase the smallest id among equal ones."""
    first: dict[bytes, int] = {}
    for phrase, doc in zip(own, ids.tolist(), strict=True):
        if doc < first.get(phrase, doc + 1):
            first[phrase] = doc
    return np.fromiter(map(first.__getitem__, own), np.int64, len(own))


def parse(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Phrases of each batch of documents by bucket; bucket -1 holds stretches removed already."""
    held: list[tuple[int, int, bytes]] = []
    size = 0
    for batch in batches:
        for doc, value in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
            text = value.as_py()
            for at in range(0, max(0, len(text) - LENGTH + 1), BATCH_BYTES):
                part = text[at : at + BATCH_BYTES + LENGTH - 1]
                held.append((doc, at, part))
                size += len(part)
                if size >= BATCH_BYTES:
                    yield parse_together(held, buckets)
                    held, size = [], 0
    if held:
        yield parse_together(held, buckets)


def parse_together(held: list[tuple[int, int, bytes]], buckets: int) -> pa.RecordBatch:
    text = b"".join(part for _, _, part in held)
    ends = np.cumsum([len(part) for _, _, part in held])
    starts, counts, offsets, triggers = phrases(text, ends)
    place = np.searchsorted(ends, starts, side="right")
    docs = np.array([doc for doc, _, _ in held], np.int64)[place]
    shift = (np.array([at for _, at, _ in held], np.int64) - np.concatenate([[0], ends[:-1]]))[place]
    stops = starts + counts + LENGTH - 1
    own = [text[start:stop] for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)]
    later = docs > first_of_equals(own, docs)
    bucket = np.where(later, -1 - (docs % buckets), (triggers % np.uint64(buckets)).astype(np.int64))
    order = np.lexsort((starts, docs, bucket))
    edges = np.flatnonzero(np.diff(bucket[order], prepend=np.int64(-buckets - 2)))
    rows = []
    for low, high in zip(edges.tolist(), [*edges[1:].tolist(), len(order)], strict=True):
        some = order[low:high]
        number = int(bucket[some[0]])
        rows.append(
            {
                # Stretches removed already only pass through a bucket.
                "bucket": number if number >= 0 else -1 - number,
                "texts": zstandard.compress(b"".join([own[i] for i in some.tolist()]), 3) if number >= 0 else None,
                "sizes": packed((stops - starts)[some]),
                "triggers": zstandard.compress(offsets[some].astype(np.uint8).tobytes(), 1),
                "ids": packed(docs[some]),
                "starts": packed((starts + shift)[some]),
            }
        )
    kinds = {"bucket": pa.int32()} | {n: pa.binary() for n in ("texts", "sizes", "triggers", "ids", "starts")}
    return pa.RecordBatch.from_pylist(rows, pa.schema(list(kinds.items())))


def equal_strings(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``starts`` whose next ``LENGTH`` bytes occur at another place, in suffix order.

    Also a number that is equal for equal strings.  Sorting goes eight bytes
    deeper at a time and leaves out suffixes that are alone with their prefix.
    """
    eight = text.astype(np.uint64)
    for width in (1, 2, 4):
        eight = (eight[:-width] << np.uint64(8 * width)) | eight[width:]
    places, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        key = eight[starts[places] + depth]
        order = np.lexsort((key, group))
        places, key, group = places[order], key[order], group[order]
        new = np.ones(len(places) + 1, bool)
        new[1:-1] = (key[1:] != key[:-1]) | (group[1:] != group[:-1])
        shared = ~(new[:-1] & new[1:])
        group = np.cumsum(new[:-1])[shared]
        places = places[shared]
        if not len(places):
            break
    return places, group


def removed_in_bucket(table: pa.Table) -> pa.Table:
    """Stretches (id, start, stop) that a bucket's phrases lose to smaller ids."""
    own: list[bytes] = []
    ids, starts, trigger, out = [], [], [], []
    for row in table.to_pylist():
        sizes, docs, at = unpacked(row["sizes"], np.int64), unpacked(row["ids"], np.int64), unpacked(row["starts"], np.int64)
        if row["texts"] is None:
            out.append((docs, at, at + sizes))
            continue
        text, ends = zstandard.decompress(row["texts"]), np.cumsum(sizes)
        own += [text[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
        ids.append(docs)
        starts.append(at)
        trigger.append(np.frombuffer(zstandard.decompress(row["triggers"]), np.uint8))
    if own:
        docs, at, offsets = np.concatenate(ids), np.concatenate(starts), np.concatenate(trigger).tolist()
        sizes = np.fromiter(map(len, own), np.int64, len(own))
        later = docs > first_of_equals(own, docs)
        out.append((docs[later], at[later], (at + sizes)[later]))
        # Of equal phrases one stands for all; only triggers with several phrases can hold more.
        left = np.flatnonzero(~later)
        around: dict[bytes, dict[bytes, int]] = defaultdict(dict)
        stands = [around[own[i][offsets[i] : offsets[i] + TRIGGER]].setdefault(own[i], i) for i in left.tolist()]
        chosen = np.array([i for same in around.values() if len(same) > 1 for i in same.values()], np.int64)
        if len(chosen):
            owner, low, high = overlaps([own[i] for i in chosen.tolist()], docs[chosen])
            which, place = everywhere(chosen[owner], np.array(stands, np.int64), left)
            out.append((docs[place], at[place] + low[which], at[place] + high[which]))
    docs, starts_, stops = (np.concatenate(column) for column in zip(*out, strict=True))
    return pa.table({"id": docs, "start": starts_.astype(np.int32), "stop": stops.astype(np.int32)})


def everywhere(wanted: np.ndarray, stands: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index into ``wanted``, place) for all ``places`` whose entry in ``stands`` is the wanted one.

    A document may hold a phrase more than once, and loses the same part of it each time.
    """
    order = np.argsort(stands, kind="stable")
    first, end = (np.searchsorted(stands[order], wanted, side=side) for side in ("left", "right"))
    counts = end - first
    which = np.repeat(np.arange(len(wanted)), counts)
    inside = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    return which, places[order[first[which] + inside]]


def overlaps(own: list[bytes], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(phrase, start, stop) of stretches that different phrases lose to strings they share with smaller ids."""
    text = np.frombuffer(b"".join(own), np.uint8)
    sizes = np.fromiter(map(len, own), np.int64, len(own))
    counts, begins = sizes - LENGTH + 1, np.cumsum(sizes) - sizes
    phrase = np.repeat(np.arange(len(own)), counts)
    inside = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts)
    places, group = equal_strings(text, begins[phrase] + inside)
    if not len(places):
        return places[:0], places[:0], places[:0]
    runs = np.flatnonzero(np.diff(group, prepend=-1))
    first = np.repeat(np.minimum.reduceat(docs[phrase[places]], runs), np.diff(np.append(runs, len(places))))
    lost = np.sort(places[docs[phrase[places]] > first])
    if not len(lost):
        return places[:0], places[:0], places[:0]
    new = np.ones(len(lost), bool)
    new[1:] = (np.diff(lost) != 1) | (np.diff(phrase[lost]) != 0)
    low = np.flatnonzero(new)
    high = np.append(low[1:], len(lost)) - 1
    return phrase[lost[low]], inside[lost[low]], inside[lost[high]] + LENGTH


def removed_stretches(texts: DataFrame) -> DataFrame:
    """(id, start, stop) of stretches to remove, which may overlap; ``texts`` has ``id`` and bytes ``text``."""
    buckets = BUCKETS_PER_PARTITION * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parsed = texts.where("id is not null").mapInArrow(lambda batches: parse(batches, buckets), PARSED)
    return parsed.groupBy("bucket").applyInArrow(removed_in_bucket, REMOVED)


def cut_texts(texts: pa.Array, stretches: pa.Array) -> pa.Array:
    """Each text without the union of its stretches, with removed bytes and maximal runs."""
    out = []
    for value, found in zip(texts, stretches, strict=True):
        text, parts, done, removed, runs = value.as_py() or b"", [], 0, 0, 0
        if found.is_valid and len(found):
            starts = found.values.field("start").to_numpy(zero_copy_only=False)
            stops = found.values.field("stop").to_numpy(zero_copy_only=False)
            order = np.argsort(starts, kind="stable")
            starts, reach = starts[order], np.maximum.accumulate(stops[order])
            new = np.append(True, starts[1:] > reach[:-1])
            lows = starts[new].tolist()
            highs = reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)].tolist()
            for low, high in zip(lows, highs, strict=True):
                low, high = min(low, len(text)), min(high, len(text))
                if low < high:
                    parts.append(text[done:low])
                    done, removed, runs = high, removed + high - low, runs + 1
        out.append({"kept": b"".join([*parts, text[done:]]), "n_removed": removed, "n_spans": runs})
    return pa.array(out, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def remove_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` bytes, ``n_removed`` and ``n_spans`` of every row."""
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    cut = F.arrow_udf(cut_texts, "struct<kept:binary,n_removed:long,n_spans:long>")
    texts = documents.select(F.col(doc_id).alias("id"), content.alias("text"))
    stretches = staged(removed_stretches(texts), "repeated-stretches")
    by_id = stretches.groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("stretches"))
    return (
        texts.join(by_id, "id", "left")
        .select(F.col("id").alias("doc_id"), F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "stretches").alias("cut"))
        .select("doc_id", "n_bytes", "cut.*")
    )
