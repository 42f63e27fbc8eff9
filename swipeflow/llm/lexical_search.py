"""Ranked lexical search: the best documents for each of many queries.

A document scores the sum of its weighted term frequencies over a query's
terms, see ``search``.  The work has three steps:

1. One pass over the texts keeps, of each document, its length and how often it
   holds each term that any query uses.  This table is written once; the
   collection's totals and the terms' document counts come from it.
2. Every task takes its documents in segments and builds one posting list per
   term, in document order, with a sparse table that gives the highest impact
   in any stretch of the list.  A query starts with the whole segment as one
   interval.  The interval with the highest bound, the sum of its terms' range
   maxima, is next: it is split at the document of the highest impact, which is
   scored, and both halves get bounds of their own.  Intervals with few
   postings left are scored whole.  The search ends when no bound reaches the
   lowest of the best documents so far, which carry over to later segments.
3. The tasks' best documents are ranked per query, in two steps, so that no task
   ranks what all of them found.

Queries are taken in blocks of ``BLOCK``, so a worker holds one block's terms and
best documents at most.  All documents are searched; nothing is approximated.

Defined results: null texts and texts without terms are never found; a query
without terms finds nothing; equal scores rank by ascending ``doc_id``; repeated
documents are each ranked; queries that share an id are answered as one row each
under that id; empty tables give no rows.  ``doc_id`` must be a whole number.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipeflow.llm.common import staged

#: Queries searched in one pass.
BLOCK = 5_000
#: Postings of a segment, about; a single document is never split.
SEGMENT_POSTINGS = 1 << 20
#: An interval with so few postings is scored whole.
FEW_POSTINGS = 1 << 13
#: Bytes of text taken apart at once.
TEXT_BYTES = 1 << 23
#: Tasks' results are first ranked in so many groups.
RANK_GROUPS = 64

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
#: The same on UTF-8 bytes: ASCII other than letters and digits becomes a space.
FOLD = np.array(
    [b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)


def terms(text: str | None) -> list[str]:
    """Letters, digits and non-ASCII characters in runs, A-Z in lower case."""
    return TERM.findall((text or "").translate(LOWER))


def folded(texts: pa.Array) -> pa.Array:
    """Texts with single-byte separators turned into spaces and A-Z in lower case."""
    texts = pa.concat_arrays([pc.fill_null(texts, "")])
    _, offsets, data = texts.buffers()
    if data is None:
        return texts
    return pa.Array.from_buffers(texts.type, len(texts), [None, offsets, pa.py_buffer(FOLD[np.frombuffer(data, np.uint8)])], 0, texts.offset)


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text, and (text, term, count) of those in the vocabulary."""
    cut = pc.split_pattern(folded(texts), " ")
    coded = pc.dictionary_encode(cut.flatten())
    words = coded.indices.to_numpy()
    text_of = np.repeat(np.arange(len(texts)), pc.list_value_length(cut).to_numpy())
    real = (pc.binary_length(coded.dictionary).to_numpy() > 0)[words]
    known = pc.fill_null(pc.index_in(coded.dictionary, vocabulary), -1).to_numpy()[words]
    wanted = known >= 0
    pairs, counts = np.unique(text_of[wanted] * len(vocabulary) + known[wanted], return_counts=True)
    lengths = np.bincount(text_of[real], minlength=len(texts))
    return lengths, pairs // max(1, len(vocabulary)), pairs % max(1, len(vocabulary)), counts


def forward_index(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``doc_id``, its number of terms ``n``, and arrays of the ``terms`` of the vocabulary in it with their ``counts``."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary, pa.string())
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
            group = np.cumsum(sizes, dtype=np.int64) // TEXT_BYTES
            starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(sizes)], strict=True):
                some = batch.slice(start, end - start)
                lengths, text, term, count = count_terms(some.column("text"), known)
                offsets = pa.array(np.searchsorted(text, np.arange(len(some) + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v.astype(np.int32))) for v in (term, count)]
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id").cast(pa.int64()), pa.array(lengths.astype(np.int64)), *lists], ["doc_id", "n", "terms", "counts"]
                )

    return documents.select("doc_id", "text").mapInArrow(
        index, "doc_id long, n long, terms array<int>, counts array<int>"
    )


class Postings:
    """Posting lists of a segment, one after the other, with range-maximum tables."""

    def __init__(self, n_terms: int, doc: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        order = np.lexsort((doc, term))
        self.doc, self.impact = doc[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 1))
        #: Place of each posting by term and document, ascending.
        self.span = int(doc.max()) + 1 if len(doc) else 1
        self.keys = term[order].astype(np.int64) * self.span + self.doc
        #: Level k holds the place of the highest impact in the 2**k postings from each place on.
        self.levels = [np.arange(len(doc), dtype=np.int32)]
        longest = int(np.diff(self.starts).max()) if n_terms else 0
        while 2 << (len(self.levels) - 1) <= longest:
            below, step = self.levels[-1], 1 << (len(self.levels) - 1)
            left, right = below[:-step], below[step:]
            self.levels.append(np.where(self.impact[left] >= self.impact[right], left, right))

    def highest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Place of the highest impact in each non-empty stretch."""
        found = np.empty(len(start), np.int64)
        level = np.frexp(end - start)[1] - 1
        for k in np.unique(level).tolist():
            at = level == k
            left, right = self.levels[k][start[at]], self.levels[k][end[at] - (1 << k)]
            found[at] = np.where(self.impact[left] >= self.impact[right], left, right)
        return found


class Best:
    """The highest-scoring documents of a query so far."""

    def __init__(self, top: int) -> None:
        self.top, self.scores, self.ids = top, np.empty(0, np.int64), np.empty(0, np.int64)

    def least(self) -> int:
        """The score that a document needs at least."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        enough = scores >= self.least()
        if enough.any():
            scores, ids = np.append(self.scores, scores[enough]), np.append(self.ids, ids[enough])
            order = np.lexsort((ids, -scores))[: self.top]
            self.scores, self.ids = scores[order], ids[order]


def search_segment(postings: Postings, ids: np.ndarray, term: np.ndarray, times: np.ndarray, best: Best) -> None:
    """Add the segment's best documents for a query, given by its distinct terms and how often it holds each."""
    waiting, n = [], 0

    def wait(start: np.ndarray, end: np.ndarray, term: np.ndarray, times: np.ndarray) -> None:
        nonlocal n
        some = end > start
        if some.any():
            start, end, term, times = start[some], end[some], term[some], times[some]
            highest = postings.highest(start, end)
            bounds = times * postings.impact[highest]
            if bounds.sum() >= best.least():
                heappush(waiting, (-int(bounds.sum()), n, start, end, term, times, int(highest[bounds.argmax()])))
                n += 1

    wait(postings.starts[term], postings.starts[term + 1], term, times)
    while waiting:
        bound, _, start, end, term, times, highest = heappop(waiting)
        if -bound < best.least():
            return
        sizes = end - start
        if sizes.sum() <= FEW_POSTINGS:
            ends = np.cumsum(sizes)
            places = np.repeat(start - ends + sizes, sizes) + np.arange(ends[-1])
            docs = postings.doc[places]
            first = int(docs.min())
            # Sums stay below 2**53, so floating point holds them exactly.
            scores = np.bincount(docs - first, np.repeat(times, sizes) * postings.impact[places]).astype(np.int64)
            best.add(scores, ids[first : first + len(scores)])
            continue
        middle = int(postings.doc[highest])
        cut = np.searchsorted(postings.keys, term * postings.span + middle)
        here = (cut < end) & (postings.doc[np.minimum(cut, len(postings.doc) - 1)] == middle)
        best.add(np.array([(times[here] * postings.impact[cut[here]]).sum()]), ids[middle : middle + 1])
        wait(start, cut, term, times)
        wait(cut + here, end, term, times)


def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Batches of the forward index, cut and collected to segments."""
    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch.column("terms")).to_numpy(), dtype=np.int64)
        group = ends // SEGMENT_POSTINGS
        starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(ends)], strict=True):
            some = int(ends[end - 1] - (ends[start - 1] if start else 0))
            if held and size + some > SEGMENT_POSTINGS:
                yield held
                held, size = [], 0
            held.append(batch.slice(start, end - start))
            size += some
    if held:
        yield held


def search_block(
    documents: DataFrame, queries: list[tuple[int, str | None]], top: int
) -> DataFrame:
    """``query`` (its number), ``doc_id`` and ``score`` of the best documents for one block of queries."""
    wanted = [(number, Counter(terms(text))) for number, text in queries]
    vocabulary = sorted(set().union(*(counts for _, counts in wanted)))
    numbers = {term: number for number, term in enumerate(vocabulary)}
    index = staged(forward_index(documents, vocabulary), "forward-index")
    n_docs, length = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row per term of the block.
    found_in = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array(
        [int(1000 * np.log((2 * n_docs + 2) / (2 * found_in.get(number, 0) + 1))) for number in range(len(vocabulary))], np.int64
    )
    asked = [
        (number, np.array([numbers[term] for term in counts], np.int64), np.array(list(counts.values()), np.int64))
        for number, counts in wanted
        if counts
    ]

    def search_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in asked]
        for segment in segments(batches):
            table = pa.Table.from_batches(segment)
            ids, n = table["doc_id"].to_numpy(), table["n"].to_numpy()
            sizes = pc.list_value_length(table["terms"]).to_numpy()
            term, count = (pc.list_flatten(table[name]).to_numpy().astype(np.int64) for name in ("terms", "counts"))
            norm = 100 - 25 + (25 * n * n_docs) // max(1, length)
            impact = weights[term] * ((1_000_000_000 * count) // (1000 * count + 12 * np.repeat(norm, sizes)))
            postings = Postings(len(vocabulary), np.repeat(np.arange(len(ids)), sizes), term, impact)
            for (_, query_terms, times), found in zip(asked, best, strict=True):
                search_segment(postings, ids, query_terms, times, found)
        group = TaskContext.get().partitionId() % RANK_GROUPS
        for (number, _, _), found in zip(asked, best, strict=True):
            n_found = len(found.ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n_found, number)), pa.array(found.ids), pa.array(found.scores), pa.array(np.full(n_found, group))],
                ["query", "doc_id", "score", "rank_group"],
            )

    return index.mapInArrow(search_task, "query long, doc_id long, score long, rank_group long")


def search(documents: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents with a positive score for each query: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    With N documents that hold a term, L terms in all, n in a document, and df
    documents holding a term, a term weighs ``floor(1000 * ln((2N+2)/(2df+1)))``.
    It counts with ``10**9 * tf div (1000 * tf + 12 * m)`` for its tf occurrences
    in a document, where ``m = 75 + 25 * n * N div L`` grows with its length.
    ``queries`` has the columns ``item_id`` and ``text``.
    """
    spark = documents.sparkSession
    kind = queries.schema["item_id"].dataType.simpleString()
    blocks = [
        (search_block(documents, [(n, row["text"]) for n, row in block], top), [(n, row["item_id"]) for n, row in block])
        for block in batched(enumerate(queries.select("item_id", "text").toLocalIterator()), BLOCK)
    ]
    ranked = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    best_first = [F.desc("score"), "doc_id"]
    for number, (found, names) in enumerate(blocks):
        within = Window.partitionBy("query", "rank_group").orderBy(*best_first)
        leading = found.withColumn("rank", F.row_number().over(within)).where(F.col("rank") <= top)
        overall = Window.partitionBy("query").orderBy(*best_first)
        named = spark.createDataFrame(names, f"query long, item_id {kind}")
        block = (
            leading.withColumn("rank", F.row_number().over(overall))
            .where(F.col("rank") <= top)
            .join(named, "query")
            .select("item_id", "rank", "doc_id", "score")
        )
        ranked = ranked.unionByName(block) if number else block
    return ranked
