"""Packing documents into token sequences of one length: concatenate and cut.

All documents, each followed by an end token, form one long row of tokens that
is cut every ``width`` tokens.  Only the last sequence is shorter, so there is
next to no padding.  Where each document lies follows from sums:

1. Every task encodes its documents and notes the tokens before each of them
   in its own part; the encoded table is written once.
2. One number per part, its total, gives each part its global offset.
3. Each document is cut where its global place crosses a multiple of
   ``width``; every cut piece is one row, the record of a boundary.

No document moves between tasks, and a long document is cut like any other.

Defined results: a null or empty text has the end token alone; repeated rows
are packed as often as they occur; an empty table gives no rows.  Other columns
of the input are ignored.  Special tokens in a text are ordinary text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipeflow.llm import byte_bpe
from swipeflow.llm.common import staged

#: Bytes of one packed id.
ID_BYTES = 4


def numbered(
    batches: Iterator[pa.RecordBatch], encode: Callable[[pa.Array], pa.Array], end: bytes
) -> Iterator[pa.RecordBatch]:
    """Encoded documents of one task, with the task's number and the tokens before each document in it."""
    part, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        ids = pc.binary_join_element_wise(encode(batch.column("text")), end, b"")
        sizes = pc.binary_length(ids).to_numpy().astype(np.int64) // ID_BYTES
        ends = before + np.cumsum(sizes)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), ids, pa.array(np.full(len(ids), part)), pa.array(ends - sizes), pa.array(sizes)],
            ["doc_id", "ids", "part", "before", "doc_tokens"],
        )
        before = int(ends[-1]) if len(ends) else before


def encode_documents(
    documents: DataFrame, end_token: int, folder: str | None = None, name: str = "byte_bpe_50k.tiktoken"
) -> DataFrame:
    """``doc_id``, packed ``ids`` with the end token, ``part``, tokens ``before`` the document in its part, ``doc_tokens``."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_bpe.codec(byte_bpe.rank_file(folder, name))
        return numbered(batches, codec.encode, end_token.to_bytes(ID_BYTES, "little"))

    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, ids binary, part long, before long, doc_tokens long"
    )


def part_offsets(encoded: DataFrame) -> DataFrame:
    """Tokens before each ``part`` of the encoded documents: a running sum over one row per part."""
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("part_start"))


def cut(ids: Column, place: Column, size: Column, width: int) -> Column:
    """Pieces of a document of ``size`` tokens that starts at the global ``place``."""

    def piece(sequence: Column) -> Column:
        start = F.greatest(sequence * width, place)
        length = F.least((sequence + 1) * width, place + size) - start
        return F.struct(
            (start - place).alias("start"),
            length.alias("length"),
            F.substring(ids, ((start - place) * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")).alias("ids"),
            sequence.alias("sequence_id"),
            (start % width).alias("offset"),
        )

    last = place + size - 1
    return F.transform(F.sequence(*[((at - at % width) / width).cast("long") for at in (place, last)]), piece)


def pack(documents: DataFrame, width: int = 2048, end_token: int = 1, **tokenizer: str) -> DataFrame:
    """One row per piece of a document, with its packed token ids and its place in a sequence.

    ``doc_id``, ``start`` (the document's tokens before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.  ``tokenizer`` may name the ``folder`` and
    ``name`` of a rank file.
    """
    encoded = staged(encode_documents(documents, end_token, **tokenizer), "encoded-documents")
    pieces = cut(F.col("ids"), F.col("part_start") + F.col("before"), F.col("doc_tokens"), width)
    # Two numbers per task of the first pass: small enough to send everywhere, so that no ids are shuffled.
    placed = encoded.join(F.broadcast(part_offsets(encoded)), "part").select("doc_id", "doc_tokens", F.explode(pieces).alias("piece"))
    return placed.select("doc_id", "piece.start", "piece.length", "piece.ids", "doc_tokens", "piece.sequence_id", "piece.offset")
