"""Byte-level BPE encoding and decoding with a bitmap rank queue.

A text is split by a fixed pattern, and each piece is merged by itself: always
the neighbouring pair of lowest rank, the leftmost among equals.  The pairs
wait in buckets by rank, each holding positions of a linked list of tokens.  A
bitmap marks the buckets in use, so the next ranks are at the lowest set bit;
entries whose pair has changed since are skipped.  A turn merges all pairs of
one rank in a piece, so a piece of a million letters is no problem.

Words repeat, so each worker keeps the ids of recent ones in a bounded table,
and the new pieces of neighbouring texts are merged through one queue.
Documents are handled inside Arrow batches, without a shuffle.

Defined results: a null text counts as empty and has no ids; special tokens in
a text are ordinary text; every text decodes to exactly its UTF-8 bytes.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How texts are split before merging, as published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PATTERN)
#: Latin letters below U+0250; the same pattern for texts without other letters or numbers runs
#: on the standard engine, which is twice as fast.
LATIN = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
SPLIT_COMMON = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{LATIN}]+| ?[0-9]+| ?[^\s0-9{LATIN}]+|\s+(?!\S)|\s+")
UNCOMMON = re.compile(rf"[^\t-\r -~\xa0-\xb1´-¸»¿×÷{LATIN}]")
PLAIN_SPACE = re.compile(r"(?<=\S) (?=\S)")
REMEMBERED_BYTES = 1 << 24
#: Texts are encoded in groups of about so many bytes.
GROUP_BYTES = 1 << 22
IDS_AT_ONCE = 1 << 16
#: Room for an id; the last one stands for no token.
ID_BITS = 20
NO_TOKEN = (1 << ID_BITS) - 1
#: Neighbouring ranks that share a bucket.
NODE = 256


class RankQueue:
    """Positions waiting by merge rank, in buckets of neighbouring ranks; a bitmap marks the buckets in use."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.used = 0

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Queue positions under their ranks; those with a negative rank have no pair."""
        waiting = ranks >= 0
        if not waiting.any():
            return
        positions, nodes = positions[waiting], ranks[waiting] // NODE
        order = np.argsort(nodes, kind="stable")
        positions, nodes = positions[order], nodes[order]
        starts = np.flatnonzero(np.diff(nodes, prepend=-1)).tolist()
        for node, start, end in zip(nodes[starts].tolist(), starts, [*starts[1:], len(nodes)], strict=True):
            self.buckets.setdefault(node, []).append(positions[start:end])
            self.used |= 1 << node

    def lowest(self) -> tuple[int, np.ndarray]:
        """Take out the bucket of the lowest ranks: its number and its positions, ascending, each once."""
        node = (self.used & -self.used).bit_length() - 1
        self.used &= self.used - 1
        positions = np.sort(np.concatenate(self.buckets.pop(node)))
        return node, positions[np.diff(positions, prepend=-1) > 0]


class Merger:
    """Merges pieces into token ids by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if max(ranks.values()) >= NO_TOKEN:
            raise ValueError(f"a vocabulary may have {NO_TOKEN} ranks at most")
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.byte_pairs = np.array([[ranks.get(bytes([a, b]), -1) for b in range(256)] for a in range(256)], np.int64)
        #: Ranks of two neighbouring tokens, by both ids in one number, ascending.
        pairs = {
            left << ID_BITS | right: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[pair] for pair in self.pairs.tolist()], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of token ids, -1 where two tokens make no token."""
        wanted = left << ID_BITS | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.pair_ranks[at], -1)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of each piece.

        All pieces share one queue.  They lie in one buffer with a byte between
        them, which stands for no token, so no pair crosses it.  Each turn takes
        the bucket of the lowest ranks and merges, in every piece with a pair
        there, the pairs of that piece's lowest rank; pieces don't touch each
        other, so their turns may coincide.
        """
        data = b"\0".join(pieces) + b"\0"
        n = len(data)
        sizes = np.array([len(piece) + 1 for piece in pieces])
        ends = np.cumsum(sizes) - 1
        piece_of = np.repeat(np.arange(len(pieces)), sizes)
        values = np.frombuffer(data, np.uint8)
        ids = np.append(self.bytes[values], NO_TOKEN)
        ids[ends] = NO_TOKEN
        # Linked list of tokens: where the next one starts, and where the one before does.
        after, before = np.minimum(np.arange(1, n + 2), n), np.arange(-1, n)
        whole = np.ones(n, np.bool_)
        whole[ends] = False
        pair_rank = np.append(self.byte_pairs[values[:-1], values[1:]], [-1, -1])
        pair_rank[ends] = pair_rank[ends - 1] = -1
        queue = RankQueue()
        queue.add(np.arange(n), pair_rank[:n])
        while queue.used:
            node, waiting = queue.lowest()
            ranks = pair_rank[waiting]
            fresh = ranks // NODE == node  # other pairs have changed since
            waiting, ranks = waiting[fresh], ranks[fresh]
            if not len(waiting):
                continue
            owner = piece_of[waiting]
            first_of_piece = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(ranks, first_of_piece)
            now = ranks == np.repeat(lowest, np.diff(first_of_piece, append=len(owner)))
            queue.add(waiting[~now], ranks[~now])
            first, rank = waiting[now], ranks[now]
            if len(first) > len(first_of_piece):
                again = np.diff(owner[now]) == 0
                several = np.append(again, False) | np.append(False, again)
                chosen = np.ones(len(first), np.bool_)
                chosen[several] = self.in_turn(first[several], rank[several], owner[now][several], ids, after, before)
                queue.add(first[~chosen], rank[~chosen])
                first, rank = first[chosen], rank[chosen]
            gone = after[first]
            second = after[gone]
            after[first], before[second] = second, first
            ids[first], whole[gone], pair_rank[gone] = rank, False, -1
            # The merged tokens make new pairs with their neighbours.
            changed = np.concatenate([first, before[first]])
            pair_rank[changed] = new_ranks = self.rank(ids[changed], ids[after[changed]])
            queue.add(changed, new_ranks)
        packed = ids[:n][whole].astype("<u4").tobytes()
        bounds = [0, *(4 * np.cumsum(whole)[ends]).tolist()]
        return [packed[start:end] for start, end in pairwise(bounds)]

    def in_turn(
        self, first: np.ndarray, rank: np.ndarray, owner: np.ndarray, ids: np.ndarray, after: np.ndarray, before: np.ndarray
    ) -> np.ndarray:
        """Which pairs of one rank a piece can merge at once with the result of merging them from left to right.

        Of overlapping pairs every second one goes.  Where a merged token could
        make a pair of lower rank, which would come before the next of these,
        only the leftmost pair of the piece goes.
        """
        place = np.arange(len(first))
        linked = np.append(False, after[first[:-1]] == first[1:])
        chain_start = np.maximum.accumulate(np.where(linked, 0, place))
        chosen = (place - chain_start) % 2 == 0
        follower = ids[after[after[first]]]
        made = np.stack([self.rank(rank, follower), self.rank(ids[before[first]], rank), self.rank(rank, rank)])
        lower = ((made >= 0) & (made < rank)).any(axis=0)
        if lower.any():
            leftmost = np.diff(owner, prepend=-1) != 0
            chosen &= leftmost | ~np.isin(owner, owner[lower])
        return chosen


class Numbers(dict):
    """Numbers keys in the order they are first looked up."""

    def __missing__(self, key: str | bytes) -> int:
        self[key] = number = len(self)
        return number


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places of all elements of the stretches given by start and size, stretch by stretch."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class Known:
    """Token ids of numbered strings, in one array."""

    def __init__(self) -> None:
        self.numbers = Numbers()
        self.ids, self.sizes, self.starts = np.empty(0, "<u4"), np.empty(0, np.int64), np.empty(0, np.int64)

    def number(self, keys: Sequence[str | bytes]) -> np.ndarray:
        return np.fromiter(map(self.numbers.__getitem__, keys), np.int32, len(keys))

    def new(self) -> list[str | bytes]:
        """The strings numbered since ids were last added."""
        return list(islice(self.numbers, len(self.sizes), None))

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Add the ids of the new strings, given one after the other with the number of each."""
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def look_up(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of numbered strings one after the other, and how many each has."""
        sizes = self.sizes[numbers]
        return self.ids[spans(self.starts[numbers], sizes)], sizes


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of neighbouring runs of values, given the length of each run."""
    totals = np.append(0, np.cumsum(values))
    ends = np.cumsum(counts)
    return totals[ends] - totals[ends - counts]


def split(text: str) -> list[str]:
    """The pieces of a text."""
    return (SPLIT if UNCOMMON.search(text) else SPLIT_COMMON).findall(text)


class Codec:
    """Encodes texts to packed little-endian 32-bit ids, and back to bytes.

    No piece crosses a space that starts one, so texts are first cut at their
    spaces into words, and only new words are split by the pattern.  The ids of
    words and pieces are remembered until they hold too many bytes.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.merger = Merger(ranks)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_sizes = np.array([len(token) for token in tokens])
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        #: A ``str`` follows a space, which belongs to it; ``bytes`` stand for themselves.
        self.words, self.pieces, self.held = Known(), Known(), 0
        #: Whether a word has white space at its start or end, or is empty.
        self.blank_start, self.blank_end = np.empty(0, np.bool_), np.empty(0, np.bool_)

    def forget(self, numbers: np.ndarray) -> None:
        """Remember only the words of these numbers."""
        kept = np.unique(numbers)
        names = list(self.words.numbers)
        names = [names[number] for number in kept.tolist()]
        ids, sizes = self.words.look_up(kept)
        self.words, self.pieces, self.held = Known(), Known(), sum(map(len, names))
        self.words.number(names)
        self.words.add(ids, sizes)
        self.blank_start, self.blank_end = self.blank_start[kept], self.blank_end[kept]

    def learn(self) -> None:
        """Find the ids of new words, and of the new pieces in them."""
        new = self.words.new()
        if not new:
            return
        self.blank_start = np.append(self.blank_start, [not word or word[:1].isspace() for word in new])
        self.blank_end = np.append(self.blank_end, [not word or word[-1:].isspace() for word in new])
        words = [" " + word if isinstance(word, str) else word.decode() for word in new]
        # Letters alone are one piece, with or without the space.
        parts = [(word,) if name.isalpha() else split(word) for name, word in zip(new, words, strict=True)]
        numbers = self.pieces.number(list(chain.from_iterable(parts)))
        contents = [piece.encode() for piece in self.pieces.new()]
        ids = [None if rank is None else rank.to_bytes(4, "little") for rank in map(self.ranks.get, contents)]
        unknown = [place for place, packed in enumerate(ids) if packed is None]
        if unknown:
            for place, packed in zip(unknown, self.merger.merge([contents[place] for place in unknown]), strict=True):
                ids[place] = packed
        self.pieces.add(np.frombuffer(b"".join(ids), "<u4"), np.fromiter(map(len, ids), np.int64, len(ids)) // 4)
        found, sizes = self.pieces.look_up(numbers)
        self.words.add(found, sums(sizes, np.fromiter(map(len, parts), np.int64, len(parts))))
        self.held += sum(map(len, words)) + sum(map(len, contents))

    def encode_some(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some texts one after the other, and how many each has."""
        cut = pc.split_pattern(texts, " ")
        coded = pc.dictionary_encode(cut.flatten())
        word, ends = coded.indices.to_numpy(), np.cumsum(pc.list_value_length(cut).to_numpy())
        names = coded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.diff(ends, prepend=0)
        opening = ends - counts
        numbers = self.words.number(names)[word]
        numbers[opening] = self.words.number([name.encode() for name in names[word[opening]]])
        self.learn()
        # White space on both sides of a space: the pattern must see the whole text.
        unclear = np.append(False, self.blank_end[numbers[:-1]] & self.blank_start[numbers[1:]])
        unclear[opening] = False
        if unclear.any():
            runs = np.split(numbers, ends[:-1])
            for place in np.unique(np.searchsorted(ends, np.flatnonzero(unclear), side="right")).tolist():
                runs[place] = self.words.number([piece.encode() for piece in split(texts[place].as_py())])
            numbers, counts = np.concatenate(runs), np.array([len(run) for run in runs])
            self.learn()
        ids, sizes = self.words.look_up(numbers)
        if self.held > REMEMBERED_BYTES:
            self.forget(numbers)
        return ids, sums(sizes, counts)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Packed ids of each text; neighbouring texts are encoded together, very long ones in parts."""
        texts = pc.fill_null(texts, "")
        sizes = pc.binary_length(texts).to_numpy()
        parts_of = np.ones(len(texts), np.int64)
        if len(texts) and sizes.max() > GROUP_BYTES:
            parts = [in_parts(text) for text in texts.to_pylist()]
            parts_of = np.array([len(some) for some in parts])
            texts = pa.array(list(chain.from_iterable(parts)), pa.string())
            sizes = pc.binary_length(texts).to_numpy()
        group = np.cumsum(sizes) // GROUP_BYTES
        starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
        found = [self.encode_some(texts[start:end]) for start, end in pairwise([*starts, len(texts)])]
        ids = np.concatenate([np.empty(0, "<u4"), *(some for some, _ in found)])
        counts = sums(np.concatenate([np.empty(0, np.int64), *(some for _, some in found)]), parts_of)
        offsets = np.append(0, 4 * np.cumsum(counts))
        if offsets[-1] >= 1 << 31:
            raise ValueError("too much text in one batch: lower spark.sql.execution.arrow.maxRecordsPerBatch")
        return pa.Array.from_buffers(
            pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)]
        )

    def decode(self, ids: bytes) -> bytes:
        parts = []
        for at in range(0, len(ids), 4 * IDS_AT_ONCE):
            some = np.frombuffer(ids[at : at + 4 * IDS_AT_ONCE], "<u4")
            parts.append(self.token_bytes[spans(self.token_starts[some], self.token_sizes[some])].tobytes())
        return b"".join(parts)


def in_parts(text: str) -> list[str]:
    """A text cut where a space has no white space beside it, after every ``GROUP_BYTES // 4`` characters at least."""
    cuts = [0]
    while found := PLAIN_SPACE.search(text, cuts[-1] + GROUP_BYTES // 4):
        cuts.append(found.start())
    return [text[start:end] for start, end in pairwise([*cuts, len(text)])]


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a rank file: lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return Codec(ranks)


def rank_file(folder: str | None, name: str) -> str:
    """Path of a rank file on this machine; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded(text: Column, folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return codec(rank_file(folder, name)).encode(texts)

    return encode(text)


def decoded(ids: Column, folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> Column:
    """UTF-8 bytes of a column of packed token ids; none for null."""

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        own = codec(rank_file(folder, name))
        return pa.array([own.decode(value.as_py() or b"") for value in packed], pa.binary())

    return decode(ids)
