"""Token counts under a unigram vocabulary, without building the tokens.

A piece vocabulary with scores segments a text into the pieces of highest
total score.  Only the number of pieces is wanted, so the search carries the
best score and its piece count to every character position.  An Aho-Corasick
automaton lists all vocabulary matches in one pass.  As no piece crosses from
a word into the next one's leading space marks, words are counted one by one
and recent words are remembered, in a bounded table.

Ties follow the published tokenizer: scores are added in single precision, and
among equal scores the piece that starts first wins.  The count is that of the
best segmentation, as the tokenizer library's n-best search ranks it first.  A character that no
piece covers costs more than any piece and counts as its UTF-8 bytes.

Defined results: null and empty texts have no tokens; spaces count as written.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
REMEMBERED_WORDS = 250_000
LONG_WORD = 64
UNKNOWN_PENALTY = 10.0


class WordCounts(dict):
    """Piece count of words, computed on first use; forgotten when too many."""

    def __init__(self, scores: dict[str, float]) -> None:
        super().__init__()
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError("a piece of this vocabulary spans two words")
        self.matches = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.matches.add_word(piece, (len(piece), np.float32(score)))
        self.matches.make_automaton()
        self.single = {piece for piece in scores if len(piece) == 1}
        self.unknown = np.float32(min(scores.values()) - UNKNOWN_PENALTY)

    def __missing__(self, word: str) -> int:
        count = self.count(word)
        if len(word) <= LONG_WORD:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count

    def count(self, word: str) -> int:
        best: list = [np.float32(0)] + [None] * len(word)
        pieces = [0] * (len(word) + 1)

        def close_unknown(end: int) -> None:
            """Offer the character before ``end`` as unknown, after all its pieces."""
            if word[end - 1] not in self.single:
                score = best[end - 1] + self.unknown
                if best[end] is None or score > best[end]:
                    best[end], pieces[end] = score, pieces[end - 1] + len(word[end - 1].encode())

        done = 0
        for last, (length, worth) in self.matches.iter(word):  # by end, longest first
            while done < last:
                done += 1
                close_unknown(done)
            score = best[last + 1 - length] + worth
            if best[last + 1] is None or score > best[last + 1]:
                best[last + 1], pieces[last + 1] = score, pieces[last + 1 - length] + 1
        while done < len(word):
            done += 1
            close_unknown(done)
        return pieces[-1]


@lru_cache(maxsize=2)
def word_counts(path: str) -> WordCounts:
    """Counts under the ordinary pieces of a model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ordinary = [
        i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    return WordCounts({model.id_to_piece(i): model.get_score(i) for i in ordinary})


def count_tokens(text: str, counts: WordCounts) -> int:
    return sum(map(counts.__getitem__, WORD.findall(SPACE + text.replace(" ", SPACE)))) if text else 0


def token_count(text: Column, folder: str | None = None, name: str = "piece_bpe_32k.model") -> Column:
    """Number of tokens of a text column; the folder defaults to ``TOKENIZER_DIR``."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        own = word_counts(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
        return pa.array([count_tokens(value.as_py() or "", own) for value in texts], pa.int64())

    return count(text)
