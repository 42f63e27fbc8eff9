"""Grouping of spelling variants: words that differ by one letter.

The words of all texts are counted.  Each word, closed by a terminator, then
gives all its rotations.  Two words that differ by one replaced letter have
rotations that agree up to that letter, if it stands last; if one word has a
letter more, its rotation without that letter is a whole rotation of the other.
So each word is filed under its whole rotations and under those that skip their
last letter.  Grouping by rotation brings all neighbours together, and a group
holds one word per letter of the alphabet and one more at most.  In a group each
member gets the number of its neighbours and the best one; nothing is written
for single pairs.

A word's ``form`` is its most frequent neighbour, if that is at least twice as
frequent; the ``root`` follows forms to the last, in jumps that double.

Defined results: null texts have no words; repeated rows count each time; empty
tables give no rows.  Rotations of words over ``LONG_WORD`` letters are filed by
their digest, so memory stays in proportion to the word; the time for one word
still grows with the square of its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipeflow.llm.common import staged

LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LONG_WORD = 64
MARK = "$"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else unchanged."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def runs_of_letters(documents: DataFrame, min_letters: int = 1) -> DataFrame:
    """``doc_id`` and ``run``: each run of at least so many letters in the texts, A-Z in lower case."""
    runs = F.split(F.coalesce("text", F.lit("")), f"[^{LETTERS}]+")
    long_enough = documents.select("doc_id", F.explode(runs).alias("run")).where(F.char_length("run") >= min_letters)
    return long_enough.select("doc_id", lower_ascii(F.col("run")).alias("run"))


def frequent_words(words: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and its count ``n``, for all but short and rare words."""
    counted = words.groupBy("word").agg(F.count("*").alias("n"))
    return counted.where((F.col("n") >= min_count) & (F.char_length("word") >= min_letters))


def filed_rotations(words: DataFrame) -> DataFrame:
    """One row per rotation of each word: its ``key``, the ``word``, ``n``, ``whole`` and ``shorter``.

    ``whole`` marks whole rotations; ``shorter`` marks skipped letters that leave
    a word of their own, which is once in a run of equal letters.
    """
    word, size = F.col("word"), F.char_length("word")

    def key(after: Column, before: Column) -> Column:
        rotation = F.concat(after, F.lit(MARK), before)
        return F.when(size > LONG_WORD, F.md5(rotation)).otherwise(rotation)

    def skipping(at: Column) -> Column:
        before = F.substring(word, F.lit(1), at - 1)
        letter, previous = F.substring(word, at, F.lit(1)), F.substring(word, at - 1, F.lit(1))
        return F.struct(
            key(F.substring(word, at + 1, size), before).alias("key"),
            F.lit(False).alias("whole"),
            ((at == 1) | (letter != previous)).alias("shorter"),
        )

    def whole(at: Column) -> Column:
        return F.struct(
            key(F.substring(word, at, size), F.substring(word, F.lit(1), at - 1)).alias("key"),
            F.lit(True).alias("whole"),
            F.lit(True).alias("shorter"),
        )

    rotations = F.concat(
        F.transform(F.sequence(F.lit(1), size), skipping), F.transform(F.sequence(F.lit(1), size + 1), whole)
    )
    return words.select("word", "n", F.inline(rotations))


def neighbours(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and its best neighbour ``near``, for words that have any.

    ``near`` is (``rarity``, ``word``): the negative count first, so the least is
    the most frequent and, among equals, the first by its letters.
    """
    filed = filed_rotations(words).select("key", "whole", "shorter", (-F.col("n")).alias("rarity"), "word")
    # Sorted by rotation, those with a skipped letter first and the most frequent first among them.
    in_turn = Window.partitionBy("key").orderBy("whole", "rarity", "word")
    group = in_turn.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own, whole, shorter = F.struct("rarity", "word"), F.col("whole"), F.col("shorter")
    scanned = filed.select(
        "word",
        "whole",
        "shorter",
        F.row_number().over(in_turn).alias("place"),
        F.count_if(~whole).over(group).alias("n_skipping"),
        F.count_if(~whole & shorter).over(group).alias("n_shorter"),
        F.first(own).over(group).alias("first"),
        F.lead(F.when(~whole, own)).over(in_turn).alias("next"),
        F.first(F.when(~whole & shorter, own), ignorenulls=True).over(group).alias("first_shorter"),
        F.last(F.when(whole, own)).over(group).alias("left_whole"),
    ).where((F.col("n_skipping") > 1) | (F.col("n_skipping") == 1) & F.col("left_whole").isNotNull())
    # Two words that skip a letter each replace it; one that skips may also leave the word of the whole rotation.
    other = F.when(F.col("place") == 1, F.col("next")).otherwise(F.col("first"))
    left = F.when(shorter, F.col("left_whole"))
    judged = scanned.select(
        "word",
        F.when(whole, F.col("n_shorter"))
        .otherwise(F.col("n_skipping") - 1 + left.isNotNull().cast("long"))
        .alias("n_near"),
        F.when(whole, F.col("first_shorter")).otherwise(F.array_min(F.array(other, left))).alias("near"),
    )
    return judged.where("n_near > 0").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for all words with a form: the end of the chain of forms.

    Counts at least double from form to form, so chains are short, and each pass
    doubles the jumps.
    """
    jumps = staged(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        further = jumps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = staged(jumps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        jumps = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return jumps


def group_variants(words: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of counted words."""
    words = staged(words, "words")
    near = neighbours(words).select("word", "n_near", F.col("near.word").alias("near"), (-F.col("near.rarity")).alias("near_n"))
    is_form = F.col("near_n") >= 2 * F.col("n")
    judged = staged(
        words.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("near_n")).alias("form_n"),
        ),
        "words-with-neighbours",
    )
    rooted = judged.join(roots(judged.where("form IS NOT NULL")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
