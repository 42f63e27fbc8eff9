"""Packing, ranked search and spelling variants against brute-force versions.

All texts below are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from swipeflow.llm import lexical_search, packing, spelling_variants

SYLLABLES = "ta ri no el ma sto ña ké ber lin us".split()


def word(rng: random.Random) -> str:
    made = "".join(rng.choice(SYLLABLES) for _ in range(rng.randint(2, 4)))
    if rng.random() < 0.3:
        at = rng.randrange(len(made))
        made = made[:at] + rng.choice(["", "x", "é"]) + made[at + rng.randint(0, 1) :]
    return made.capitalize() if rng.random() < 0.1 else made


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(11)
    some = [rng.choice([" ", ", ", "\n"]).join(word(rng) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    some += [None, "", " .. \n", some[0], some[0], "Ünder_score 17-4 ß", "aaaaaa aaaaaaa " * 3]
    return [*some, " ".join(word(rng) for _ in range(6000)), "<|endoftext|> as text  with   spaces \n\n x"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, "k", 1, 2) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, word string, n int, part int").repartition(5).cache()


def test_packed_pieces_hold_every_token_once(documents, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    pieces = packing.pack(documents, width=64).orderBy("sequence_id", "offset").collect()
    assert [p["sequence_id"] * 64 + p["offset"] for p in pieces] == [0, *np.cumsum([p["length"] for p in pieces])[:-1].tolist()]
    ids = {i: {} for i in range(len(texts))}
    for piece in pieces:
        assert len(piece["ids"]) == 4 * piece["length"] > 0
        assert piece["offset"] + piece["length"] <= 64
        ids[piece["doc_id"]][piece["start"]] = (np.frombuffer(piece["ids"], "<u4").tolist(), piece["doc_tokens"])
    for i, text in enumerate(texts):
        found = [token for _, (part, _) in sorted(ids[i].items()) for token in part]
        assert found == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert {size for _, size in ids[i].values()} == {len(found)}


def test_packing_defined_cases(documents):
    assert packing.pack(documents.limit(0)).count() == 0
    twice = documents.where("doc_id = 3").union(documents.where("doc_id = 3"))
    once = packing.pack(documents.where("doc_id = 3")).agg(F.sum("length")).first()[0]
    assert packing.pack(twice, width=7).agg(F.sum("length")).first()[0] == 2 * once


def brute_search(texts: dict[int, str | None], query: str | None, top: int) -> list[tuple[int, int]]:
    split = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text: str | None) -> list[str]:
        return split.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = {i: Counter(terms(text)) for i, text in texts.items()}
    n_docs, length = sum(1 for c in counts.values() if c), sum(c.total() for c in counts.values())
    scores = Counter()
    for term in terms(query):
        df = sum(1 for c in counts.values() if term in c)
        weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        for i, c in counts.items():
            if term in c:
                m = 100 - 25 + (25 * c.total() * n_docs) // length
                scores[i] += weight * ((1_000_000_000 * c[term]) // (1000 * c[term] + 12 * m))
    return sorted(((i, s) for i, s in scores.items() if s > 0), key=lambda x: (-x[1], x[0]))[:top]


@pytest.mark.parametrize("few", [1, 40, 5000])
def test_intervals_find_the_best_documents(few, monkeypatch):
    monkeypatch.setattr(lexical_search, "FEW_POSTINGS", few)
    rng = np.random.default_rng(few)
    counts = rng.integers(0, 4, (400, 12)) * (rng.random((400, 12)) < np.linspace(0.02, 0.9, 12))
    doc, term = np.nonzero(counts)
    impact = (counts * np.arange(120, 0, -10))[doc, term]
    postings = lexical_search.Postings(12, doc, term, impact)
    ids = rng.permutation(400)
    for _ in range(30):
        terms = rng.choice(12, rng.integers(1, 9), replace=False)
        times = rng.integers(1, 3, len(terms))
        best = lexical_search.Best(10)
        best.add(np.array([60, 50]), np.array([1000, 1001]))  # from an earlier segment
        lexical_search.search_segment(postings, ids, terms, times, best)
        scores = (counts * np.arange(120, 0, -10))[:, terms] @ times
        expected = sorted([(-60, 1000), (-50, 1001), *((-s, i) for s, i in zip(scores.tolist(), ids.tolist(), strict=True) if s)])
        assert list(zip((-best.scores).tolist(), best.ids.tolist(), strict=True)) == expected[:10]


def test_search_matches_scoring_every_document(spark, documents, texts):
    rng = random.Random(2)
    asked = [" ".join(rng.choices((texts[rng.randrange(300)] or "x").split(), k=12)) for _ in range(12)]
    asked += [None, "", "...", "nowhere", texts[0], "17 17 ß"]
    queries = spark.createDataFrame([(i, q, 0) for i, q in enumerate(asked)], "item_id int, text string, doc_id int")
    found = {}
    for row in lexical_search.search(documents, queries, top=9).collect():
        found.setdefault(row["item_id"], []).append((row["rank"], row["doc_id"], row["score"]))
    for i, query in enumerate(asked):
        expected = brute_search(dict(enumerate(texts)), query, 9)
        assert sorted(found.get(i, [])) == [(rank, *best) for rank, best in enumerate(expected, 1)]


def test_search_of_nothing(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "ta ri")], "item_id long, text string")
    assert lexical_search.search(documents, none).count() == 0
    assert lexical_search.search(documents.limit(0), some).count() == 0


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_match_comparing_all_pairs(spark, documents, texts):
    words = spelling_variants.runs_of_letters(documents).withColumnRenamed("run", "word")
    # Beside the words of the texts, two long ones and a chain of forms.
    added = {"ab" * 60: 9, "ab" * 60 + "b": 3, "lanter": 3, "lantern": 7, "lanternz": 15}
    extra = spark.createDataFrame([(None, w) for w, n in added.items() for _ in range(n)], "doc_id long, word string")
    counted = spelling_variants.frequent_words(words.union(extra))
    found = {r["word"]: r for r in spelling_variants.group_variants(counted).collect()}
    runs = [run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in runs)
    counts = {w: n for w, n in {**counts, **added}.items() if len(w) >= 5 and n >= 3}
    assert {w: r["n"] for w, r in found.items()} == counts
    forms = {}
    for own, n in counts.items():
        around = sorted((-m, other) for other, m in counts.items() if near(own, other))
        forms[own] = around[0][1] if around and -around[0][0] >= 2 * n else None
        assert (found[own]["n_near"], found[own]["form"]) == (len(around), forms[own])
        assert found[own]["form_n"] == (counts[forms[own]] if forms[own] else None)
    for own in counts:
        root = own
        while forms[root]:
            root = forms[root]
        assert found[own]["root"] == root
    assert found["lanter"]["root"] == "lanternz"


def test_spelling_variants_of_nothing(documents):
    words = spelling_variants.runs_of_letters(documents.limit(0)).withColumnRenamed("run", "word")
    assert spelling_variants.group_variants(spelling_variants.frequent_words(words)).count() == 0
