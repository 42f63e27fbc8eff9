"""Text operators against brute-force versions, on small tables built here.

All texts, addresses, card numbers and accounts below are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from swipeflow.llm import (
    byte_bpe,
    decontamination,
    main_content,
    pii,
    quality_classifier,
    quality_rules,
    repeated_text,
    simhash,
    token_counts,
    url_filters,
)

WORDS = "the of river stone Éclair under blue 17 house walks slowly night tree paper lamp road salt".split()
#: Columns whose names operators also use for their own work.
CLASH = ", kept string, row string, words string, key string, code string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    shared = sentence(rng, 30)
    some = [sentence(rng, rng.randint(1, 80)) for _ in range(25)]
    some += [some[0], some[0], some[1] + " tail", shared, "x " + shared + " y", shared[20:] + sentence(rng, 20)]
    some += [None, "", " \n\t ", "ab" * 500, sentence(rng, 3000), "line one\nline one\nline two"]
    # A passage of an earlier text, twice in the same new surroundings.
    return [*some, 2 * (sentence(rng, 20) + shared[40:140] + sentence(rng, 20))]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, "en" if i % 3 else None, "a", 0, "k", "r", "w", "y", "c") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long" + CLASH)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, 1, 0) for i in range(20)] + [(None, 1, 0)], "doc_id long, quality int, toxic int")


def test_quality_measures_match_a_plain_count(documents, labels, texts):
    found = {r["row"]["doc_id"]: r for r in quality_rules.judge(documents, labels).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = [tuple(words[s : s + 5]) for s in range(len(words) - 4)]
        repeated = {s + k for s, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert (found[i]["n_words"], found[i]["n_repeat_words"]) == (len(words), len(repeated))
        assert found[i]["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    kept = quality_rules.keep_good_documents(documents, labels)
    assert kept.columns == documents.columns
    assert quality_rules.keep_good_documents(documents.limit(0), labels.limit(0)).count() == 0


def test_binomial_tail_is_exact(spark):
    from math import comb

    cases = [(0, 10), (3, 40), (7, 900), (0, 2000)]
    rows = spark.createDataFrame(cases, "k long, n long")
    got = [r[0] for r in rows.select(quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.01)).collect()]
    expected = [sum(comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1)) for k, n in cases]
    assert got == pytest.approx(expected, rel=1e-9)


def test_strict_cutoffs_need_enough_good_documents(spark):
    rows = [(i, "en", 0.2 if i % 500 else 2.5, False) for i in range(5000)] + [(9000 + i, "fr", 0.1, False) for i in range(50)]
    measured = spark.createDataFrame(rows, "doc_id long, stratum string, strain double, base_failed boolean")
    measured = measured.withColumn("row", F.struct("doc_id"))
    good = measured.select("doc_id", F.lit(1).alias("quality"))
    assert [tuple(r) for r in quality_rules.certified_cutoffs(measured, good).collect()] == [("en", 1.0)]


def test_strata_with_few_labels_are_certified_together(spark):
    sizes = {"en": 3000, "de": 500, "fr": 500, "es": 400}
    rows = [(i, lang, 0.2) for lang, n in sizes.items() for i in range(n)]
    rows += [(i, "en", 2.5) for i in range(200)]  # good documents that a strict cutoff would reject
    measured = spark.createDataFrame(rows, "part long, stratum string, strain double")
    measured = measured.select(
        "stratum", "strain", F.lit(False).alias("base_failed"), F.struct(F.monotonically_increasing_id().alias("doc_id")).alias("row")
    )
    good = measured.select("row.doc_id", F.lit(1).alias("quality"))
    found = {r["stratum"]: r["cutoff"] for r in quality_rules.certified_cutoffs(measured, good).collect()}
    assert found == {"en": 3.0, None: 1.0}


def test_url_rules(spark):
    urls = {
        "http://A.example.org/en/17": ("example.org/en/1", "block"),
        "https://example.org/es/?q=1": ("example.org/es/", "block"),
        "https://shop.com/fr/x#top": ("com/fr/", "allow"),
        "https://badexample.org/es/": ("org/", "allow"),
        "https://example.org": (None, "allow"),
        "no address": (None, "allow"),
        None: (None, "allow"),
    }
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), (None, "/", "block")]
    pages = spark.createDataFrame([(u, "x") for u in urls for _ in range(2)], "url string, host string")
    judged = url_filters.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(judged) == 2 * len(urls)
    assert {r["row"]["url"]: (r["rule"], r["verdict"]) for r in judged} == urls


def test_contaminated_words_match_a_plain_search(spark, documents, texts):
    items = [(0, texts[28]), (1, "river3 stone4"), (2, None), (3, ""), (4, texts[0]), (4, texts[0])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        words = split(text)
        for s in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[s : s + 10]), set()).add(str(item))
    found = {r["doc_id"]: r for r in decontamination.report(documents, benchmark).collect()}
    for i, text in enumerate(texts):
        words, hit, names = split(text), set(), set()
        for window, own in windows.items():
            for s in range(len(words) - len(window) + 1):
                if tuple(words[s : s + len(window)]) == window:
                    hit.update(range(s, s + len(window)))
                    names |= own
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) == (len(words), len(hit), sorted(names))
    clean = decontamination.drop_contaminated(documents, benchmark)
    assert clean.columns == documents.columns
    assert clean.count() == sum(not r["contaminated"] for r in found.values())


def test_personal_data_is_found_and_masked(spark, documents):
    text = "Mail a.b@mail.example.com, card 4111 1111 1111 1111 or 4111111111111112, ip 10.0.0.256, IBAN GB82 WEST 1234 5698 7654 32"
    base, every = pii.all_spans(text)
    assert [(s[2], text[s[0] : s[1]]) for s in base] == [("email", "a.b@mail.example.com"), ("card", "4111 1111 1111 1111")]
    assert every[-1][2] == "iban"
    assert pii.mask(text).startswith("Mail <EMAIL>, card <CARD> or 4111111111111112")
    assert pii.all_spans("0" * 9000 + ".1.1.1")[0][0][2] == "ip"
    masked = pii.redact(documents)
    assert masked.columns == documents.columns
    assert masked.where("text is null").count() == 1


def test_accounts_are_found_beside_other_words():
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    for text in (f"{german} BIC COBADEFFXXX", f"{british} I paid", f"AB12 {german} {british} 7"):
        found = [text[start:end] for start, end, kind in pii.all_spans(text)[1] if kind == "iban"]
        assert found == [account for account in (german, british) if account in text]


def test_secrets_of_any_length_are_masked():
    # A made-up secret, longer than any usual one.
    assert pii.mask("token = " + "a1" * 300 + " end") == "token = <SECRET> end"


def test_bpe_matches_the_library_and_round_trips(documents, texts):
    import tiktoken

    path = byte_bpe.rank_file(None, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = documents.select("doc_id", byte_bpe.encoded(F.col("text")).alias("ids"))
    for row in ids.withColumn("back", byte_bpe.decoded(F.col("ids"))).collect():
        text = texts[row["doc_id"]] or ""
        expected = b"".join(i.to_bytes(4, "little") for i in library.encode_ordinary(text))
        assert (bytes(row["ids"]), bytes(row["back"])) == (expected, text.encode())


def test_last_stage_decodes_its_tokens(spark, documents, texts):
    for row in corpus_pipeline.to_tokens(spark, documents, "").collect():
        assert row["decoded_sha256"] == hashlib.sha256((texts[row["doc_id"]] or "").encode()).hexdigest()


def test_near_duplicate_components(documents, texts):
    found = {r["doc_id"]: r for r in simhash.components(documents, shingle=4).collect()}
    parent = {i: i for i in found}

    def root(i: int) -> int:
        return i if parent[i] == i else root(parent[i])

    for a, b in combinations(sorted(found), 2):
        if ((found[a]["code"] ^ found[b]["code"]) & (2**64 - 1)).bit_count() <= 4:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    assert {i: r["component_id"] for i, r in found.items()} == {i: root(i) for i in found}
    kept = simhash.keep_one_per_group(documents, shingle=4)
    assert {r["doc_id"] for r in kept.collect()} == {root(i) for i in found}


def test_large_groups_are_searched_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)
    rng = random.Random(3)
    codes = {0} | {sum(1 << b for b in rng.sample(range(40), rng.randint(1, 3))) for _ in range(60)}
    codes |= {rng.getrandbits(62) for _ in range(40)}
    rows = spark.createDataFrame([(c, i) for i, c in enumerate(sorted(codes))], "code long, id long")
    roots = {r["high"]: r["low"] for r in simhash.smallest_reachable(simhash.close_links(rows, 4)).collect()}
    close = {i for i, c in enumerate(sorted(codes)) if c.bit_count() <= 3}
    assert {i for i in roots if roots[i] == 0} == close - {0}


def test_fingerprints_do_not_pass_through_the_driver(spark):
    codes = spark.range(50).selectExpr("id AS code", "id")
    assert "Broadcast" not in simhash.close_links(codes, 4)._jdf.queryExecution().executedPlan().toString()


def test_repeated_bytes_match_a_plain_search(documents, texts):
    found = {r["doc_id"]: r for r in repeated_text.remove_repeats(documents).collect()}
    first: dict[bytes, int] = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        for s in range(len(data) - 49):
            first.setdefault(data[s : s + 50], i)
        gone = {s + k for s in range(len(data) - 49) if first[data[s : s + 50]] < i for k in range(50)}
        runs = sum(s - 1 not in gone for s in gone)
        assert (found[i]["n_removed"], found[i]["n_spans"]) == (len(gone), runs)
        assert bytes(found[i]["kept"]) == bytes(b for s, b in enumerate(data) if s not in gone)


def test_token_counts_are_those_of_the_best_segmentation():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1  # the same pieces, segmented by total score
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    counts = token_counts.word_counts(path)
    for word in ["the", "lanterns", "Éclair", "中x", "aaaa", "un-\nbroken", "\U0001f600"]:
        assert token_counts.count_tokens(word, counts) == len(library.nbest_encode_as_pieces(word, 2)[0])
    assert token_counts.count_tokens("", counts) == 0


def test_main_text_of_unseen_layouts():
    rng, trees, right = random.Random(11), main_content.trained(), 0
    for _ in range(60):
        page = main_content.Page(main_content.invented_page(rng))
        kept = main_content.kept_blocks(page.parent, trees.log_odds(main_content.features(page)))
        right += kept[1:] == [mark != "0" for mark in page.marked[1:]]
    assert right >= 54
    page = main_content.Page("<nav><a href=x>Home</a></nav><article><p>A &amp; b\n c<p>d<script>e</script></article><footer>f</footer>")
    assert main_content.article_text(page, trees.log_odds(main_content.features(page))) == "A & b c d"
    head = "<html><head><meta charset=utf-8><title>t</title><style>s</style>"
    for start in ("<body>", "", "</head><body>"):
        page = main_content.Page(head + start + "<article><p>A, b.<p>c</article></body></html>")
        assert main_content.article_text(page, trees.log_odds(main_content.features(page))) == "A, b. c"


def test_co_trained_scores_separate_held_out_documents(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, 40) if i % 4 else "#$% " * 40 + sentence(rng, 9), "en", f"s{i % 3}") for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int")
    found = {r["doc_id"]: r["kept"] for r in quality_classifier.score(documents, labels).collect()}
    assert sum(found[i] == (i % 4 > 0) for i in range(200, 400)) >= 195
    assert all(r["kept"] for r in quality_classifier.score(documents, labels.limit(0)).collect())


def test_classifier_tells_texts_apart_by_their_words(spark):
    # Texts made up for the test: good and bad ones have words of the same lengths and share their metadata.
    rng = random.Random(3)
    good, bad = "river stone under night paper".split(), "casino bonus prize click lucky".split()
    rows = [(i, " ".join(rng.choices(good if i % 3 else bad, k=4) + rng.choices("about there which those".split(), k=6))) for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit("web")})
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)], "doc_id long, quality int")
    found = {r["doc_id"]: r["content_score"] for r in quality_classifier.score(documents, labels).collect()}
    assert sum((found[i] >= 0.5) == (i % 3 > 0) for i in range(150, 300)) >= 145


def test_pages_with_stray_tags_titles_and_open_comments(spark):
    article = "<article><p>" + "The bridge opened in May, and many people came. " * 12 + "</p></article>"
    pages = {
        "title": f"<title>Only a title</title><body>{article}",
        "comment": f"<body>{article}<!-- oops <p>never shown",
        "script": f"<body><script>x = '<!--'</script>{article}",
        "stray": f"<body>{'<b>' * 50_000}{'</i>' * 50_000}{article}",
        "null": None,
    }
    rows = spark.createDataFrame(list(pages.items()), "name string, html string")
    began = time.monotonic()
    found = dict(rows.select("name", main_content.main_text(F.col("html"))).collect())
    assert time.monotonic() - began < 60
    text = ("The bridge opened in May, and many people came. " * 12).strip()
    assert found == {name: text if html else "" for name, html in pages.items()}


def test_url_rules_on_a_host_of_many_labels(spark):
    host = "a." * 50_000 + "example.org"
    pages = spark.createDataFrame([(f"http://{host}/es/1",), (f"http://{host}/x",)], "url string")
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/es/", "block")], "host string, path string, verdict string")
    began = time.monotonic()
    judged = url_filters.judge_urls(pages, rules).select("path", "rule").collect()
    assert time.monotonic() - began < 30
    assert dict(judged) == {"/es/1": "example.org/es/", "/x": "org/"}
