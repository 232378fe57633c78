import re

from llm_rows import SCHEMA, odd_documents
from pyspark.sql import functions as F

from dockledger.llm.decontamination import drop_contaminated, find_contamination, split_words
from dockledger.llm.quality import keep_good
from dockledger.llm.simhash import drop_near_duplicates

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_words_follow_their_pattern():
    text = "".join(map(chr, range(0x250))) + "É 東京 a1_b2"
    assert [w.decode() for w in split_words(text.encode())] == words_of(text)


def test_hits_match_a_plain_search(spark):
    rows = odd_documents(1)
    items = [(i, " ".join((t or "").split()[a:a + n])) for i, (_, t, *_) in enumerate(rows) for a, n in [(i % 7, 3 + i)]] + [(100, None), (101, "!?"), (None, "one")]
    expected = {}
    for doc_id, text, *_ in rows:
        words, hit, found = words_of(text), set(), set()
        for item, passage in items:
            own = words_of(passage)
            size = min(13, len(own))
            windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own and item is not None else set()
            for at in range(len(words)):
                if tuple(words[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found.add(str(item))
        expected[doc_id] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    documents, benchmark = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    for limits in ({}, {"block_bytes": 2000}):
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in find_contamination(documents, benchmark, **limits).collect()}
        assert got == expected
    assert any(v[3] for v in expected.values()) and not all(v[3] for v in expected.values())


def test_near_matches_allow_moved_words(spark):
    benchmark = spark.createDataFrame([(1, "alpha beta gamma delta epsilon")], "item_id int, text string")
    texts = {1: "so alpha beta gamma delta epsilon", 2: "alpha beta then gamma delta epsilon", 3: "alpha x x x x beta gamma delta epsilon"}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r["items"], r.near_items) for r in find_contamination(documents, benchmark).collect()}
    assert got == {1: (["1"], ["1"]), 2: ([], ["1"]), 3: ([], [])}


def test_near_matches_stay_within_a_document(spark):
    benchmark = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id int, text string")
    texts = {1: "alpha beta gamma", 2: "delta epsilon", 3: "alpha beta then gamma delta", 4: "x", 5: "beta alpha gamma delta"}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in find_contamination(documents, benchmark).collect() if r.near_items} == {3, 5}


def test_dropping_documents_keeps_columns_of_any_name(spark):
    documents = spark.createDataFrame([(1, "alpha beta", 1, 2, 3), (2, "other words", 1, 2, 3), (None, None, 1, 2, 3)],
                                      "doc_id long, text string, bad_id int, copy_id int, known_id int")
    benchmark = spark.createDataFrame([(1, "alpha beta")], "item_id int, text string")
    left = drop_contaminated(documents, benchmark)
    assert left.columns == documents.columns and {r.doc_id for r in left.collect()} == {2, None}
    assert drop_near_duplicates(documents).count() == 3
    assert keep_good(documents.withColumn("lang", F.lit("en")), documents.limit(0), documents.limit(0)).count() == 3


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(5, "a b"), (5, "a b")], "doc_id long, text string")
    empty = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(none, empty).count() == 0
    assert [(r.doc_id, r.n_words, r.n_hit, r.contaminated) for r in find_contamination(some, empty).collect()] == [(5, 2, 0, False)] * 2
