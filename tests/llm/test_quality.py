import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from llm_rows import SCHEMA, odd_documents
from pyspark.sql import functions as F

from dockledger.llm.jobs import abusive_documents, trusted_documents
from dockledger.llm.quality import abuse_marks, discounts, gains_by_group, ngram_counts, order_gains, probabilities, score_quality, split_letters, symbols, word_pairs


def test_symbols_fold_digits_white_space_and_repeats():
    assert symbols(b" ab  ab\nab 12 7").tobytes() == b"\x02\x02 ab\x01\x01 00 0\x03"
    assert symbols(None).tobytes() == b"\x02\x02\x03"


def test_probabilities_of_all_followers_sum_to_one(spark):
    counts = Counter()
    for _, text, *_ in odd_documents():
        counts.update(dict(zip(*(x.tolist() for x in ngram_counts((text or "").encode())))))
    table = spark.createDataFrame(list(counts.items()), "gram int, n long")
    contexts = [next(iter(counts)) >> 8, 0x6161, 0x7A7A]
    wanted = spark.createDataFrame([(c << 8 | b,) for c in contexts for b in range(256)], "gram int")
    found = probabilities(table, wanted).collect()
    assert len(found) == 256 * 3 and min(r.p for r in found) > 0
    for c in contexts:
        assert sum(r.p for r in found if r.gram >> 8 == c) == pytest.approx(1)


def test_discounts_follow_the_counts_of_counts(spark):
    counts = spark.createDataFrame([(i, n) for i, n in enumerate([1] * 40 + [2] * 16 + [3] * 8 + [4] * 4)], "gram int, n long")
    y = 40 / (40 + 2 * 16)
    assert discounts(counts) == pytest.approx([1 - 2 * y * 16 / 40, 2 - 3 * y * 8 / 16, 3 - 4 * y * 4 / 8])
    assert discounts(counts.limit(0)) == [0.5, 1.0, 1.5]


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    seen = labels.filter("doc_id % 2 = 0")
    scores = score_quality(documents, trusted_documents(seen), abusive_documents(seen))
    held_out = (scores.join(labels.filter("doc_id % 2 = 1"), "doc_id").withColumn("fluent", F.expr("excess <= greatest(limit, 0)"))
                .groupBy("quality", "toxic", "fluent", "accepted").count().collect())

    def n(**wanted):
        return sum(r["count"] for r in held_out if all(r[k] == v for k, v in wanted.items()))

    assert n(quality=1, fluent=False) <= 0.002 * n(quality=1, fluent=True)
    assert n(quality=0, fluent=True) <= 0.05 * n(quality=0, fluent=False)
    assert n(quality=1, toxic=0, accepted=False) <= 0.005 * n(quality=1, toxic=0)
    assert n(toxic=1, accepted=True) <= 0.15 * n(toxic=1)


def test_ordinary_words_in_random_order_are_rejected(spark):
    # Made-up prose: each word is followed by one of three others.
    pick = random.Random(1)
    words = ["".join(pick.choices("aeioulnrst", k=pick.randint(2, 7))) for _ in range(300)]
    after = {word: pick.sample(words, 3) for word in words}

    def prose(n):
        text = [pick.choice(words)]
        while len(text) < n:
            text.append(pick.choice(after[text[-1]]))
        return text

    rows = [(i, " ".join(prose(pick.randint(100, 300))), "en") for i in range(400)]
    rows += [(1000 + i, " ".join(pick.sample(text := prose(200), len(text))), "en") for i in range(50)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = score_quality(documents, documents.filter("doc_id < 300").select("doc_id")).collect()
    assert sum(r.accepted for r in got if r.doc_id < 1000) >= 398
    assert not any(r.accepted for r in got if r.doc_id >= 1000), [(r.excess, r.limit) for r in got if r.doc_id >= 1000][:5]


def test_words_that_mark_abuse(spark):
    # Made-up texts; "vile" stands for an insult.
    rows = [(i, f"{'abcdef'[i] * 5} vile, VILE thing" if i < 6 else "a thing of note", "en") for i in range(20)]
    rows += [(20, "vile " + "thing " * 400, "en"), (21, "So vile!", None), (22, None, "en"), (22, "", "en"), (None, "vile", "en")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    good, bad = documents.filter("doc_id between 6 and 19"), documents.filter("doc_id < 6")
    assert [r.word for r in abuse_marks(documents, good, bad).collect()] == ["vile"]
    got = {r.doc_id: r for r in score_quality(documents, good, bad, tolerance=1e3).collect()}
    assert {i for i, r in got.items() if not r.accepted} == {*range(6), 21}
    assert got[0].abuse == 0.5 and 0 < got[20].abuse < 0.006


def test_copies_add_no_evidence_of_abuse(spark):
    # Made-up texts; "vile" stands for an insult.
    copied = "Vile Marlow sold the harbour ledger to a rival clerk before noon and blamed the night watch for it"
    rows = [(i, copied) for i in range(30)] + [(30, copied)] * 9 + [(40 + i, f"{c * 4} vile {c * 3} harbour {c * 6}") for i, c in enumerate("abcdefg")]
    rows += [(60 + i, f"{c * 5} harbour {c * 2} quay {c * 7}") for i, c in enumerate("hk")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    good, bad = documents.filter("doc_id >= 60"), documents.filter("doc_id < 60")
    assert [r.word for r in abuse_marks(documents, good, bad).collect()] == ["vile"]
    assert abuse_marks(documents, good, documents.filter("doc_id <= 30")).collect() == []


def test_odd_rows_and_languages_without_trusted_text(spark):
    rows = odd_documents()
    documents = spark.createDataFrame(rows + [rows[5], (None, "x", "de", None, None), (900, "§§ ## §§", "xx", None, None)], SCHEMA)
    trusted = documents.filter("lang = 'de'").select("doc_id")
    got = score_quality(documents, trusted).collect()
    assert len(got) == len(rows) + 3
    assert all(r.accepted for r in got if r.lang != "de") and all(r.perplexity > 1 for r in got)
    assert score_quality(documents.limit(0), trusted).count() == 0
    assert all(r.accepted for r in score_quality(documents, trusted.limit(0)).collect())


def test_word_pairs_of_each_text():
    texts = pa.array(["The cat, the cat", None, "", "1 2", "THE CAT - the cat!", "Été"])
    pairs, text_of = word_pairs(texts)
    assert [text_of.tolist().count(i) for i in range(6)] == [5, 0, 0, 0, 5, 2]
    assert pairs[:5].tolist() == pairs[5:10].tolist() and len({*pairs[:5].tolist()}) == 4
    other, _ = word_pairs(texts, other_half=True)
    assert {*(pairs ^ other).tolist()} == {1 << 32 | 1}
    assert all(len(found) == 0 for found in word_pairs(texts[:0]))


def test_only_letters_are_left_of_words():
    texts = pa.array(["skipped", "It's 2\u00a0cafés—ÉTÉ, x²y_z", None, "مرحبا، १२ 漢字。"])[1:]
    assert [[w for w in words if w] for words in split_letters(texts).to_pylist()] == [["it", "s", "cafés", "été", "x", "y", "z"], [], ["مرحبا", "漢字"]]


def test_rare_and_frequent_pairs_are_looked_up_alike(spark):
    # Made-up texts.
    rows = [(i, f"the {a} cat sat on the {b} mat", i % 3 > 0) for i, (a, b) in enumerate((a, b) for a in "bcdefg" for b in "hijklm")]
    texts = spark.createDataFrame([*rows, (99, None, True)], "row long, text string, good boolean")
    found = [{r.row: round(r.gain, 3) for r in order_gains(texts, frequent_pairs=n).collect() if r.gain} for n in (1, 20, 4_000_000)]
    assert found[0] == found[1] == found[2] != {}
    packed = order_gains(texts, frequent_pairs=1, group_pairs=7).collect()
    assert {r.row: round(r.gain, 3) for r in packed if r.gain} == found[0]


def test_packed_pairs_find_their_gains():
    def packed(*values):
        return np.array(values, np.int64).tobytes()

    rows = [(1, 5, 0.5, None, None), (1, -3, 2.0, None, None), (1, None, None, packed(5, 4, -3, 5), packed(70, 70, 71, 71)), (2, None, None, packed(5), packed(70)),
            (3, 6, 1.0, None, None), (4, 9, 4.0, None, None), (4, None, None, packed(9, 6), packed(72, 72))]
    schema = pa.schema([("slot", pa.int64()), ("key", pa.int64()), ("gain", pa.float32()), ("keys", pa.binary()), ("rows", pa.binary())])
    batch = pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for size in (1, 2, 7):  # groups may begin and end anywhere in a batch
        found = [row for part in gains_by_group(batch.slice(i, size) for i in range(0, 7, size)) for row in part.to_pylist()]
        assert found == [{"row": 70, "gain": 0.5}, {"row": 71, "gain": 2.5}, {"row": 72, "gain": 4.0}]
