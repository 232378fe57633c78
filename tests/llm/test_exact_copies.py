import re
from collections import defaultdict
from hashlib import sha256

from dockledger.llm.exact_copies import CuckooFilter, find_exact_copies, text_digests, update_index
from llm_rows import SCHEMA, odd_documents


def test_groups_equal_a_plain_grouping_by_text(spark):
    docs = odd_documents(n=150)
    docs += [(i + 500, re.sub(" ", "\t \n", t or ""), None, None, 0) for i, t, *_ in docs[:80]]
    docs += [(900 + i, "one text that half of all documents share", None, None, 0) for i in range(300)]
    docs += [(2000, "a b", None, None, 0), (2001, "a b", None, None, 0), (2002, " a b", None, None, 0)]
    groups = defaultdict(list)
    for i, t, *_ in docs:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    expected = {(i, min(ids), len(ids), i == min(ids), sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    got = find_exact_copies(spark.createDataFrame(docs, SCHEMA).repartition(7)).collect()
    assert len(got) == len(docs) and set(map(tuple, got)) == expected


def test_one_row_stays_of_repeated_rows_and_null_ids(spark):
    rows = [(1, "x", 0), (1, "x", 0), (None, "x", 0), (None, "y", 0), (None, "y", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, live int")
    got = sorted(((r.keep_id, r.group_size, r.kept, r.doc_id) for r in find_exact_copies(docs).collect()), key=str)
    assert got == sorted([(1, 3, True, 1), (1, 3, False, 1), (1, 3, False, None), (None, 2, True, None), (None, 2, False, None)], key=str)
    assert find_exact_copies(docs.limit(0)).collect() == []


def test_removed_documents_leave_the_index(spark):
    docs = spark.createDataFrame([(i, f"text {i % 40}") for i in range(100)], "doc_id long, text string")
    index = update_index(text_digests(docs))
    left = update_index(index, text_digests(docs.filter("doc_id % 40 < 10 OR doc_id > 90")))
    expected = defaultdict(int)
    for i in range(100):
        expected[i % 40] += not (i % 40 < 10 or i > 90)
    assert {r.first_id: r.live for r in left.collect()} == {k: n for k, n in expected.items() if n}


def test_filter_grows_and_shrinks():
    digests = [sha256(str(i).encode()).digest() for i in range(20_000)]
    live = CuckooFilter(2)
    for i, d in enumerate(digests):
        live.insert(d, (False, i, i), 1 + i % 2)
    assert live.buckets >= 5000 and sorted(k[1][1] for k in live.keys()) == list(range(20_000))
    for d in digests[::3]:
        live.delete(d, 1)
    live.delete(b"\0" * 32, 1)
    assert sorted((k[1][1], k[2]) for k in live.keys()) == [(i, 1 + i % 2 - (i % 3 == 0)) for i in range(20_000) if i % 3 or i % 2]
