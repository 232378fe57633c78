import random
import re

import numpy as np
import pytest
import xxhash
from llm_rows import SCHEMA, odd_documents

from dockledger.llm.components import component_roots
from dockledger.llm.simhash import drop_near_duplicates, find_near_duplicates, linked_groups


def plain_fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict, distance=4) -> dict:
    root = {i: i for i in prints}
    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= distance and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return root


@pytest.mark.parametrize("chunk", [3, 4096])
def test_groups_match_a_plain_search(spark, chunk):
    rows = odd_documents(2)
    pick = random.Random(3)
    for i in range(60):  # near copies of a long text
        words = rows[8][1].split()
        for _ in range(i):
            words[pick.randrange(len(words))] = "new"
        rows.append((500 + i, " ".join(words), "en", "a", 0))
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in find_near_duplicates(spark.createDataFrame(rows, SCHEMA), chunk=chunk).collect()}
    assert got == {i: (prints[i], root) for i, root in plain_components(prints).items()}


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_bit_planes_find_all_links(distance):
    pick = random.Random(distance)
    prints = [pick.getrandbits(64) for _ in range(5)]
    prints += [p ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 9))) for p in prints * 30]
    expected = plain_components(dict(enumerate(prints)), distance)
    got = {i: i for i in range(len(prints))}
    for group in linked_groups(np.array(prints, np.uint64), distance):
        got |= dict.fromkeys(group, min(group))
    assert got == expected


def test_component_roots_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    got = {r.node: r.root for r in component_roots(spark.createDataFrame(edges, "node long, other long")).collect()}
    assert got == {i: 1 for i in range(2, 61)} | {101: 100}


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "same text here now"), (1, "Same text here now"), (2, "another thing"), (2, "another thing"), (None, "another thing"), (None, "alone")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, drop_near_duplicates(documents).collect()), key=str) == [(1, rows[1][1]), (2, rows[2][1]), (2, rows[2][1]), (None, "alone"), (None, "another thing")]
    assert drop_near_duplicates(documents.limit(0)).count() == 0
