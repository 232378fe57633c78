import random
from hashlib import sha256

from llm_rows import SCHEMA, odd_documents

from dockledger.llm import substrings
from dockledger.llm.substrings import remove_repeats


def plain(rows, size):
    """Remember every string seen so far."""
    seen, result = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if data[i:i + size] in seen:
                gone[i:i + size] = b"\1" * size
            seen.add(data[i:i + size])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        result[doc_id] = (len(data), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), sha256(kept).hexdigest())
    return result


def test_repeats_match_a_plain_search(spark, monkeypatch):
    pick = random.Random(8)
    rows = odd_documents(7, 80)
    base = rows[8][1]
    for i in range(60):  # cut and changed copies, shifted against each other, and periodic texts
        a, b = sorted(pick.sample(range(3000), 2))
        rows.append((100 + i, ("x" * (i % 5) + base[a:b] + pick.choice(["!", "", "é"]) + base[b:b + 99 + i % 3]), None, None, None))
        rows.append((200 + i, "ab " * (i * 3) + pick.choice(["", "c"]) + "ab " * i, None, None, None))
    pick.shuffle(rows)
    expected = plain(rows, 100)

    def found(documents):
        return {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), r.kept_sha256) for r in remove_repeats(documents).collect()}

    assert found(spark.createDataFrame(rows, SCHEMA).repartition(7)) == expected
    assert sum(v[1] for v in expected.values()) > 10_000


def test_long_texts_are_read_in_pieces():
    hasher = substrings.Hasher(1)
    text = bytes(random.Random(9).choices(b"abc", k=substrings.PIECE_BYTES + 500))
    pieces = [(at, *substrings.find_runs(data, hasher, 100)) for at, data in substrings._pieces(text, 100)]
    assert [at for at, *_ in pieces] == [0, substrings.PIECE_BYTES]
    assert sum(size.sum() for _, _, size, *_ in pieces) == len(text) - 99


def test_odd_tables(spark):
    line = "0123456789" * 10
    rows = [(None, line), (None, line), (1, line), (2, line + "z"), (3, None), (0, line[1:] + "ab"), (0, line[1:] + "ab")]
    got = [(r.doc_id, r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(got, key=str) == sorted([(None, 100, [], line.encode())] * 2 + [(1, 100, [], line.encode()), (2, 101, [(0, 100)], b"z"), (3, 0, [], b"")] + [(0, 101, [], (line[1:] + "ab").encode())] * 2, key=str)
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
