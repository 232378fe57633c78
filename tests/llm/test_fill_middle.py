import re
from hashlib import sha256

from dockledger.llm.fill_middle import PIECE, SkipList, move_middles, original_text, unit_widths
from llm_rows import SCHEMA, odd_documents


def expected(doc_id, text):
    """The whole rule in plain Python, one unit after the other."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_document_is_cut_by_the_rule_and_can_be_restored(spark):
    texts = ["a<P>b", "<", "<<P", "P><S", "M>", "é", "😀a\r\nb  c", "<S", "\x00a", "İ", *["<P < S> <M"] * 5]
    docs = odd_documents(n=120)
    docs += [(1000 + i, t, None, None, 0) for i, t in enumerate(texts)] + [(None, "no id", None, None, 0), docs[10], docs[10]]
    moved = move_middles(spark.createDataFrame(docs, SCHEMA))
    rows = moved.withColumn("back", original_text(moved.rearranged, moved.form)).collect()
    assert len(rows) == len(docs) and {r.form for r in rows} == {"plain", "psm", "spm"}
    by_id = {d[0]: d[1] for d in docs}
    for r in rows:
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.rearranged) == expected(r.doc_id, by_id[r.doc_id]), r.doc_id
        assert r.back == (by_id[r.doc_id] or "")


def test_columns_of_the_same_name_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text here", "x", 5, 6)], "doc_id long, text string, form string, cuts int, `a.b` int")
    assert move_middles(docs).columns == ["doc_id", "text", "cuts", "a.b", "n_units", "form", "prefix_chars", "middle_chars", "rearranged"]
    assert move_middles(docs).first()["n_units"] == 5
    assert move_middles(docs.limit(0)).collect() == []


def test_units_that_span_pieces():
    for text in ("x" * (2 * PIECE + 5) + " y", "ab " * PIECE, "." * (PIECE - 1) + "ab" + "é", ""):
        widths = unit_widths(text)
        assert widths.tolist() == [len(u) for u in re.findall("[A-Za-z]+|[^A-Za-z]", text)]


def test_every_rank_of_a_skip_list():
    widths = unit_widths("one, two  three é. " * 300)
    units = SkipList(widths)
    assert len(units.lanes) > 2
    assert [units.code_points_before(r) for r in range(len(widths) + 1)] == [0, *widths.cumsum().tolist()]
