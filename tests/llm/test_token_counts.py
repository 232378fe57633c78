import math
import random

from llm_rows import SCHEMA, odd_documents

from dockledger.llm.token_counts import SPACE, count_pieces, count_tokens, piece_endings, piece_scores


def plain_count(word, scores):
    """Try every spelling."""
    floor = min(scores.values()) - 10

    def spell(rest):
        if not rest:
            return 0.0, 0
        options = [(scores[rest[:n]] + s, c + 1) for n in range(1, len(rest) + 1) if rest[:n] in scores for s, c in [spell(rest[n:])]]
        n_bytes = len(rest[0].encode())
        s, c = spell(rest[1:])
        return max([*options, (n_bytes * floor + s, c + n_bytes)], key=lambda x: x[0])

    return spell(SPACE + word)[1]


def test_counts_match_trying_every_spelling():
    pick = random.Random(5)
    pieces = {"".join(pick.choices("abc" + SPACE, k=n)) for n in (1, 2, 3, 4) for _ in range(12)} | {"a", "é"}
    scores = {p: math.log(pick.random()) for p in sorted(pieces)}
    words = ["", "a", "é", "東", *("".join(pick.choices("abcé", k=pick.randint(1, 9))) for _ in range(200))]
    assert count_pieces(words, scores) == {w: plain_count(w, scores) for w in words}


def test_documents_are_summed_over_their_words(spark):
    scores, rows = piece_scores(), odd_documents(4)
    endings = piece_endings(scores)
    expected = {i: sum(count_pieces([w], scores, endings)[w] for w in t.split(" ")) if t else 0 for i, t, *_ in rows}
    for known in (10, 1_000_000):
        assert {r.doc_id: r.n_tokens for r in count_tokens(spark.createDataFrame(rows, SCHEMA), known_words=known).collect()} == expected
    assert expected[0] == expected[1] == 0 < expected[3]
