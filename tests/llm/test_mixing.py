import re
from collections import Counter, defaultdict

import pytest
from llm_rows import SCHEMA, odd_documents

from dockledger.llm.mixing import apportion, draw_mix, plan_mix


def expected_targets(sizes: dict) -> dict:
    """Share by weight; fix those above three times their size; share the rest anew."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    targets, free, rest = {}, set(order), sum(sizes.values())
    while free:
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return targets | share
        targets |= {s: 3.0 * sizes[s] for s in over}
        rest -= sum(3 * sizes[s] for s in over)
        free -= over
    return targets


@pytest.mark.parametrize("shard_words", [500, 1_000_000])
def test_sources_come_near_their_targets(spark, shard_words):
    rows = odd_documents() + [(1000, "tiny source", "en", "z", 0)]
    plan = plan_mix(spark.createDataFrame(rows, SCHEMA), shard_words=shard_words, cell_words=200).collect()
    words = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    source = {r[0]: r[3] for r in rows}
    sizes, taken = defaultdict(int), defaultdict(int)
    for doc_id, n in words.items():
        sizes[source[doc_id]] += n
    targets = expected_targets(sizes)
    assert sorted(r.doc_id for r in plan) == sorted(words)
    for r in plan:
        assert (r.size, r.source, r.source_size) == (words[r.doc_id], source[r.doc_id], sizes[r.source])
        assert r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    shards = -(-sum(sizes.values()) // shard_words)
    for name, target in targets.items():
        assert abs(taken[name] - target) <= 16 * min(shards, -(-sizes[name] // 200)), name


def test_many_small_sources_leave_the_others_their_share(spark):
    rows = [(i, "a b c", None, f"s{i:04d}", 5) for i in range(3000)] + [(9000 + i, "x " * 1000, None, "t", 2000) for i in range(30)]
    taken = defaultdict(int)
    plan = plan_mix(spark.createDataFrame(rows, SCHEMA)).collect()
    for r in plan:
        taken[r.source] += r.taken
    assert all(abs(taken[r.source] - r.target) <= 1 for r in plan)


def test_blocks_go_to_the_highest_quotients(spark):
    shares = {(s, i): (i * 37 + s * 11) % 101 + 0.5 + 1000 * (i == 3) for s in range(6) for i in range(1, 9)}
    cells = spark.createDataFrame([(s, i, float(v)) for (s, i), v in shares.items()], "shard long, source_no int, share double")
    got = {(r.shard, r.source_no): r.quota for r in apportion(cells, 10).collect()}
    for shard in range(6):
        own = {i: v for (s, i), v in shares.items() if s == shard}
        seats = dict.fromkeys(own, 0)
        for _ in range(int(sum(own.values()) / 10 + 0.5)):
            best = max(own, key=lambda i: (own[i] / (2 * seats[i] + 1), -i))
            seats[best] += 1
        assert {i: got[shard, i] for i in own} == seats


def test_documents_are_drawn_whole_and_reruns_agree(spark):
    documents = spark.createDataFrame(odd_documents(), SCHEMA)
    plan = {r.doc_id: r for r in plan_mix(documents, shard_words=500, cell_words=200).collect()}
    assert any(r.taken % r.size for r in plan.values() if r.size), "some documents are planned in part"
    drawn = draw_mix(documents, shard_words=500, cell_words=200)
    assert drawn.columns == documents.columns
    times, whole = Counter(), {r.doc_id: r for r in documents.collect()}
    for r in (rows := drawn.collect()):
        assert r == whole[r.doc_id]
        times[r.doc_id] += 1
    for doc_id, r in plan.items():
        assert abs(times[doc_id] * r.size - r.taken) <= r.size / 2 and times[doc_id] <= 3
    assert sorted(map(str, rows)) == sorted(map(str, draw_mix(documents, shard_words=500, cell_words=200).collect()))


def test_empty_and_wordless_tables(spark):
    assert plan_mix(spark.createDataFrame([], SCHEMA)).collect() == []
    blank = spark.createDataFrame([(1, None, None, None, None), (1, " ", None, "a", None)], SCHEMA)
    assert [(r.doc_id, r.taken) for r in plan_mix(blank).collect()] == [(1, 0), (1, 0)]
    assert draw_mix(blank).count() == 0
