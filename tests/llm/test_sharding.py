from collections import Counter

from llm_rows import SCHEMA, odd_documents

from dockledger.llm.sharding import assign_shards, fill_slots

NAMES = [f"s{i}" for i in range(7)]


def test_slots_are_even_and_mostly_stay_when_a_shard_goes():
    before, after = fill_slots(NAMES, 1009), fill_slots(NAMES[:-1], 1009)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 6) < 0.2 * 1009
    assert fill_slots(["only"], 2) == [0, 0]


def test_every_row_gets_a_stable_shard(spark):
    rows = odd_documents()
    documents = spark.createDataFrame(rows + [rows[5], (None, "a", None, None, None), (None, None, None, None, None)], SCHEMA).selectExpr("*", "'old' AS Shard", "1 AS slot")
    placed = assign_shards(documents, NAMES, 1009)
    assert placed.columns == [*documents.columns[:-2], "slot", "shard"]
    got = placed.collect()
    assert len(got) == len(rows) + 3 and {r.shard for r in got} <= set(NAMES)
    assert len({(r.doc_id, r.shard) for r in got if r.doc_id is not None}) == len(rows)
    assert sorted(map(str, assign_shards(documents.repartition(5), NAMES, 1009).collect())) == sorted(map(str, got))
    assert assign_shards(documents.limit(0), NAMES).count() == 0
