import pyarrow as pa

from dockledger.config import saved


def test_stored_tables_hand_python_tasks_few_rows_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    got = [r.n for r in saved(spark.range(0, 5000, 1, 1).mapInArrow(sizes, "n long"), "batch-sizes").collect()]
    assert sum(got) == 5000 and max(got) <= 1000
