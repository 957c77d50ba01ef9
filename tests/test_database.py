from datetime import date

import pytest

from logweir.schemas import RUN_TABLE_SCHEMAS
from logweir.sources.database import publish_runs
from tests.builders import make_df, run
from tests.compare import collect_rows


class FakeDatabase:
    """In-memory database that raises ``OSError`` on further writes once it holds ``capacity`` rows."""

    def __init__(self, spark, capacity: int):
        self.spark = spark
        self.capacity = capacity
        self.tables = {}

    def read(self, table):
        return make_df(self.spark, self.tables[table], table)

    def append(self, table, df):
        stored_rows = self.tables.setdefault(table, [])
        for row in collect_rows(df):
            if sum(map(len, self.tables.values())) == self.capacity:
                raise OSError("stopped")
            stored_rows.append(row)


def test_publish_retry_completes_partial_write(spark):
    run_ids = ["a", "a", "b", "unfinished"]
    traffic_rows = [
        (row_id, run_id, "spark", "q1", date(2022, 1, 1), 200, 1, 1)
        for row_id, run_id in enumerate(run_ids)
    ]
    rows_by_table = {
        "etl_runs": [run("a"), run("b")],
        "run_daily_traffic": traffic_rows,
    }
    tables = {
        name: make_df(spark, rows_by_table.get(name, []), name)
        for name in RUN_TABLE_SCHEMAS
    }
    database = FakeDatabase(spark, capacity=3)
    with pytest.raises(OSError):
        publish_runs(tables, database)

    database.capacity = 100
    assert publish_runs(tables, database) == dict.fromkeys(RUN_TABLE_SCHEMAS, 0) | {
        "run_daily_traffic": 2
    }
    assert sorted(database.tables["run_daily_traffic"]) == traffic_rows[:3]
    assert list(database.tables) == list(RUN_TABLE_SCHEMAS)
