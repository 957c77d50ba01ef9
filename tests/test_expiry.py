from pathlib import Path

import pytest

from logweir.jobs.expiry import TrafficArchive, expire_records
from logweir.storage.record_store import RecordStore
from tests.builders import access_records, record
from tests.compare import assert_same_rows

SECONDS_PER_DAY = 86_400


def test_interrupted_expiry_resumes_without_archiving_twice_and_deletes_expired_files(
    spark, warehouse, monkeypatch
):
    def raise_os_error(*args, **kwargs):
        raise OSError("stopped")

    store = warehouse.record_store()
    archive = TrafficArchive(warehouse.archive)
    records = [
        *(record(second=day * SECONDS_PER_DAY) for day in range(3)),
        record(log_date="2023-02-30"),
    ]
    store.append(access_records(spark, records))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(RecordStore, "replace", raise_os_error)
        expire_records(store, archive, retained_dates=2)
    assert store.read().count() == 4

    store.append(access_records(spark, records))
    expire_records(store, archive, retained_dates=2)
    assert_same_rows(archive.read(), [("2023-05-01", 200, 2, 200)])
    store.append(access_records(spark, records[:1]))
    expire_records(store, archive, retained_dates=2)

    assert_same_rows(archive.read(), [("2023-05-01", 200, 3, 300)])
    expected_dates = ["2023-02-30", "2023-05-02", "2023-05-03"]
    assert_same_rows(
        store.read().groupBy("log_date").count(), [(date, 2) for date in expected_dates]
    )
    assert (
        sorted(
            file.parent.name[-10:] for file in Path(store.path.uri).rglob("*.parquet")
        )
        == expected_dates
    )
