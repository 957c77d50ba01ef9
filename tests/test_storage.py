import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from logweir.operators.parsing import malformed_lines
from logweir.storage.files import SharedPath
from logweir.storage.keyed_table import KeyedTable
from logweir.storage.quarantine import Quarantine
from logweir.storage.scratch import (
    CHECKPOINT_SETTING,
    ScratchTable,
    create_scratch_folder,
    scratch_scope,
    materialize_with_cleanup,
)
from logweir.storage.table import Table
from tests.builders import access_records, make_df, make_log_line, log_lines, record
from tests.compare import assert_same_rows, collect_rows


def make_failing_df(spark):
    fail_on_last_row = F.when(F.col("id") < 7, F.col("id")).otherwise(
        F.raise_error("stop")
    )
    return spark.range(8, numPartitions=4).withColumn("id", fail_on_last_row)


def test_write_text_overwrites_file_when_plain_rename_fails(folder, monkeypatch):
    class FailingRenameFileSystem:
        def __init__(self, filesystem):
            self._system = filesystem

        def __getattr__(self, name):
            return (
                (lambda *paths: False)
                if name == "rename"
                else getattr(self._system, name)
            )

    (folder / "note").write_text("first")
    hadoop = SharedPath._hadoop
    monkeypatch.setattr(
        SharedPath,
        "_hadoop",
        lambda path: (FailingRenameFileSystem(hadoop(path)[0]), hadoop(path)[1]),
    )
    (folder / "note").write_text("s\xe9cond")
    assert folder.names() == ["note"] and (folder / "note").read_text() == "s\xe9cond"


def test_named_append_is_idempotent(spark, folder):
    table = Table(folder, "id bigint")
    assert [
        table.append(spark.range(2), name) for name in ("a/b c", "a/b c", "other")
    ] == [2, 0, 2]
    assert Table(folder, "id bigint").read().count() == 4


def test_empty_append_writes_nothing(spark, folder, tmp_path):
    assert Table(folder, "id bigint").append(spark.range(0)) == 0
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, folder, write):
    table = Table(folder, "id bigint")
    table.append(spark.range(1))
    with pytest.raises(Exception, match="stop"):
        write(table, make_failing_df(spark))
    assert collect_rows(table.read()) == [(0,)]


def test_table_can_be_overwritten_with_its_own_rows(spark, folder):
    table = Table(folder, "id bigint")
    table.append(spark.range(3))
    table.replace(table.read().where("id > 1"))
    assert (
        collect_rows(table.read())
        == collect_rows(spark.read.parquet(table.location().uri).select("id"))
        == [(2,)]
    )


def test_files_from_previous_writers_are_preserved(spark, folder, tmp_path):
    Table(folder, "id bigint").append(spark.range(3))
    (tmp_path / "notes.txt").write_text("keep")
    existing_paths = set(tmp_path.rglob("*"))
    table = Table(folder, "id bigint")
    for _ in range(3):
        table.replace(spark.range(1, numPartitions=1))
    assert len(set(tmp_path.rglob("*.parquet")) - existing_paths) == 2
    table.remove_own_writes()
    assert existing_paths <= set(tmp_path.rglob("*"))
    assert table.read().isEmpty()
    assert [version.name for version in table.superseded()] == [
        "v000001",
        "v000002",
        "v000003",
    ]


def test_compaction_merges_files_and_preserves_append_idempotency(spark, folder):
    table = Table(folder, "id bigint")
    for name in "abc":
        table.append(spark.range(4), name)
    table.compact_if_fragmented(most_folders=2)
    assert len(table.read().inputFiles()) == 1 and table.read().count() == 12
    assert table.append(spark.range(4), "b") == 0


def test_compaction_preserves_upserts_and_commit_names(spark, folder):
    schema = "key string, value int"
    table = KeyedTable(folder, schema, ["key"], F.lit(0), compact_after=2)
    changes = [
        [("a", 1), ("b", 1)],
        [("a", 2), ("c", 2)],
        [("b", None)],
        [("c", None), ("b", 4)],
    ]
    for batch_id in (0, 1, 2, 3, 0):
        table.upsert(
            make_df(spark, changes[batch_id], schema),
            str(batch_id),
            delete=F.isnull("value"),
        )
    assert_same_rows(table.read(), [("a", 2), ("b", 4)])
    assert_same_rows(
        table.read(among=make_df(spark, [("b",), ("b",), ("c",)], "key string")),
        [("b", 4)],
    )
    assert len(table.read().inputFiles()) == 2


def test_only_affected_partitions_are_read_and_compacted(spark, folder, monkeypatch):
    schema = "key int, value int"
    table = KeyedTable(folder, schema, ["key"], F.col("key") % 10, compact_after=2)
    table.upsert(make_df(spark, [(key, 0) for key in range(30)], schema), "history")
    unaffected_files = {
        file for file in table.read().inputFiles() if "part=1" not in file
    }
    for value in (1, 2):
        table.upsert(make_df(spark, [(11, value)], schema), str(value))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SharedPath, "move_to", lambda *paths: 1 / 0)
        table.upsert(make_df(spark, [(11, 3)], schema), "stopped")

    matched_df = table.read(among=make_df(spark, [(11,)], "key int"))
    assert collect_rows(matched_df) == [(11, 2)] and len(matched_df.inputFiles()) == 1
    assert (
        set(table.read().inputFiles())
        == unaffected_files | set(matched_df.inputFiles())
        and table.read().count() == 30
    )


def test_load_overwrites_all_records_and_partitions_by_date(spark, warehouse):
    store = warehouse.record_store()
    store.replace(access_records(spark, [record(second=-86400)]))
    assert store.load(
        log_lines(
            spark,
            [
                make_log_line(),
                "junk",
                make_log_line(timestamp="99/May/2023:00:00:00 +0000"),
            ],
        )
    ) == (2, 1)
    assert_same_rows(
        store.read().select("log_date", "line_number"),
        [("2023-05-01", 1), ("2023-05-99", 3)],
    )
    assert (
        len(list(Path(store.location().uri).glob("*/log_date=2023-05-99/*.parquet")))
        == 1
    )


def test_quarantine_preserves_null_fields_and_existing_entries(spark, folder, tmp_path):
    quarantine = Quarantine(folder)
    malformed_df = malformed_lines(log_lines(spark, [make_log_line(), ""]))
    assert [
        quarantine.flush(malformed_df, name) for name in ("first", "first", "second")
    ] == [1, 0, 1]
    entries = [
        json.loads(line)
        for file in tmp_path.rglob("*.json")
        for line in file.read_text().splitlines()
    ]
    expected = {
        "file": "1.log",
        "line_number": 2,
        "batch_id": None,
        "reason": "empty_line",
        "raw_line": "",
        "file_id": 1,
    }
    assert entries == [expected, expected]


def test_unwritable_quarantine_warns_without_raising(spark, folder, tmp_path, caplog):
    (tmp_path / "file").write_text("")
    assert (
        Quarantine(folder / "file" / "below").flush(
            malformed_lines(log_lines(spark, [""])), "run"
        )
        == 0
    )
    assert "could not write to the quarantine" in caplog.text


def test_scratch_table_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with ScratchTable(spark.range(1, numPartitions=1)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert file.exists() and spark.conf.get(CHECKPOINT_SETTING, "logweir-") in str(
            file
        )
    assert not file.exists()


def test_materialized_result_outlives_intermediates_until_scope_exit(spark):
    def get_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    def compute():
        intermediate_dfs.append(ScratchTable(spark.range(1, numPartitions=1)).rows)
        return intermediate_dfs[0]

    intermediate_dfs = []
    with scratch_scope():
        result_df = materialize_with_cleanup(compute).rows
        assert (
            collect_rows(result_df) == [(0,)]
            and not get_input_file(intermediate_dfs[0]).exists()
        )
    assert not get_input_file(result_df).exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(cluster_session)
