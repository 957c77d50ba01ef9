import gzip
from dataclasses import replace
from pathlib import Path

import pytest

from logweir.jobs.checkpoint import CheckpointFile
from logweir.jobs.drill import (
    InjectedFailure,
    FailAfterFirstWave,
    FailOnSave,
    split_into_two_waves,
)
from logweir.jobs.etl import EtlJob
from logweir.jobs.resumable_load import ResumableLoad, Waves
from logweir.operators.batches import FixedBatches
from logweir.sources import log_input
from logweir.sources.log_input import LineTable, ListedFiles, Position
from logweir.storage.warehouse import Warehouse
from tests.builders import make_df, make_log_line, log_lines
from tests.compare import assert_same_rows, collect_rows
from tests.executions import executed_plans

AFTER_SECOND_BATCH = Waves(also_at=[Position(2, 2)])


@pytest.fixture(scope="module")
def lines(spark):
    """Return seven valid log lines, identified by response sizes 1 to 7, and four malformed lines."""
    records = [
        make_log_line(size=number, status=404 if number < 7 else 40400)
        for number in range(1, 8)
    ]
    return log_lines(
        spark, ["junk", *records[:3]], ["", records[3], "", *records[4:], ""]
    )


def make_resumable_load(warehouse, lines, **kwargs) -> ResumableLoad:
    return ResumableLoad(
        warehouse, "run/1", LineTable(lines), FixedBatches(2), **kwargs
    )


def run_partial_load(warehouse, lines) -> CheckpointFile:
    with pytest.raises(InjectedFailure):
        make_resumable_load(
            warehouse, lines, waves=AFTER_SECOND_BATCH, progress=FailAfterFirstWave()
        ).run()
    return CheckpointFile(warehouse.checkpoints, "run/1")


def assert_stored_once(warehouse, attempts: list[int]) -> None:
    stored_df = (
        warehouse.record_store()
        .read_with_batches()
        .select("bytes_transferred", "batch_id", "attempt")
    )
    assert_same_rows(
        stored_df,
        (
            (number, (number + 1) // 2, attempts[(number - 1) // 2])
            for number in range(1, 8)
        ),
    )
    assert warehouse.quarantine.read().count() == 4


def snapshot_files(warehouse) -> dict[Path, bytes]:
    return {
        path: path.read_bytes()
        for path in Path(warehouse.path.uri).rglob("*")
        if path.is_file()
    }


def test_resume_writes_only_remaining_batches(warehouse, lines):
    assert (
        split_into_two_waves(lines, FixedBatches(2)).also_at
        == AFTER_SECOND_BATCH.also_at
    )
    checkpoint = run_partial_load(warehouse, lines).read()
    assert (
        checkpoint.last_batch_id,
        checkpoint.last_file_id,
        checkpoint.last_line_number,
    ) == (2, 2, 2)
    assert (checkpoint.total_parsed, checkpoint.total_malformed) == (4, 2)

    assert make_resumable_load(warehouse, lines).run() == (7, 4)
    assert_stored_once(warehouse, [1, 1, 2, 2])
    assert not warehouse.checkpoints.names()


def test_resume_does_not_duplicate_batches_after_checkpoint_failure(
    warehouse, lines, monkeypatch
):
    original_save = CheckpointFile.save

    def fail_before_saving_progress(checkpoint_file, checkpoint):
        if checkpoint.last_batch_id:
            raise OSError("stopped")
        return original_save(checkpoint_file, checkpoint)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CheckpointFile, "save", fail_before_saving_progress)
        make_resumable_load(
            warehouse, lines, waves=Waves(also_at=[Position(2, 5)])
        ).run()
    make_resumable_load(warehouse, lines, waves=Waves(3)).run()
    assert_stored_once(warehouse, [1, 1, 1, 2])


def test_corrupt_checkpoint_triggers_full_reload(warehouse, lines, caplog):
    # Simulate a truncated checkpoint file.
    Path(run_partial_load(warehouse, lines).path.uri).write_text('{"run_id": ')
    make_resumable_load(warehouse, lines).run()
    assert_stored_once(warehouse, [1, 1, 1, 1])
    assert "cannot read the checkpoint" in caplog.text


def test_store_overwritten_between_attempts_triggers_full_reload(
    spark, warehouse, lines
):
    run_partial_load(warehouse, lines)
    warehouse.record_store().load(log_lines(spark, [make_log_line(size=99)]))
    make_resumable_load(warehouse, lines).run()
    assert_stored_once(warehouse, [1, 1, 1, 1])


def test_resume_rejects_changed_input_table_before_writing(
    spark, warehouse, lines, tmp_path
):
    changed_df = lines.replace("junk", "bunk")
    run_partial_load(warehouse, lines)
    files_before = snapshot_files(warehouse)
    with pytest.raises(ValueError, match="other input"):
        make_resumable_load(warehouse, changed_df)
    assert snapshot_files(warehouse) == files_before

    signatures = []
    for df in (lines, changed_df):
        df.write.mode("overwrite").parquet(str(tmp_path / "lines"))
        signatures += [
            LineTable(spark.read.parquet(str(tmp_path / "lines"))).signature
            for _ in range(2)
        ]
    assert signatures[0] == signatures[1] != signatures[2]


def test_resume_skips_completed_files_and_rejects_changed_file_list(
    spark, warehouse, tmp_path, monkeypatch
):
    first, second, third = (tmp_path / name for name in ("a.gz", "b.log", "c.log"))
    first.write_bytes(gzip.compress(f"{make_log_line(size=1)}\njunk".encode()))
    second.write_text(make_log_line(size=2))
    third.write_text(make_log_line(size=3))
    with pytest.raises(InjectedFailure):
        source = ListedFiles(spark, [first, second])
        ResumableLoad(
            warehouse, "r", source, waves=Waves(1), progress=FailAfterFirstWave()
        ).run()
    for changed_paths in ([first, third], [second, first], [first, second, third]):
        with pytest.raises(ValueError, match="other input"):
            ResumableLoad(warehouse, "r", ListedFiles(spark, changed_paths))

    file_names = []
    original_read_files = log_input.read_files

    def spy_read_files(files_df):
        file_names.extend(file.file_name for file in files_df.collect())
        return original_read_files(files_df)

    monkeypatch.setattr(log_input, "read_files", spy_read_files)
    assert ResumableLoad(warehouse, "r", ListedFiles(spark, [first, second])).run() == (
        2,
        1,
    )
    assert file_names == ["b.log"] and warehouse.quarantine.read().count() == 1


def test_output_after_repeated_failures_matches_clean_run(folder, lines):
    def snapshot_outputs(warehouse):
        tables = [table.read() for table in warehouse.results.every_table()]
        outputs = (
            *tables,
            warehouse.record_store().read_with_batches(),
            warehouse.quarantine.read(),
        )
        volatile_columns = (
            "id",
            "attempt",
            "runtime_seconds",
            "started_at",
            "completed_at",
        )
        return [sorted(collect_rows(df.drop(*volatile_columns))) for df in outputs]

    clean_job, job = (
        EtlJob(Warehouse(folder / name), batching=FixedBatches(2), keep=True)
        for name in ("clean", "failed")
    )
    clean_job.run(lines, "r")
    for failure in (
        FailAfterFirstWave(),
        FailOnSave("run_hourly_errors"),
        FailOnSave("etl_runs"),
    ):
        with pytest.raises(InjectedFailure):
            replace(job, waves=Waves(4), progress=failure).run(lines, "r")
        assert job.warehouse.results.read("etl_runs").isEmpty()
    summary = job.run(lines, "r")

    assert snapshot_outputs(job.warehouse) == snapshot_outputs(clean_job.warehouse)
    assert (
        0 < summary.total_wall_seconds < summary.runtime_seconds
        and not job.warehouse.checkpoints.names()
    )
    with pytest.raises(ValueError, match="saved already"):
        job.run(lines, "r")


def test_restart_after_load_does_not_recompute_waves_or_spans(spark, warehouse, lines):
    job = EtlJob(warehouse, batching=FixedBatches(2), keep=True, waves=Waves(4))
    with pytest.raises(InjectedFailure):
        replace(job, progress=FailOnSave("run_batches")).run(lines, "r")
    with executed_plans(spark) as plans:
        job.run(lines, "r")
    assert sum("line_block" in plan for plan in plans) == 0
    assert_stored_once(warehouse, [1, 1, 1, 1])


def test_restart_saves_missing_spans_with_duplicates_empty_lines_and_null_positions(
    spark, warehouse
):
    # Synthetic malformed rows.
    malformed = [
        (1, "a", 2, ""),
        (1, "a", 3, None),
        (1, "a", 4, "junk"),
        (1, "a", 4, "junk"),
    ]
    positions = [(1, 1), (1, 5), (2, 1), (2, None)]
    records = [
        (file_id, None, number, make_log_line(size=size))
        for size, (file_id, number) in enumerate(positions)
    ]
    input_df = make_df(spark, records + malformed, "log_lines")
    job = EtlJob(warehouse, batching=FixedBatches(2), keep=True)
    for failure in (FailAfterFirstWave(), FailOnSave("etl_runs")):
        with pytest.raises(InjectedFailure):
            replace(job, progress=failure).run(input_df, "r")
    job.run(input_df, "r")

    stored_df = (
        warehouse.record_store()
        .read_with_batches()
        .select("bytes_transferred", "batch_id")
    )
    assert_same_rows(stored_df, enumerate([1, 1, 2, None]))
    assert_same_rows(
        warehouse.quarantine.read().select(
            "file_id", "file_name", "line_number", "raw_line"
        ),
        malformed,
    )
