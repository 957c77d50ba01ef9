import gzip
import re

import pyarrow.parquet as pq
import pytest

from logweir.cli import main
from logweir.jobs.progress import ProgressLines
from logweir.schemas import LOG_LINES_SCHEMA
from tests.builders import make_arrow_table, make_log_line


@pytest.fixture
def logweir(spark, tmp_path, capsys):
    """Provide a CLI runner for the test warehouse that returns the exit code and combined stdout and stderr."""

    def run_cli(command, *args) -> tuple[int, str]:
        warehouse_args = (
            [] if command == "query" else ["--warehouse", str(tmp_path / "warehouse")]
        )
        exit_code = main([command, *warehouse_args, *map(str, args)], spark)
        return exit_code, "".join(capsys.readouterr())

    return run_cli


@pytest.fixture
def log_files(tmp_path):
    (tmp_path / "a.log").write_text(f"{make_log_line(size=1280)}\njunk\n")
    (tmp_path / "b.log.gz").write_bytes(
        gzip.compress(make_log_line("\xe9", status=404).encode("latin-1"))
    )
    return tmp_path / "a.log", tmp_path / "b.log.gz"


def test_run_can_be_reported_listed_compared_and_deleted(
    logweir, log_files, tmp_path, caplog
):
    options = (
        "-q",
        "Q3",
        "-q",
        "q1",
        "-b",
        "-1",
        "--report",
        "--csv",
        tmp_path / "csv",
    )
    exit_code, output = logweir("run", *log_files, *options)
    run_id = re.search("run_id: (.*)", output)[1]
    assert exit_code == 0 and list(tmp_path.glob("csv/daily_traffic/*.csv"))
    for text in (
        "parsed: 2",
        "malformed: 1",
        "batches: 2",
        "file-per-batch",
        "1.2 KB",
        "50.00%",
    ):
        assert text in output
    assert "Top resources\n(no rows)" in output
    for text in (
        "parse_rate: 0.666667",
        "slowest_batch_id: 1",
        "2 of 2: b.log.gz gave 1 records",
        "done: 2 batches",
    ):
        assert text in output
    assert all(
        float(re.search(f"{metric}: (.*)", output)[1]) > 0
        for metric in ("wall_seconds", "peak_records_per_second")
    )
    assert run_id in logweir("run", "--report-only")[1]
    assert (
        "no finished run for spark-direct"
        in logweir("run", "--report-only", "--route", "direct")[1]
    )
    assert run_id in logweir("runs", "--backend", "spark-stored")[1]
    assert (
        run_id in logweir("compare", "absent", "spark-stored")[1]
        and "'absent' has no runs" in caplog.text
    )
    assert logweir("audit")[0] == logweir("delete", "--run-id", run_id)[0] == 0
    assert logweir("report", "--run-id", run_id) == (
        1,
        f"error: there is no finished run for {run_id}\n",
    )


def test_rejects_invalid_arguments_before_writing(logweir, log_files, tmp_path):
    assert logweir("run", *log_files, "-q", "q9") == (1, "error: unknown report: q9\n")
    assert logweir("run", *log_files, tmp_path / "absent.log")[0] == 1
    assert logweir("run", *log_files, "-b", "-2")[0] == logweir("run")[0] == 1
    assert not (tmp_path / "warehouse").exists()


def test_validation_fails_until_store_is_initialized(logweir, data_root, tmp_path):
    assert logweir("validate")[0] == 1
    assert "etl_runs: created" in logweir("init", "--history", data_root / "sf0.001")[1]
    assert logweir("compact")[0] == logweir("validate")[0] == 0
    assert re.match(
        r"[1-9]\d* rows in .*daily_traffic", logweir("export", tmp_path / "csv")[1]
    )


def test_load_populates_record_store(logweir, log_files, warehouse):
    assert logweir("load", *log_files, "--run-id", "nightly", "--no-progress") == (
        0,
        "",
    )
    assert re.search(
        "superseded: .*records/v000001", logweir("expire", "--keep-dates", "1")[1]
    )
    assert (
        warehouse.record_store().read().count() == 2
        and warehouse.quarantine.read().count() == 1
    )


def test_failed_run_resumes_with_same_run_id(
    logweir, log_files, warehouse, monkeypatch, capsys
):
    def raise_disk_error(*args):
        raise OSError("the disk is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ProgressLines, "file_finished", raise_disk_error)
        logweir("run", *log_files, "--wave-lines", "1")
    run_id = re.search("resume it with --run-id (.*)", capsys.readouterr().err)[1]
    assert "other input" in logweir("run", log_files[0], "--run-id", run_id)[1]
    exit_code, output = logweir("run", *log_files, "--run-id", run_id)
    assert (
        exit_code == 0
        and "parsed: 2" in output
        and "reading b.log.gz" in output
        and "reading a.log" not in output
    )
    assert (
        warehouse.quarantine.read().count() == 1
        and warehouse.record_store().read().isEmpty()
    )


def test_stream_once_processes_available_input(logweir, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table([(1, "a.log", 1, make_log_line())], LOG_LINES_SCHEMA),
        tmp_path / "inbox" / "1.parquet",
    )
    assert (
        "2023-05-01"
        in logweir("stream", "daily-traffic", tmp_path / "inbox", "--once")[1]
    )


def test_builtin_queries_run_by_name(logweir, data_root, tmp_path):
    assert (
        logweir(
            "query",
            "traffic.top_resources",
            data_root / "sf0.001",
            "--output",
            tmp_path / "top",
        )[0]
        == 0
    )
    assert pq.read_table(tmp_path / "top").num_rows == 20
    assert logweir("query", "traffic.nothing", tmp_path) == (
        1,
        "error: there is no query traffic.nothing\n",
    )
