"""Test the command-line interface."""

import signal
import threading
import time

import pytest

from tests.tables import at, collect_sorted_rows, write_table
from wattwarden import cli
from wattwarden.catalog import named_queries
from wattwarden.plans.billing.tariff import BILLS
from wattwarden.sources.exports import get_export_path
from wattwarden.sources.outputs import Output
from wattwarden.sources.tables import READINGS, REGISTER_READS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.mark.parametrize("job", [[], *([name] for name in cli.JOBS)])
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*job, "--help"])
    assert "usage: wattwarden" in capsys.readouterr().out


def test_queries_are_listed(capsys):
    assert cli.main(["queries"]) == 0
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(named_queries())


def test_options_are_passed_to_job(spark, tmp_path):
    reads = [
        dict(meter_id="m", ts=at(days=day), register_kwh=day * 10.0) for day in (0, 1)
    ]
    path_args = [
        "--reads-path",
        write_table(tmp_path, REGISTER_READS, reads),
        "--output-path",
        str(tmp_path),
    ]
    assert cli.main(["bill", *path_args, "--rate", "0.5", "--tax-percent", "0"]) == 0
    assert collect_sorted_rows(
        Output(spark, str(tmp_path)).read(BILLS), "total_bill"
    ) == [(155,)]


def test_query_result_is_filtered_written_and_shown(awkward_dir, tmp_path, capsys):
    query_args = [
        "query",
        "--name",
        "consumer_portal_state",
        "--data-dir",
        awkward_dir,
        "--where",
        "meter_id = 'B-1'",
    ]
    assert cli.main([*query_args, "--output-path", str(tmp_path)]) == 0
    capsys.readouterr()
    assert cli.main(["show", "--path", str(tmp_path / "consumer_portal_state")]) == 0
    stdout = capsys.readouterr().out
    assert "B-1" in stdout and "B-2" not in stdout


def test_stream_processes_all_available_files(spark, tmp_path):
    for reading_id in range(2):
        readings_path = write_table(
            tmp_path, READINGS, [dict(reading_id=reading_id, meter_id="m", ts=at())]
        )
    path_args = ["--readings-path", readings_path, "--output-path", str(tmp_path)]
    assert cli.main(["stream-latest", *path_args, "--files-per-batch", "1"]) == 0
    assert Output(spark, str(tmp_path)).last_commit() == 1


def test_sigterm_stops_stream_gracefully(spark, tmp_path):
    readings_path = write_table(
        tmp_path, READINGS, [dict(reading_id=1, meter_id="m", ts=at())]
    )
    original_handler = signal.getsignal(signal.SIGTERM)

    def send_sigterm_when_ready():
        while signal.getsignal(signal.SIGTERM) is original_handler:
            time.sleep(0.1)
        signal.raise_signal(signal.SIGTERM)

    threading.Thread(target=send_sigterm_when_ready, daemon=True).start()
    path_args = ["--readings-path", readings_path, "--output-path", str(tmp_path)]
    assert cli.main(["stream-latest", *path_args, "--every", "1 second"]) == 0
    assert not spark.streams.active


def test_show_displays_csv_table(awkward_dir, tmp_path, capsys):
    assert (
        cli.main(
            [
                "augment",
                "--input-path",
                get_export_path(awkward_dir),
                "--output-path",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert cli.main(["show", "--path", str(tmp_path / "augmented_export")]) == 0
    assert "d_2024_02_29" in capsys.readouterr().out


def test_missing_input_exits_with_single_line_error(tmp_path, capsys):
    assert cli.main(["scan", "--input-path", str(tmp_path / "absent.csv")]) == 1
    assert (
        capsys.readouterr().err
        == f"wattwarden: No consumption export found at {tmp_path}/absent.csv\n"
    )


def test_rejects_schema_mismatch_and_invalid_amount(tmp_path, capsys):
    bill_args = [
        "bill",
        "--reads-path",
        write_table(tmp_path, READINGS, []),
        "--output-path",
        str(tmp_path),
    ]
    assert cli.main(bill_args) == 1
    with pytest.raises(SystemExit, match="2"):
        cli.main([*bill_args, "--rate", "abc"])
    stderr = capsys.readouterr().err
    assert "it lacks register_kwh" in stderr and "'abc' is no amount" in stderr
