"""End-to-end CLI tests using two months of synthetic data."""

import pytest

from chatlake.cli import EXIT_DATA_CHECK_FAILED, main
from chatlake.jobs import JOBS
from tests.made_up import (
    COURIER,
    CUSTOMER,
    NOON,
    RUN_DATE,
    append_table_file,
    to_json_text,
    make_message,
    order,
    write_files,
    write_tables,
)


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a function that runs a CLI command and returns its sorted result rows."""

    def run_command(*args):
        assert main([*map(str, args), "--output", str(tmp_path / "output")]) == 0
        return sorted(spark.read.parquet(str(tmp_path / "output" / "result")).collect())

    return run_command


def test_two_monthly_runs_from_ingestion_to_sql(spark, answer, tmp_path):
    lake_dir = str(tmp_path / "lake")
    history_dir = str(tmp_path / "history")
    monthly_runs = {
        "2024-02-01": (
            {
                "messages.json": to_json_text([make_message(1, CUSTOMER)]),
                "orders.json": to_json_text([order(1)]),
            },
            0,
        ),
        "2024-03-01": (
            {"messages.json": to_json_text([make_message(1, COURIER, 45)])},
            EXIT_DATA_CHECK_FAILED,
        ),
    }
    for run_date, (files, exit_code) in monthly_runs.items():
        run_args = ["--lake", lake_dir, "--run-date", run_date]
        assert (
            main(
                [
                    "run-month",
                    "--input",
                    write_files(tmp_path / run_date, files),
                    *run_args,
                ]
            )
            == exit_code
        )
        assert main(["add-to-history", *run_args, "--history", history_dir]) == 0

    delay_query = "SELECT first_responsetime_delay_seconds, (SELECT count(*) FROM enhanced_messages) FROM conversation_mart"
    assert answer("sql", delay_query, "--run", f"{lake_dir}/2024-02-01") == [(None, 1)]
    assert answer("sql", delay_query, "--history", history_dir) == [(45, 2)]

    missing_files = {
        "more_messages.json": to_json_text([make_message(1, CUSTOMER)]),
        "orders.json": to_json_text([order(1)]),
    }
    corrected_input_dir = write_files(tmp_path / "2024-03-01", missing_files)
    assert main(["add-to-history", *run_args, "--history", history_dir]) == 0
    assert main(["run-month", "--input", corrected_input_dir, *run_args]) == 0
    assert (
        main(["add-to-history", *run_args, "--history", history_dir])
        == EXIT_DATA_CHECK_FAILED
    )

    assert main(["catalog", "--lake", lake_dir, "--changed-since", "2000-01-01"]) == 0
    assert (
        spark.read.parquet(f"{lake_dir}_catalog/run_datasets")
        .select("run_date")
        .distinct()
        .count()
        == 2
    )


def test_job_and_sql_commands_read_data_directory(answer, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "data",
        chat_messages=[make_message(1, CUSTOMER), make_message(1, COURIER, 45)],
    )
    assert answer("job", "first_response_delays", "--data", data_dir) == [(1, 45)]
    assert (tmp_path / "output" / "delays").is_dir()
    assert answer(
        "sql", "SELECT count(*) AS n FROM enhanced_messages", "--data", data_dir
    ) == [(2,)]
    assert main(["job", "abs_response_delay", "--data", data_dir]) == 0
    assert "abs_delay_seconds" in capsys.readouterr().out


def test_set_option_overrides_job_parameters(answer, tmp_path):
    forecast_args = [
        "job",
        "forecast_city_conversations",
        "--data",
        write_tables(tmp_path, cities=[{"city_code": "AAA"}]),
    ]
    assert answer(*forecast_args, "--set", f"start={RUN_DATE}")[0] == (
        "AAA",
        RUN_DATE,
        0,
        0.0,
    )
    with pytest.raises(ValueError, match="can set only .'start'."):
        answer(*forecast_args, "--set", "begin=2024-01-01")


def test_streams_process_available_data_and_stop(answer, tmp_path):
    append_table_file(tmp_path / "data", "chat_messages", [make_message(1, CUSTOMER)])
    assert answer(
        "stream", "unanswered", "--data", tmp_path / "data", "--state", tmp_path / "a"
    ) == [(1, NOON, 1)]
    write_files(
        tmp_path / "input",
        {f"{RUN_DATE}/messages/first.json": to_json_text([make_message(1, CUSTOMER)])},
    )
    assert answer(
        "watch", "--input", tmp_path / "input", "--state", tmp_path / "b"
    ) == [(RUN_DATE, 1, 0, 1, 0, 1)]


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__.splitlines()[0] in help_text
        for name, job in JOBS.items()
    )
