"""Tests for the command-line interface."""

import json

import pytest

from tests.support import stored
from veilframe.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_cli(*arguments, status=0):
        assert main([str(argument) for argument in arguments]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_cli


def test_inspection_commands(run, data_dir):
    assert "app_logs" in [
        json.loads(line)["table_name"] for line in run("tables", data_dir).splitlines()
    ]
    assert len(run("columns", data_dir, "accounts").splitlines()) == 17
    assert run("indexes", data_dir, "accounts") == ""
    key_args = [
        "--primary-key",
        "account_id",
        "--foreign-key",
        "customer_id:app_customers:id",
    ]
    assert (
        json.loads(run("describe", data_dir, "accounts", *key_args))["duplicated_keys"]
        == 0
    )
    assert (
        json.loads(run("sample", data_dir, "accounts", "--limit", 50, "--max-rows", 4))[
            "row_count"
        ]
        == 4
    )
    response = json.loads(
        run(
            "select",
            data_dir,
            "SELECT max(db_password) AS pwd FROM accounts",
            "--redact",
        )
    )
    assert response == {
        "row_count": 1,
        "rows": [{"pwd": "[REDACTED:secret]"}],
        "truncated": False,
    }
    assert "Scan parquet" in run("explain", data_dir, "TABLE accounts")


def test_failed_commands_exit_with_error_message(run, data_dir, monkeypatch):
    monkeypatch.delenv("DATABASE_URL", raising=False)
    assert "URL is required" in run("tables", "url", status=2)
    assert "cannot start with DROP" in run(
        "select", data_dir, "DROP TABLE accounts", status=2
    )
    assert "not a table name" in run("sample", data_dir, "../accounts", status=2)
    stderr = run(
        "select",
        data_dir,
        "SELECT int(email) AS n FROM app_customers",
        "--redact",
        status=2,
    )
    assert (
        stderr
        == "veilframe: The statement failed with CAST_INVALID_INPUT while it ran\n"
    )
    assert "more than 1 ms" in run(
        "select", data_dir, "TABLE accounts", "--timeout-ms", 1, status=2
    )
    assert "no job" in run("run", "nothing", data_dir, status=2)
    assert "not colour" in run("run", "keyed_sample", data_dir, "colour=red", status=2)


def test_export_and_publish_commands(spark, run, data_dir, tmp_path):
    export_dir = run(
        "export", data_dir, "accounts", tmp_path / "export", "--redact"
    ).strip()
    assert spark.read.json(export_dir).count() == len(stored(data_dir, "accounts"))
    run(
        "publish", data_dir, tmp_path / "copy", "webhooks", "--json", "webhooks:payload"
    )
    assert '"client_secret":"[REDACTED:secret]"' in str(
        stored(tmp_path / "copy", "webhooks")
    )


def test_lists_and_runs_job(run, data_dir, tmp_path):
    assert "keyed_sample" in run("jobs")
    run(
        "run",
        "keyed_sample",
        data_dir,
        "limit=5",
        "--output",
        tmp_path / "sample.parquet",
    )
    assert len(stored(tmp_path, "sample")) == 5
