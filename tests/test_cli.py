"""Tests for the command-line interface. All personas and model responses are synthetic."""

import re
from pathlib import Path

import pytest

from ledgerloom import cli
from ledgerloom.catalog import jobs
from ledgerloom.schemas import ACCOUNT_HOLDER_COLUMNS
from ledgerloom.sources.versioned import VersionedTable

BUILD_ARGS = [
    "build",
    "--client",
    f"{__name__}:make_client",
    "--model",
    "gpt-4",
    "--num-users",
    "2",
]


def make_client():
    return lambda messages, **kwargs: '[{"full_name": "Ada Quill", "amount": 1}, {}]'


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda master: spark)


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(jobs())


def test_every_job_is_documented(pytestconfig):
    guide = (pytestconfig.rootpath / "docs/jobs.md").read_text()
    assert set(re.findall(r"(?m)^### (\w+)$", guide)) == jobs().keys()


def test_run_applies_job_options_and_writes_result(spark, awkward_dir, output):
    cli.main(
        [
            "run",
            "monthly_cashflow",
            "--tables",
            awkward_dir,
            "--period",
            "2024-12+2",
            "--out",
            output.folder,
        ]
    )
    months_df = (
        VersionedTable(spark, output.result("monthly_cashflow"))
        .read()
        .select("month")
        .distinct()
    )
    assert sorted(str(row.month) for row in months_df.collect()) == [
        "2024-12-01",
        "2025-01-01",
    ]


def test_run_rejects_unsupported_option(awkward_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "volume_check", "--tables", awkward_dir, "--seed", "1"])
    assert "volume_check does not take seed" in capsys.readouterr().err


def test_file_jobs_read_from_files_dir(output, tmp_path):
    content = ",".join(ACCOUNT_HOLDER_COLUMNS) + "\nAda Quill,41,Female,Hull,Other,u1\n"
    (tmp_path / "runs/first try").mkdir(parents=True)
    for name in ("personas.csv", "personas_stmt.csv"):
        (tmp_path / "runs/first try" / name).write_text(content)
    cli.main(
        [
            "run",
            "export_statement_holders",
            "--files-dir",
            str(tmp_path / "runs"),
            "--out",
            output.folder,
        ]
    )
    assert list(Path(output.holders).rglob("*.csv")) == [
        Path(output.holders, "first try/personas.csv")
    ]


def test_dry_run_and_over_budget_build_write_no_output(output, capsys):
    cli.main([*BUILD_ARGS, "--out", output.folder, "--dry-run"])
    assert "49152" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main([*BUILD_ARGS, "--out", output.folder, "--budget", "0.01"])
    assert "$0.02; the budget is $0.01" in capsys.readouterr().err
    assert not Path(output.folder).exists()


def test_build_uses_configured_client(output):
    cli.main([*BUILD_ARGS, "--out", output.folder])
    assert sorted(path.name for path in Path(output.statements).iterdir()) == [
        "user_00000.csv",
        "user_00001.csv",
    ]
