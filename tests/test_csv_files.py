"""Tests for reading and writing directories of CSV files. All personas and malformed files are synthetic."""

import ast
import csv
import io
import json
import re
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from ledgerloom.errors import MissingInputError
from ledgerloom.operators.personas import get_latest_personas
from ledgerloom.plans import files, quality
from ledgerloom.schemas import ACCOUNT_HOLDER_COLUMNS, STATEMENT_COLUMNS
from ledgerloom.skew import MAX_GROUP_ROWS_SETTING
from ledgerloom.sources import csv_reader, csv_writer
from ledgerloom.sources.csv_blocks import BLOCK_BYTES_SETTING
from ledgerloom.sources.ledger_csv import inspect_ledger_files
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.versioned import VersionedTable
from ledgerloom.stages import personas, statements
from ledgerloom.stages.loading import LedgerLoader
from ledgerloom.stages.output import OutputLayout
from tests.support import (
    assert_same_rows,
    make_df,
    to_money,
    read_csv,
    read_table,
    collect_dicts,
    collect_tuples,
    make_txn,
    with_settings,
)

CSV_HEADER = ",".join(STATEMENT_COLUMNS)
CSV_RECORD = "2025-01-05T10:00:00Z,-4.20,DEBIT,GBP,POS TEA,u1"


@pytest.fixture(params=["whole", "in blocks"])
def either_size(request, spark):
    """Run a test twice: with default settings, and with a tiny block size that forces the large-file code path."""
    with with_settings(
        spark, {} if request.param == "whole" else {BLOCK_BYTES_SETTING: "2"}
    ):
        yield


@pytest.fixture
def inbox(tmp_path, either_size):
    contents = {
        "_u1 [copy]: 2.csv": f"{CSV_HEADER}\n{CSV_RECORD}\n\n{CSV_RECORD}".replace(
            "-4.20", ""
        ),
        "plain 100%.csv": f"{CSV_HEADER}\n{CSV_RECORD}\n",
        "reordered.csv": "\N{BYTE ORDER MARK}"
        "user_id,x,currency,amount,timestamp,description_raw,transaction_type\r\n\r\n"
        'u2,9,GBP,oops,," a ""b"",\r\nc "\r\n',
        "bare.csv": CSV_HEADER,
        "no_bytes.csv": "",
        "blank.csv": "\n\r\n",
        "unclosed.csv": f'{CSV_HEADER}\n{CSV_RECORD}\n"cut',
        "overlong.csv": f"{CSV_HEADER}\n{CSV_RECORD},\n",
        "narrow.csv": "timestamp,user_id,Amount\n",
        "notes.txt": f"{CSV_HEADER}\n{CSV_RECORD}\n",
    }
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, content in contents.items():
        (input_dir / name).write_bytes(content.encode())
    return input_dir


def test_reports_status_for_every_file(spark, inbox):
    inspected_df = inspect_ledger_files(csv_reader.read_folder(spark, str(inbox)))
    assert collect_tuples(csv_reader.build_file_report(inspected_df, "file_name")) == [
        ("_u1 [copy]: 2.csv", "ok", None, 2),
        ("bare.csv", "ok", None, 0),
        ("blank.csv", "empty", None, None),
        (
            "narrow.csv",
            "missing_columns",
            "amount,transaction_type,currency,description_raw",
            None,
        ),
        ("no_bytes.csv", "empty", None, None),
        ("notes.txt", "ignored", None, None),
        ("overlong.csv", "malformed", None, None),
        ("plain 100%.csv", "ok", None, 1),
        ("reordered.csv", "ok", None, 1),
        ("unclosed.csv", "malformed", None, None),
    ]


def test_missing_directory_returns_no_files(spark, tmp_path):
    assert csv_reader.read_folder(spark, str(tmp_path / "nowhere")).count() == 0


def test_parses_literal_quote_and_large_field(spark):
    large_field = 'a,"\n' * 200_000
    content = 'x,y\n12" record,"{}"\n'.format(large_field.replace('"', '""'))
    inspected_df = csv_reader.inspect_files(
        make_df(spark, "ledger_files", [{"file_name": "f", "content": content}])
    )
    assert collect_tuples(
        csv_reader.read_records(inspected_df, "file_name", ["x", "y"])
    ) == [("f", 1, '12" record', large_field)]


def test_statements_keep_source_ledger_file_names(spark, inbox, output):
    statements.extract_statements(csv_reader.read_folder(spark, str(inbox)), output)
    written = {path.name: read_csv(path) for path in Path(output.statements).iterdir()}
    assert written == {
        "_u1 [copy]: 2.csv": [
            list(STATEMENT_COLUMNS),
            *[CSV_RECORD.replace("-4.20", "").split(",")] * 2,
        ],
        "plain 100%.csv": [list(STATEMENT_COLUMNS), CSV_RECORD.split(",")],
        "reordered.csv": [
            list(STATEMENT_COLUMNS),
            ["", "oops", "", "GBP", ' a "b",\r\nc ', "u2"],
        ],
        "bare.csv": [list(STATEMENT_COLUMNS)],
    }
    assert (
        VersionedTable(spark, output.report("skipped_ledger_files")).read().count() == 6
    )


def test_holder_export_preserves_subdirectories_and_prevents_path_traversal(
    spark, output, tmp_path
):
    content = ",".join(ACCOUNT_HOLDER_COLUMNS) + "\nAda Quill,41,Female,Hull,Other,u1\n"
    valid_paths = ["run_1/personas.csv", "_hidden.csv", "y" * 255]
    invalid_paths = ["../../escape.csv", "/absolute.csv", "a\0b", "é" * 128]
    file_rows = [
        {"file_path": path, "content": content} for path in valid_paths + invalid_paths
    ]
    statements.extract_account_holders(
        make_df(spark, "persona_files", file_rows), output
    )
    written = {
        path: path.read_text()
        for path in Path(output.holders).rglob("*")
        if path.is_file()
    }
    assert written == {Path(output.holders, path): content for path in valid_paths}
    skipped_df = VersionedTable(spark, output.report("skipped_persona_files")).read()
    assert collect_tuples(skipped_df, "file_path", "status") == [
        (path, "unwritable_name") for path in invalid_paths
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["out put"]


def test_export_overwrites_only_users_in_input(spark, output):
    statements.export_ledger(
        make_df(
            spark,
            "ledger",
            [make_txn(1, "01-01", 1), make_txn(2, "01-01", 2, user_id="a/../b")],
        ),
        output,
    )
    statements.export_ledger(
        make_df(
            spark, "ledger", [make_txn(3, None, 3), make_txn(4, "01-02 10:00:00.5", 4)]
        ),
        output,
    )
    statements_df = statements.read_statements(spark, output.statements)
    assert collect_tuples(statements_df, "user_id", "record_no", "amount") == [
        ("a/../b", 1, 2),
        ("u1", 1, 4),
        ("u1", 2, 3),
    ]
    header, first_record, _ = read_csv(f"{output.ledgers}/u1.csv")
    assert {"risk_flag", "txn_id", "user_id"} <= set(header) and first_record[
        0
    ] == "2025-01-02T10:00:00.5+00:00"


def test_oversized_ledger_exports_as_single_file_and_smaller_export_overwrites_it(
    spark, output, tmp_path
):
    template_df = make_df(
        spark, "ledger", [make_txn(0, "01-01", 0, description_raw='a "b",\nc')]
    ).drop("txn_id", "amount")
    copy_output = OutputLayout(str(tmp_path / "copy"))
    for row_count in (250_010, 5):
        ledger_df = template_df.withColumn(
            "txn_id", F.explode(F.sequence(F.lit(row_count), F.lit(1)))
        )
        with with_settings(spark, {MAX_GROUP_ROWS_SETTING: "100000"}):
            statements.export_ledger(
                ledger_df.withColumn("amount", F.col("txn_id")), output
            )
            records_df = files.export_statements(
                spark, "unused", copy_output.folder, files_dir=output.ledgers
            )
        assert records_df.filter("record_no = amount").count() == row_count
        for folder in (output.ledgers, output.statements, copy_output.statements):
            assert [path.name for path in Path(folder).iterdir()] == ["u1.csv"]
            assert [record[1] for record in read_csv(f"{folder}/u1.csv")[1:]] == [
                str(n + 1) for n in range(row_count)
            ]


def test_large_persona_export_is_single_file_and_import_resolves_to_latest_duplicate(
    spark, output, tmp_path
):
    template_df = make_df(spark, "personas", [{}]).withColumn(
        "persona_no", F.explode(F.sequence(F.lit(0), F.lit(45_000)))
    )
    personas_df = template_df.withColumns(
        {
            "user_id": F.format_string("u%d", F.col("persona_no") % 45_000),
            "age": F.col("persona_no").cast("int"),
        }
    )
    for _ in range(2):
        personas.write_personas(personas_df, output, ["persona_no"])
        files.export_statement_holders(
            spark, "unused", str(tmp_path / "cut"), files_dir=output.folder
        )
    for path in (
        f"{output.folder}/personas.csv",
        tmp_path / "cut/holders/personas.csv",
    ):
        assert [record[1] for record in read_csv(path)[1:]] == [
            str(number) for number in range(45_001)
        ]
    files.import_dataset(
        spark, "unused", str(tmp_path / "imported"), files_dir=output.folder
    )
    imported_df = Tables(spark, str(tmp_path / "imported/tables")).read("personas")
    assert collect_tuples(
        get_latest_personas(imported_df, "age").filter("user_id = 'u0'")
    ) == [("u0", 45_000)]


def test_malformed_files_parse_identically_from_directory_and_table(
    spark, awkward_dir, tmp_path, either_size
):
    for file_row in read_table(awkward_dir, "ledger_files"):
        (tmp_path / file_row["file_name"]).write_bytes(file_row["content"].encode())
    for job in (files.ledger_file_report, files.export_statements):
        assert collect_tuples(
            job(spark, "unused", files_dir=str(tmp_path))
        ) == collect_tuples(job(spark, awkward_dir))


def test_task_retry_after_partial_write_does_not_corrupt_output(
    spark, output, monkeypatch
):
    original_runs = csv_writer._runs

    def fail_on_first_attempt(batches):
        for index, run in enumerate(original_runs(batches)):
            if index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield run

    monkeypatch.setattr(csv_writer, "_runs", fail_on_first_attempt)
    ledger_df = make_df(
        spark,
        "ledger",
        [make_txn(i, "01-01", i, user_id=f"u{i % 20}") for i in range(60)],
    )
    statements.export_ledger(ledger_df, output)
    assert collect_tuples(
        statements.read_statements(spark, output.statements), "amount"
    ) == collect_tuples(ledger_df, "amount")


def test_load_is_idempotent_and_replaces_rows_of_changed_files(spark, inbox, output):
    loader = LedgerLoader(spark, output)
    (inbox / "_u1 [copy]: 2.csv").write_text(CSV_HEADER)
    for _ in range(2):
        loader.load(csv_reader.read_folder(spark, str(inbox)))
        assert collect_tuples(loader.ledger(), "user_id", "amount") == [
            ("u1", to_money(-4.2))
        ]
        assert collect_tuples(
            loader.quarantine(), "user_id", "outcome", "cells.amount"
        ) == [("u2", "bad_timestamp", "oops")]
    assert [
        path.name for path in Path(output.table("loaded_ledger")).glob("*/month=*")
    ] == ["month=2025-01-01"]

    (inbox / "reordered.csv").write_text(
        f"{CSV_HEADER}\n2025-03-01T00:30:00+01:00,7,CREDIT,GBP,FPS,u2\n"
    )
    loader.load(csv_reader.read_folder(spark, str(inbox)))
    assert collect_tuples(loader.ledger(), "user_id", F.month("month")) == [
        ("u1", 1),
        ("u2", 2),
    ]
    assert loader.quarantine().count() == 0


def test_persona_csv_round_trip_is_lossless(spark, tables_dir, output):
    original_df = Tables(spark, tables_dir).read("personas")
    personas.write_personas(original_df, output, ["persona_no"])
    reloaded_df = personas.read_personas(spark, output)
    expected, actual = (
        collect_dicts(df.orderBy("persona_no").drop("persona_no"))
        for df in (original_df, reloaded_df)
    )
    assert actual == expected


def test_export_import_round_trip_preserves_audit_results(
    spark, tables_dir, output, tmp_path
):
    export_output = OutputLayout(str(tmp_path / "exported"))
    personas.write_personas(
        Tables(spark, tables_dir).read("personas"), export_output, ["persona_no"]
    )
    files.export_user_ledgers(spark, tables_dir, export_output.folder)
    files.import_dataset(spark, "unused", output.folder, files_dir=export_output.folder)
    for audit in (
        quality.income_alignment,
        quality.missing_ledgers,
        quality.verify_employers,
    ):
        assert collect_tuples(
            audit(spark, f"{output.folder}/tables")
        ) == collect_tuples(audit(spark, tables_dir))


def test_persona_decoding_matches_python_reference(spark, tables_dir):
    expected = [
        row
        for file_row in read_table(tables_dir, "persona_files")
        for row in _decode_in_python(file_row)
    ]
    assert_same_rows(
        collect_tuples(files.read_persona_files(spark, tables_dir)), expected
    )


def test_nested_field_is_not_evaluated_as_code(spark, output, tmp_path):
    content = f'occupations\n"[open({str(tmp_path / "proof")!r}, \'w\')]"\n'
    files_df = make_df(spark, "persona_files", [{"file_path": "p", "content": content}])
    personas_df = personas.load_persona_files(files_df, "file_path", output)
    assert collect_tuples(personas_df, "occupations", "undecodable") == [
        (None, ["occupations"])
    ]
    assert not (tmp_path / "proof").exists()


@pytest.mark.parametrize(
    ("contents", "cause"),
    [([], "there is no persona file"), (["", "age\n"], "readable record")],
)
def test_load_persona_files_raises_when_no_records_exist(
    spark, output, contents, cause
):
    files_df = make_df(
        spark,
        "persona_files",
        [{"file_path": str(i), "content": text} for i, text in enumerate(contents)],
    )
    with pytest.raises(MissingInputError, match=cause):
        personas.load_persona_files(files_df, "file_path", output)


def _decode_in_python(file_row):
    try:
        buffer = io.StringIO(
            file_row["content"].removeprefix("\N{BYTE ORDER MARK}"), newline=""
        )
        header, *records = filter(None, csv.reader(buffer, strict=True))
    except (csv.Error, ValueError):
        return
    if any(len(record) > len(header) for record in records):
        return
    for record_no, record in enumerate(records, 1):
        cells = {
            name: (record + [""] * len(header))[header.index(name)] or None
            for name in header
        }
        decoded = [
            _decode_cell(cells.get(name)) for name in ("occupations", "income_streams")
        ]
        occupations, income_streams = (
            None if value is ValueError else value for value in decoded
        )
        averages = [
            (income_streams or {}).get(f"average_monthly_income_{suffix}")
            for suffix in ("in_gbp", "gbp")
        ]
        events = (income_streams or {}).get("income_events_last_6_months")
        yield (
            *(
                file_row["file_path"],
                record_no,
                cells.get("user_id"),
                cells.get("full_name"),
            ),
            (
                int(float(cells["age"]))
                if re.fullmatch(r"-?\d+(\.0+)?", cells.get("age") or "")
                else None
            ),
            (
                None
                if occupations is None
                else "|".join(
                    occupation for occupation in occupations if occupation is not None
                )
            ),
            next(
                (
                    float(value)
                    for value in averages
                    if re.fullmatch(r"-?\d+(\.\d+)?", str(value))
                ),
                None,
            ),
            None if events is None else len(events),
            decoded.count(ValueError),
        )


def _decode_cell(cell):
    for decode in (json.loads, ast.literal_eval):
        try:
            return cell and decode(cell)
        except (ValueError, SyntaxError):
            continue
    return ValueError
