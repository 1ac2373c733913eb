"""Tests for raw CSV import and sorted CSV export."""

import csv
import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from factorloom.plans import history
from factorloom.plans.history.csv_exchange import import_csv_files
from factorloom.sources.files import Folder
from factorloom.sources.versions import VersionStore
from tests.compare import collect_sorted_tuples
from tests.faults import SimulatedCrash, stop_before_publishing
from tests.markets import write_tables

# Synthetic lines, most of them deliberately malformed, for the header DT,TRADE_CODE,CLOSE,VOLUME.
STATUS_BY_LINE = {
    "2025-01-06,000001.SZ,1.5,10": "ok",
    '"2025-01-06 15:00:00","a,""b""","-0001.50",': "ok",
    "2024-02-29, x ,9999999999.99,9223372036854775807": "ok",
    '2025-01-06,a"b,,-9223372036854775808': "ok",
    "2025-01-06,a\rb,000000000000000000000000000000000000000001,1": "ok",
    "2025-01-06,A,1": "field_count",
    "2025-01-06,A,1,1,": "field_count",
    " ": "field_count",
    "DT,TRADE_CODE,CLOSE,VOLUME": "bad_date",
    "2025-02-29,,x,1": "bad_date",
    "2025-1-6,A,1,1": "bad_date",
    "2025-01-06 24:00:00,A,1,1": "bad_date",
    "2025-01-06 ,A,1,1": "bad_date",
    ",A,1,1": "bad_date",
    '2025-01-06,"",x,1': "no_code",
    "2025-01-06,A,1.234,1": "bad_number",
    "2025-01-06,A,1.,1": "bad_number",
    "2025-01-06,A,+1,1": "bad_number",
    "2025-01-06,A,1e2,1": "bad_number",
    "2025-01-06,A,１,1": "bad_number",
    "2025-01-06,A,10000000000,1": "bad_number",
    "2025-01-06,A,1,1.0": "bad_number",
    "2025-01-06,A,1,9223372036854775808": "bad_number",
    "2025-01-06,A,1,1 ": "bad_number",
}


def reference_parse_line(header: list[str], line: str) -> tuple:
    fields = next(csv.reader([line]))
    null_fields = (None,) * 8
    if len(fields) != len(header):
        return ("field_count", *null_fields)
    record = dict(zip(header, fields))
    try:
        day = datetime.fromisoformat(record["DT"]).date()
    except ValueError:
        return ("bad_date", *null_fields)
    if not record["TRADE_CODE"]:
        return ("no_code", *null_fields)
    numbers = [
        record.get(name)
        for name in ("OPEN", "HIGH", "LOW", "CLOSE", "VOLUME", "AMOUNT")
    ]
    if any(text and not re.fullmatch(r"-?\d+(\.\d\d?)?", text) for text in numbers):
        return ("bad_number", *null_fields)
    return (
        "ok",
        day,
        record["TRADE_CODE"],
        *(Decimal(text) if text else None for text in numbers),
    )


def test_import_matches_reference_parser(spark, sample_dir):
    expected = []
    for file in pq.read_table(f"{sample_dir}/history_files.parquet").to_pylist():
        header, *lines = re.split(
            r"\r?\n", (file["csv_text"] or "").removeprefix("\ufeff")
        )
        expected += [
            (file["file_id"], line_no, *reference_parse_line(header.split(","), line))
            for line_no, line in enumerate(lines, start=2)
            if line
        ]
    assert sorted(
        collect_sorted_tuples(history.history_csv_import(spark, sample_dir))
    ) == sorted(expected)


def test_import_classifies_and_quarantines_malformed_lines(spark, tmp_path, folder):
    text = "\r\n".join(['\ufeffDT,"TRADE_CODE",CLOSE,VOLUME', "", *STATUS_BY_LINE])
    archive = [{"file_id": -1, "file_name": "行情 1.csv", "csv_text": text}]
    data_dir = write_tables(tmp_path, history_files=archive)
    rows = (
        history.history_csv_import(spark, data_dir, folder.path)
        .orderBy("line_no")
        .collect()
    )
    assert (
        dict(zip(STATUS_BY_LINE, (row.status for row in rows), strict=True))
        == STATUS_BY_LINE
    )
    quoted_row = rows[1]
    assert (quoted_row.line_no, quoted_row.dt, quoted_row.trade_code) == (
        4,
        date(2025, 1, 6),
        'a,"b"',
    )
    assert (quoted_row.close_price, quoted_row.volume, quoted_row.amount) == (
        Decimal("-1.5"),
        None,
        None,
    )

    published = VersionStore(folder.child("imported")).latest().folder
    quarantined = dict(
        collect_sorted_tuples(
            spark.read.parquet(f"{published.path}/quarantine"), "text", "status"
        )
    )
    assert quarantined == {
        line: status for line, status in STATUS_BY_LINE.items() if status != "ok"
    }
    assert spark.read.parquet(f"{published.path}/bars").count() == len(
        STATUS_BY_LINE
    ) - len(quarantined)
    with pytest.raises(ValueError, match="no valid date"):
        history.history_csv_import(spark, data_dir, strict=True)


def test_import_preserves_header_and_line_numbers_across_splits(
    spark, settings, tmp_path, folder
):
    settings("spark.sql.files.maxPartitionBytes", 2000)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    lines = [
        "VOLUME,TRADE_CODE,DT",
        *(f"{line_no},A,2025-01-06" for line_no in range(2, 1000)),
    ]
    (input_dir / "one large.csv").write_text("\n".join(lines))
    imported_df = import_csv_files(Folder(spark, str(input_dir)), folder)
    assert sorted(collect_sorted_tuples(imported_df, "line_no", "volume")) == [
        (i, i) for i in range(2, 1000)
    ]


def test_exported_files_are_ordered_and_survive_failed_rerun(
    spark, awkward_dir, folder
):
    rows = (
        history.history_csv_export(spark, awkward_dir, folder.path)
        .orderBy("row_pos")
        .collect()
    )
    with stop_before_publishing(), pytest.raises(SimulatedCrash):
        history.history_csv_export(spark, awkward_dir, folder.path)
    files = sorted(Path(folder.path, "latest").glob("part-*.csv"))
    headers, bodies = zip(
        *(file.read_bytes().decode().split("\n", 1) for file in files)
    )
    assert headers == ("DT,TRADE_CODE,OPEN,HIGH,LOW,CLOSE,VOLUME,AMOUNT",) * 3
    assert "".join(bodies) == "".join(f"{row.csv_line}\n" for row in rows)
