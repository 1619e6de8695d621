"""Module CSV files of several dialects read to the same table.

The rows are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from wagespark.sources.csv_files import read_csv_cells, read_survey_csv

ROWS = [["1", "1", "866000", "40"], ["2", "1", "n/a", "48"], ["3", "2", "1.234,5", ""]]
HEADER = [" directorio ", "Orden", "p6500", "P6800 "]


def _write(folder, name, sep, encoding, bom, header=HEADER, rows=ROWS, quote_second=False):
    path = os.path.join(folder, name)
    lines = [sep.join(header)]
    for r in rows:
        cells = list(r)
        if quote_second:
            cells[2] = '"' + cells[2] + '"'
        lines.append(sep.join(cells))
    data = ("\r\n".join(lines) + "\r\n").encode(encoding)
    with open(path, "wb") as fh:
        fh.write((b"\xef\xbb\xbf" if bom else b"") + data)
    return path


@pytest.mark.parametrize("sep,encoding,bom", [
    (";", "latin-1", False), (",", "latin-1", False), ("\t", "utf-8", True),
    ("|", "utf-8", True), (";", "utf-8", True)])
def test_dialects_round_trip(spark, sep, encoding, bom):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    path = _write(folder, "ocupados.csv", sep, encoding, bom, quote_second=(sep == ","))
    df = read_survey_csv(spark, path)
    assert df.columns == ["DIRECTORIO", "ORDEN", "P6500", "P6800"]
    got = [[c if c is not None else "" for c in r] for r in df.orderBy("DIRECTORIO").collect()]
    assert got == ROWS


def test_one_column_file_is_rejected(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    path = os.path.join(folder, "bad.csv")
    with open(path, "w") as fh:
        fh.write("DIRECTORIO:ORDEN\n1:2\n")
    with pytest.raises(ValueError):
        read_survey_csv(spark, path)


def test_colliding_names_are_rejected(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    path = _write(folder, "dup.csv", ";", "latin-1", False,
                  header=["A", "a ", "B", "C"])
    with pytest.raises(ValueError):
        read_survey_csv(spark, path)


def test_every_file_of_a_folder_has_its_own_dialect(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    _write(folder, "a.csv", ";", "latin-1", False, rows=[["1", "Peña", "3,4", ""]])
    _write(folder, "b.csv", ",", "utf-8", True, rows=[["2", "Ibagué", "5", "6"]])
    _write(folder, "c.csv", "|", "utf-8", True, header=["Orden", "DIRECTORIO"], rows=[["Chía", "3"]])
    got = {tuple(row) for row in read_survey_csv(spark, folder).select("DIRECTORIO", "ORDEN", "P6500").collect()}
    assert got == {("1", "Peña", "3,4"), ("2", "Ibagué", "5"), ("3", "Chía", None)}
    cells = {tuple(row) for row in read_csv_cells(spark, folder).where("file_name = 'c.csv'").collect()}
    assert cells == {("c.csv", 2, "ORDEN", "Chía"), ("c.csv", 2, "DIRECTORIO", "3")}


def test_lines_are_numbered_across_blocks(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    _write(folder, "long.csv", ";", "utf-8", True, rows=[[str(i), "ñ", "x", "y"] for i in range(2, 2000)])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_csv_cells(spark, folder).where("column = 'DIRECTORIO'").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 1998 and all(str(row["line_no"]) == row["cell"] for row in rows)
