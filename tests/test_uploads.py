"""Uploaded CSV files: decoding, separators, quoting and per-session fits.

The files below are made up for the test; a plain Python reading of the
same bytes is the reference.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from wagespark.plans import uploads as jobs
from wagespark.sources import uploads

SEPS = [";", ",", "\t", "|"]


def _split(text: str, sep: str) -> list[str]:
    cells, cur, quoted = [], "", False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == sep and not quoted:
            cells.append(cur)
            cur = ""
        else:
            cur += ch
    cells.append(cur)
    out = []
    for c in cells:
        if len(c) >= 2 and c.startswith('"') and c.endswith('"'):
            c = c[1:-1].replace('""', '"')
        out.append(c)
    return out


def _reference(files: dict[int, list[bytes]]):
    """Python reading of each file: dialect and the accepted cells."""
    result = {}
    for uid, lines in files.items():
        first = lines[0]
        enc = "utf-8" if first.startswith(b"\xef\xbb\xbf") else "latin-1"
        decoded = []
        for i, raw in enumerate(lines):
            if i == 0 and enc == "utf-8":
                raw = raw[3:]
            text = raw.decode(enc)
            if text.endswith("\r"):
                text = text[:-1]
            decoded.append(text)
        sep = next((s for s in SEPS if len(_split(decoded[0], s)) > 1), None)
        if sep is None:
            result[uid] = (enc, None, None, [])
            continue
        names = [n.lstrip("\ufeff").strip().upper() for n in _split(decoded[0], sep)]
        if len(set(names)) != len(names):
            result[uid] = (enc, sep, None, [])
            continue
        cells = []
        for no, text in enumerate(decoded[1:], start=2):
            parts = _split(text, sep)
            if len(parts) > len(names):
                continue
            for j, name in enumerate(names):
                cells.append((no, name, parts[j] if j < len(parts) else None))
        result[uid] = (enc, sep, names, cells)
    return result


# Made-up uploads: Latin-1 with ';', UTF-8 with a BOM and tabs, quoted
# commas, a file with no usable separator, and one with colliding names.
FILES = {
    1: [b"DIRECTORIO;SECUENCIA_P; orden ;P6500;P6800\r", b"10;1;1;1.200.000;48\r",
        b"10;1;2;n/a;40\r", b"11;1;1;900000;40;extra\r", b"12;1\r", "13;1;1;caf\xe9;8".encode(
            "latin-1")],
    2: [b"\xef\xbb\xbfdirectorio\tSECUENCIA_P\tORDEN\tP6040\tP3271\tP3042",
        b"10\t1\t1\t30\t1\t11", b"10\t1\t2\t25\t2\t16", "11\t1\t1\t40\t2\t5\tñ".encode()],
    3: [b'DIRECTORIO,NOTE,ORDEN', b'1,"a, b",2', b'2,"say ""hi""",3', b'3,,4'],
    4: [b"DIRECTORIO:ORDEN", b"1:2"],
    5: [b"A;a;B", b"1;2;3"],
}


def _lines(spark):
    rows = [(uid, uid, "ocupados" if uid != 2 else "caracteristicas", no + 1, line)
            for uid, lines in FILES.items() for no, line in enumerate(lines)]
    return spark.createDataFrame(
        rows, "upload_id long, session_id long, module_hint string, line_no int, line binary")


def test_dialects_and_cells_match_python(spark):
    lines = _lines(spark)
    dialects = {r["upload_id"]: r for r in uploads.file_dialects(lines).collect()}
    split = uploads.split_lines(lines, uploads.file_dialects(lines))
    cells = uploads.cells_long(split).collect()
    ref = _reference(FILES)
    for uid, (enc, sep, names, expected) in ref.items():
        d = dialects[uid]
        assert d["encoding"] == ("UTF-8" if enc == "utf-8" else "ISO-8859-1")
        assert d["separator"] == sep
        assert d["readable"] == (names is not None)
        got = sorted((r["line_no"], r["column"], r["cell"]) for r in cells
                     if r["upload_id"] == uid)
        assert got == sorted(expected, key=lambda t: (t[0], t[1], t[2] is None, t[2] or ""))
    too_many = split.where(F.col("too_many")).select("upload_id", "line_no").collect()
    assert sorted((r[0], r[1]) for r in too_many) == [(1, 4), (2, 4)]


def test_upload_table_matches_python(spark, sf_medium):
    import duckdb
    path = os.path.join(sf_medium, "upload_lines.parquet")
    rows = duckdb.sql(f"SELECT upload_id, line_no, line FROM '{path}' ORDER BY 1, 2").fetchall()
    files: dict[int, list[bytes]] = {}
    for uid, _, line in rows:
        files.setdefault(uid, []).append(bytes(line))
    ref = _reference(files)
    got = jobs.read_module_uploads(spark, sf_medium).collect()
    for uid, (_, _, _, expected) in ref.items():
        mine = sorted((r["line_no"], r["column"], r["cell"] if r["cell"] is not None else "\0")
                      for r in got
                      if r["upload_id"] == uid)
        assert mine == sorted((a, b, c if c is not None else "\0") for a, b, c in expected)
    dialects = {r["upload_id"]: r for r in jobs.upload_file_dialects(spark, sf_medium).collect()}
    for uid, (_, sep, names, _) in ref.items():
        assert dialects[uid]["separator"] == sep
        assert dialects[uid]["columns"] == (len(names) if names else None)


def test_session_fit_runs(spark, sf_medium):
    coefs = jobs.upload_session_to_coefficients(spark, sf_medium).collect()
    sessions = {r["session_id"] for r in coefs}
    readable = {r["session_id"] for r in jobs.upload_file_dialects(spark, sf_medium).collect()
                if r["readable"]}
    assert sessions <= readable
    for r in coefs:
        assert r["term"] in {"intercept", "education", "experience", "experience_sq"}


def test_quotes_and_line_ends_of_odd_lines(spark):
    """The lines are made up for the test."""
    many = ";".join(['"a;b"'] * 20_000)
    lines = ['1;2;"x;4', '"a;""b""";c', "a;b\r\r", "\x01a;\x01b;", many]
    rows = spark.createDataFrame([(i, line.encode()) for i, line in enumerate(lines)], "i int, line binary")
    text = uploads.decode_line(F.col("line"), F.lit(uploads.LATIN1), F.lit(False))
    cells = F.transform(uploads.split_cells(text, F.lit(";")), uploads.unquote)
    got = [row["cells"] for row in rows.select("i", cells.alias("cells")).orderBy("i").collect()]
    assert got[:4] == [["1", "2", '"x;4'], ['a;"b"', "c"], ["a", "b\r"], ["\x01a", "\x01b", ""]]
    assert got[4] == ["a;b"] * 20_000


def test_refused_files_and_lines_have_a_reason(spark):
    """Three made-up files: one without a separator, one with equal names, one with an overlong line."""
    rows = [(1, 1, "a b c"), (1, 2, "1 2 3"), (2, 1, "x;X "), (2, 2, "1;2"), (3, 1, "x;y"), (3, 2, "1;2;3"), (3, 3, "1;2")]
    lines = spark.createDataFrame([(u, u, "ocupados", n, bytearray(t.encode())) for u, n, t in rows],
                                  "upload_id long, session_id long, module_hint string, line_no int, line binary")
    dialects = uploads.file_dialects(lines)
    found = uploads.refusals(lines, dialects, uploads.split_lines(lines, dialects)).collect()
    assert sorted((r["upload_id"], r["line_no"], r["reason"], bytes(r["line"]).decode()) for r in found) == [
        (1, 1, "no separator splits the header", "a b c"), (2, 1, "header names collide", "x;X "),
        (3, 2, "3 cells under 2 names", "1;2;3")]
