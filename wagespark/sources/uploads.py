"""Uploaded survey CSV files, stored one physical line per row.

Analysts upload the survey's two modules as CSV files of unknown encoding
and separator. The upload table keeps each file's raw bytes line by line
(``upload_id``, ``line_no``, ``line``), so files are decoded and split in
parallel, line by line, with Spark expressions only:

* a file whose first line starts with a UTF-8 byte-order mark is UTF-8
  (the mark is dropped), any other file is Latin-1;
* one trailing carriage return per line is dropped;
* the separator is the first of ``;``, ``,``, tab and ``|`` that splits the
  header into more than one cell;
* cells split on the separator outside double quotes; a quoted cell loses
  its quotes and doubled quotes become one;
* header names lose leading byte-order marks and surrounding white space
  and are upper-cased; a file whose names collide is unreadable.

Per-file facts (encoding, separator, header names) come from the header
line alone and are joined back to the data lines by ``upload_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import EDGE_SPACE

# Candidate separators, in the order they are tried.
SEPARATORS = [";", ",", "\t", "|"]
BOM = b"\xef\xbb\xbf"
UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"


def split_cells(text: Column, sep: Column) -> Column:
    """Cells of a line for the file's separator (NULL separator: NULL).

    Every second part between double quotes is quoted text; a quote that is
    never closed reaches to the end of the line.
    """
    mark, escape, cut = F.lit("\x01"), F.lit("\x01a"), F.lit("\x01b")
    parts = F.split(F.replace(text, mark, escape), '"', -1)
    marked = F.array_join(F.transform(
        parts, lambda part, i: F.when(i % 2 == 0, F.replace(part, sep, cut)).otherwise(part)), '"')
    cells = F.transform(F.split(marked, "\x01b", -1), lambda cell: F.replace(cell, escape, mark))
    return F.when(sep.isNotNull(), cells)


def unquote(cell: Column) -> Column:
    """Remove enclosing double quotes and undouble inner quotes."""
    quoted = cell.rlike(r'(?s)^".*"$') & (F.length(cell) >= 2)
    inner = F.regexp_replace(F.regexp_extract(cell, r'(?s)^"(.*)"$', 1), '""', '"')
    return F.when(quoted, inner).otherwise(cell)


def decode_line(line: Column, encoding: Column, first: Column) -> Column:
    """Decode one raw line; drop the byte-order mark of line 1 and one CR."""
    has_bom = F.substring(line, 1, 3) == F.lit(BOM)
    body = F.when(first & has_bom, line.substr(F.lit(4), F.length(line))).otherwise(line)
    text = F.when(encoding == UTF8, F.decode(body, UTF8)).otherwise(F.decode(body, LATIN1))
    return F.regexp_replace(text, r"\r\z", "")


def normalize_name(raw: Column) -> Column:
    """Header name: leading U+FEFF removed, edge white space stripped, upper case."""
    return F.upper(F.regexp_replace(F.regexp_replace(raw, r"^\x{FEFF}+", ""), EDGE_SPACE, ""))


def file_dialects(lines: DataFrame) -> DataFrame:
    """One row per file: encoding, separator, header cells, names, readability."""
    header = lines.where(F.col("line_no") == 1).select(
        "upload_id", "session_id", "module_hint", "line")
    enc = F.when(F.substring("line", 1, 3) == F.lit(BOM), F.lit(UTF8)).otherwise(F.lit(LATIN1))
    header = header.withColumn("encoding", enc).withColumn(
        "text", decode_line(F.col("line"), F.col("encoding"), F.lit(True)))
    sep = None
    for s in SEPARATORS:
        works = F.size(split_cells(F.col("text"), F.lit(s))) > 1
        sep = F.when(works, F.lit(s)) if sep is None else sep.when(works, F.lit(s))
    header = header.withColumn("separator", sep)
    raw = F.transform(split_cells(F.col("text"), F.col("separator")), unquote)
    header = header.withColumn("raw_names", raw).withColumn(
        "names", F.transform(F.col("raw_names"), normalize_name))
    unique = F.size(F.array_distinct(F.col("names"))) == F.size(F.col("names"))
    readable = F.col("separator").isNotNull() & F.coalesce(unique, F.lit(False))
    counts = lines.where(F.col("line_no") > 1).groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("data_lines"))
    return (header.withColumn("readable", readable)
            .join(counts, "upload_id", "left")
            .select("upload_id", "session_id", "module_hint", "encoding", "separator",
                    "readable", "raw_names", "names",
                    F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines")))


def split_lines(lines: DataFrame, dialects: DataFrame) -> DataFrame:
    """Data lines of readable files with their cells and the file's names.

    Adds ``cells`` (unquoted) and ``too_many`` (more cells than the header).
    """
    info = dialects.where("readable").select("upload_id", "encoding", "separator", "names")
    data = lines.where(F.col("line_no") > 1).join(info, "upload_id")
    text = decode_line(F.col("line"), F.col("encoding"), F.lit(False))
    cells = F.transform(split_cells(text, F.col("separator")), unquote)
    return (data.withColumn("cells", cells)
            .withColumn("too_many", F.size("cells") > F.size("names"))
            .drop("line"))


def refusals(lines: DataFrame, dialects: DataFrame, split: DataFrame) -> DataFrame:
    """What was not read, and why: ``upload_id``, ``line_no``, ``reason`` and the raw ``line``.

    A refused file is one row, with its header line; an overlong line is one row too.
    """
    reason = (F.when(F.col("separator").isNull(), F.lit("no separator splits the header"))
              .otherwise(F.lit("header names collide")))
    files = dialects.where(~F.col("readable")).select("upload_id", F.lit(1).alias("line_no"), reason.alias("reason"))
    overlong = split.where("too_many").select("upload_id", F.col("line_no").cast("int"), F.concat(
        F.size("cells"), F.lit(" cells under "), F.size("names"), F.lit(" names")).alias("reason"))
    return files.unionByName(overlong).join(lines.select("upload_id", F.col("line_no").cast("int"), "line"),
                                            ["upload_id", "line_no"])


def header_cells(dialects: DataFrame) -> DataFrame:
    """One row per readable file and header cell: position, raw and normal name."""
    return dialects.where("readable").select(
        "upload_id", F.posexplode(F.arrays_zip("raw_names", "names")).alias("p", "h")
    ).select("upload_id", (F.col("p") + 1).cast("int").alias("position"),
             F.col("h.raw_names").alias("raw_name"), F.col("h.names").alias("name"))


def cells_long(split: DataFrame) -> DataFrame:
    """One row per accepted data line and header column, with the cell text."""
    ok = split.where(~F.col("too_many"))
    return ok.select(
        "upload_id", F.col("line_no").cast("int").alias("line_no"),
        F.posexplode("names").alias("p", "column"), "cells"
    ).select("upload_id", "line_no", "column",
             F.try_element_at(F.col("cells"), (F.col("p") + 1).cast("int")).alias("cell"))


def cell_of(name: str) -> Column:
    """The cell under header ``name`` in a split line (NULL if absent)."""
    pos = F.array_position(F.col("names"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.try_element_at(F.col("cells"), pos))


def has_column(name: str) -> Column:
    return F.array_contains(F.col("names"), F.lit(name))
