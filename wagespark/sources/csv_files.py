"""Survey module CSV files read from a path or a folder.

Published module files differ in encoding and separator, also within one
folder. Each file's dialect comes from its own first line, by the rules for
uploaded files; lines are read and split in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .uploads import BOM, cell_of, cells_long, file_dialects, refusals, split_lines


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of uncompressed files, in the columns of uploaded lines.

    ``upload_id`` is the file's full path. Only a line feed ends a line.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("upload_id"), F.col("_metadata.file_size").alias("size"),
                     F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("line"))
             .withColumn("at", F.monotonically_increasing_id()))
    in_file = Window.partitionBy("upload_id")
    blocks = (lines.groupBy("upload_id", "size", "block")
              .agg(F.count("*").alias("lines"), F.sum(F.length("line") + 1).alias("bytes"))
              .select("upload_id", "block",
                      (F.sum("lines").over(in_file.orderBy("block")) - F.col("lines")).alias("before"),
                      # Spark drops a byte-order mark; the file is longer than its lines then.
                      (F.col("size") - F.sum("bytes").over(in_file) >= 2).alias("had_mark")))
    number = F.row_number().over(Window.partitionBy("upload_id", "block").orderBy("at"))
    first_with_mark = (F.col("line_no") == 1) & F.col("had_mark")
    return (lines.withColumn("number", number).join(blocks, ["upload_id", "block"])
            .withColumn("line_no", F.col("before") + F.col("number"))
            .select("upload_id", F.lit(None).cast("string").alias("session_id"),
                    F.lit(None).cast("string").alias("module_hint"), "line_no",
                    F.when(first_with_mark, F.concat(F.lit(BOM), "line")).otherwise(F.col("line")).alias("line")))


def read_csv_cells(spark: SparkSession, path: str, refused: str | None = None) -> DataFrame:
    """One row per file, data line and header column: file_name, line_no, column, cell.

    Files without a separator or with colliding names, and lines with more
    cells than their header, give no rows. With a path for ``refused``, they are
    written there with the reason.
    """
    lines = read_csv_lines(spark, path)
    dialects = file_dialects(lines)
    split = split_lines(lines, dialects)
    if refused:
        refusals(lines, dialects, split).write.parquet(refused)
    cells = cells_long(split)
    return cells.select(F.element_at(F.split("upload_id", "/"), -1).alias("file_name"),
                        "line_no", "column", "cell")


def read_survey_csv(spark: SparkSession, path: str) -> DataFrame:
    """One module's CSV file(s) as text cells under normalised names.

    The columns are those of all files; a file without a column has nulls
    there. Lines with more cells than their header are left out. A file
    without a separator or with colliding names is an error.
    """
    lines = read_csv_lines(spark, path)
    dialects = file_dialects(lines)
    unreadable = dialects.where("not readable").select("upload_id", "separator").first()
    if unreadable:
        reason = "header names collide" if unreadable["separator"] else "no separator splits the header"
        raise ValueError(f"{unreadable['upload_id']}: {reason}")
    headers = dialects.select(F.posexplode("names").alias("position", "name"))
    names = [row["name"] for row in headers.groupBy("name").agg(F.min("position").alias("position"))
             .orderBy("position", "name").collect()]
    if not names:
        raise ValueError(f"{path} is empty")
    return (split_lines(lines, dialects).where("not too_many")
            .select([cell_of(name).alias(name) for name in names]))
