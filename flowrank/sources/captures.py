"""Captures as they arrive: folders of per-day CSV files whose columns differ from file to file.

The first file by path sets the columns. Every other file is matched by column name, so it may
have them in another order, padded with blanks, lack some or have more. Files are read either
from a folder, or from a table that holds their lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.functions.expr import strip_ws
from flowrank.operators.meter import day_of

# A field in quotes may hold commas and doubled quotes. Each field follows a comma.
FIELD = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*+)'


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line as an array of text; a carriage return at its end is no data."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.regexp_replace(line, r"\r$", "")), F.lit(FIELD), F.lit(1))
    unquoted = F.transform(fields, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) > 1),
        F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    return F.when(line.contains('"'), unquoted).otherwise(fields)


def capture_headers(first_lines: DataFrame) -> DataFrame:
    """Trimmed column names per file, from the first lines (file_path, text) of the capture files."""
    return first_lines.where(F.lower("file_path").endswith(".csv")).select(
        "file_path", F.transform(csv_fields(F.col("text")), strip_ws).alias("names"))


def reference_columns(headers: DataFrame) -> list[str]:
    """The columns of the first file by path; a name counts once."""
    first = headers.orderBy("file_path").limit(1).collect()
    return list(dict.fromkeys(n for n in first[0]["names"] if n)) if first else []


def reconcile_headers(headers: DataFrame, columns: list[str]) -> DataFrame:
    """Per file what its header lacks of ``columns`` and has besides them.

    One row per file: file, n_columns, missing and extra (in the order of ``columns`` and of the
    file) and whether both are empty. The order of columns and padding make no difference.
    """
    wanted = F.array(*map(F.lit, columns)).cast("array<string>")
    names = F.filter("names", lambda n: n != "")
    df = headers.select("file_path", names.alias("names"))
    return df.select(
        F.col("file_path").alias("file"), F.size("names").alias("n_columns"),
        F.array_except(wanted, "names").alias("missing"), F.array_except("names", wanted).alias("extra")).withColumn(
        "matches", (F.size("missing") == 0) & (F.size("extra") == 0))


def typed_rows(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of text (record_id, file_path and ``columns``) as rows of the raw capture table.

    Measurements become numbers; text that is none becomes null. Only an empty label is null.
    """
    def number(c: str) -> Column:
        return strip_ws(F.col(f"`{c}`")).try_cast("double").alias(c)
    label = F.when(F.col("label") != "", F.col("label")) if "label" in columns else F.lit(None).cast("string")
    return rows.select(
        "record_id", day_of(F.substring_index("file_path", "/", -1)).alias("_day"),
        *[number(c) for c in columns if c != "label"], label.alias("label"))


def capture_rows(lines: DataFrame, headers: DataFrame, columns: list[str]) -> DataFrame:
    """Parse the lines (line_id, file_path, line_no, text) of capture files into the raw capture table.

    One row per line after a file's first one; blank lines are no rows. A field beyond the end of a
    line is null, as is a column that the file lacks.
    """
    place = F.transform(F.array(*map(F.lit, columns)).cast("array<string>"),
                        lambda c: F.array_position("names", c).cast("int") - 1)
    rows = (lines.where("line_no > 1").where(F.trim(F.regexp_replace("text", r"\s+", " ")) != "")
            .join(headers.select("file_path", place.alias("place")), "file_path")
            .select(F.col("line_id").alias("record_id"), "file_path", csv_fields(F.col("text")).alias("fields"), "place"))
    return typed_rows(rows.select(
        "record_id", "file_path",
        *[F.get("fields", F.get("place", F.lit(i))).alias(c) for i, c in enumerate(columns)]), columns)


def folder_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed column names of every CSV file below a folder: file_path and names."""
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(folder).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"), "value")
    first = lines.where("start = 0").groupBy("file_path").agg(F.min_by("value", "at").alias("text"))
    return capture_headers(first)


def folder_rows(spark: SparkSession, folder: str, headers: DataFrame, columns: list[str]) -> DataFrame:
    """The raw capture table of a folder of CSV files.

    Files with the same header are read together; there are few different ones. ``record_id``
    numbers the rows, but is another one on each read.
    """
    layouts = headers.groupBy("names").agg(F.collect_list("file_path").alias("files")).collect()
    parts = []
    for names, files in layouts:
        own = [f"c{i}" for i in range(len(names))]
        text = (spark.read.schema(", ".join(f"{c} string" for c in own)).option("header", True)
                .option("escape", '"').option("encoding", "UTF-8").csv(files))
        parts.append(text.select(
            F.col("_metadata.file_path").alias("file_path"),
            *[(F.col(own[names.index(c)]) if c in names else F.lit(None).cast("string")).alias(c) for c in columns]))
    if not parts:
        return spark.createDataFrame([], "record_id long, _day string, label string")
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return typed_rows(rows.withColumn("record_id", F.monotonically_increasing_id()), columns)
