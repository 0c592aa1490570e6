"""Header CSV folders and gzip stages, written as versions.

A CSV sink "replaces" its previous output by writing a complete new version
folder (``<target>/v-<utc stamp>-<id>``) and never deletes what it did not
create in the same run; readers take the newest complete version (one that
has Spark's ``_SUCCESS`` marker). A half-written version is never read, and an
empty input writes nothing, so the previous version stays current.

Writer options keep text exact: fields holding a comma, quote or line break
are quoted, inner quotes doubled, nulls written as empty fields, and no
leading or trailing spaces trimmed. Files are many part files, so a reader can
split the work even when each gzip file is unsplittable.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.numbers import to_decimal_number, to_whole_number
from tillroll.functions.times import strict_timestamp_text
from tillroll.session import new_run_dir
from tillroll.sources.landed_csv import header_records, landed_records

log = logging.getLogger(__name__)

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
}


def _new_version(target: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{target.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, target: str) -> str | None:
    """The newest complete version folder under ``target``, or None."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = sorted(
        (status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith("v-") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}/{name}/_SUCCESS")):
            return f"{target.rstrip('/')}/{name}"
    return None


def write_csv_folder(df: DataFrame, target: str, compression: str | None = None) -> str | None:
    """Write ``df`` as a new header-CSV version of ``target``; None for empty input."""
    if df.isEmpty():
        log.warning("no rows to write to %s; the previous files stay", target)
        return None
    if len(df.columns) == 1:
        # A row without any value would be an empty line, which readers skip; a quoted empty field reads as null.
        df = df.select(F.coalesce(F.col(f"`{df.columns[0]}`").cast("string"), F.lit("")).alias(df.columns[0]))
    version = _new_version(target)
    writer = df.write.options(**WRITE_OPTIONS)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(version)
    log.info("wrote %s", version)
    return version


def read_csv_folder(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Read the current version of a CSV folder with ``schema`` (columns by position)."""
    version = latest_version(spark, target)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(version)


def csv_sink(df: DataFrame, target: str) -> DataFrame:
    """Replace ``target``'s CSV files with ``df`` (nothing for empty input); read back.

    Nested values cannot go into a CSV cell; convert them first (for ratings,
    ``functions.rating_to_json``).
    """
    write_csv_folder(df, target)
    return read_csv_folder(df.sparkSession, target, df.schema)


def stage_gzip(df: DataFrame, stage: str, name: str) -> DataFrame:
    """Land ``df`` in ``stage/name`` as gzip CSV, replacing only that name; read back."""
    target = f"{stage.rstrip('/')}/{name}"
    write_csv_folder(df, target, compression="gzip")
    return read_csv_folder(df.sparkSession, target, df.schema)


def file_headers(files: DataFrame) -> DataFrame:
    """``(file_id, header)``: each file's column names, with the how-manieth of its name each one is.

    A column without a name is called ``column``.
    """
    names = F.transform("fields", lambda name: F.coalesce(F.trim(name), F.lit("column")))
    named = header_records(files).select("file_id", names.alias("names"))
    numbered = F.transform("names", lambda name, i: F.struct(
        name.alias("name"), F.size(F.filter(F.slice("names", F.lit(1), i + 1), lambda other: other == name)).alias("number")))
    return named.select("file_id", numbered.alias("header"))


def column_names(keys: list[tuple[str, int]], taken: tuple[str, ...]) -> list[str]:
    """A column name for each header name and number: ``qty``, ``qty_2`` for its second column, and so on.

    Names differ from each other and from those ``taken`` also when case is ignored.
    """
    used, chosen = {name.lower() for name in taken}, []
    for name, number in keys:
        column = name if number == 1 else f"{name}_{number}"
        while column.lower() in used:
            number += 1
            column = f"{name}_{number}"
        used.add(column.lower())
        chosen.append(column)
    return chosen


def infer_column_types(records: DataFrame, keys: list[tuple[str, int]], names: list[str]) -> DataFrame:
    """Type the fields of header-CSV records, inferring each column's type from its values.

    ``records`` holds a ``row`` map from header name and number to text per record, and the
    text of records without one in ``_corrupt_record``. A
    column becomes ``bigint`` when every non-null value is a whole number,
    ``double`` when every value is a decimal number, ``timestamp_ntz`` when
    every value is a 'YYYY-MM-DD HH:MM:SS' time, and stays ``string``
    otherwise. The inference is one distributed aggregation over the values.
    """
    values = [F.try_element_at("row", F.struct(F.lit(name).alias("name"), F.lit(number).alias("number")))
              for name, number in keys]
    checks = []
    for i, v in enumerate(values):
        checks += [
            F.count(v).alias(f"n{i}"),
            F.count(to_whole_number(v)).alias(f"w{i}"),
            F.count(to_decimal_number(v)).alias(f"d{i}"),
            F.count(strict_timestamp_text(v)).alias(f"t{i}"),
        ]
    stats = records.agg(*checks).first()
    typed = []
    for i, (name, v) in enumerate(zip(names, values)):
        n = stats[f"n{i}"]
        if n and stats[f"w{i}"] == n:
            typed.append(to_whole_number(v).alias(name))
        elif n and stats[f"d{i}"] == n:
            typed.append(to_decimal_number(v).alias(name))
        elif n and stats[f"t{i}"] == n:
            typed.append(strict_timestamp_text(v).alias(name))
        else:
            typed.append(v.alias(name))
    return records.select("file_name", "line_no", *typed, "_corrupt_record")


def csv_scan_inferred(files: DataFrame, prefix: str = "") -> DataFrame:
    """Read the landed files whose name starts with ``prefix`` by column name, types inferred.

    Each record's fields are bound to the names in its own file's header, so
    files with columns in different orders line up. A record whose field count
    differs from its header's has null in all columns and its whole text in
    ``_corrupt_record``. Columns are the names of all headers, in order of first
    appearance by file; one that a header repeats gets a number.
    """
    chosen = files.filter(F.col("file_name").startswith(prefix))
    headers = file_headers(chosen)
    # One row per different column name reaches the driver, however many files there are.
    first = headers.select("file_id", F.posexplode("header").alias("place", "key")).groupBy("key").agg(
        F.min(F.struct("file_id", "place")).alias("first"))
    keys = [tuple(row["key"]) for row in first.orderBy("first", "key").collect()]
    fits = F.size("fields") == F.size("header")
    path = new_run_dir(files.sparkSession, "csv-scan")
    landed_records(chosen).join(headers, "file_id").select(
        "file_name", "line_no", F.when(fits, F.map_from_arrays("header", "fields")).alias("row"),
        F.when(~fits, F.col("raw_text")).alias("_corrupt_record"),
    ).write.parquet(path)
    names = column_names(keys, ("file_name", "line_no", "_corrupt_record"))
    return infer_column_types(files.sparkSession.read.parquet(path), keys, names)
