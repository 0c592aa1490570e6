"""Removes lines that many documents share, such as menus, notices and footers.

The number of documents that hold each line is kept in runs: tables of line hashes
sorted by hash. Documents are counted in batches. Each batch first drops the hashes that
some run already counts as shared, by a merge join with the run, and then adds a run of
its own. Runs of one level are merged into one of the next level when there are
``FANOUT`` of them, so a line's count is spread over few runs however many batches came.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import keep
from tillroll.session import new_run_dir

BLANKS = b" \t\n\v\f\r"
LEAST_DOCUMENTS = 10
BATCHES = 4
FANOUT = 2


class LineRuns:
    """How many documents hold each line, counted batch by batch.

    A run is a table ``(line, n)`` that is bucketed and sorted by ``line``, so runs
    are merged and searched without shuffling them again. Use it in a ``with`` block,
    which removes the runs at its end.
    """

    def __init__(self, spark: SparkSession, enough: int = LEAST_DOCUMENTS, fanout: int = FANOUT):
        self.spark, self.enough, self.fanout = spark, enough, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = [[]]
        self.database = f"line_runs_{uuid.uuid4().hex}"

    def __enter__(self) -> LineRuns:
        self.spark.sql(f"CREATE DATABASE {self.database} LOCATION '{new_run_dir(self.spark, 'line-runs')}'")
        return self

    def __exit__(self, *_) -> None:
        self.spark.sql(f"DROP DATABASE {self.database} CASCADE")

    def add(self, batch: DataFrame) -> None:
        """Count ``batch(line, n)``, a row for each line, but for lines that a run counts as shared already."""
        for level in self.levels:
            for run in level:
                batch = batch.join(run.where(F.col("n") >= self.enough).select("line").hint("merge"), "line", "left_anti")
        self._write(batch, 0)

    def _write(self, rows: DataFrame, level: int) -> None:
        name = f"{self.database}.run_{uuid.uuid4().hex}"
        rows.write.bucketBy(self.buckets, "line").sortBy("line").saveAsTable(name)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(self.spark.table(name))
        if len(self.levels[level]) == self.fanout:
            merged, self.levels[level] = self._merged(self.levels[level]), []
            self._write(merged, level + 1)

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        def both(one: DataFrame, other: DataFrame) -> DataFrame:
            n = F.coalesce("n", F.lit(0)) + F.coalesce("m", F.lit(0))
            return one.join(other.withColumnRenamed("n", "m").hint("merge"), "line", "full").select("line", n.alias("n"))

        return reduce(both, runs)

    def shared(self) -> DataFrame:
        """``(line)``: the lines that enough documents hold."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("n") >= self.enough).select("line")


def list_lines(docs: DataFrame) -> DataFrame:
    """``(doc, at, line, first)`` for each line of ``docs(doc, text, batch)`` that is not blank, and its ``batch``.

    ``line`` is a 128-bit hash of the line without blanks at its ends and with A-Z as
    a-z; ``first`` marks its first place in the document.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, number in zip(*(column.to_pylist() for column in batch.columns)):
                seen = set()
                for at, line in enumerate((text or b"").lower().split(b"\n")):
                    if line := line.strip(BLANKS):
                        key = xxhash.xxh3_128_digest(line)
                        rows.append((doc, at, key, key not in seen, number))
                        seen.add(key)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], schema=pa.schema([
                    ("doc", pa.binary()), ("at", pa.int32()), ("line", pa.binary()), ("first", pa.bool_()),
                    ("batch", pa.int32())]))

    return docs.select("doc", F.col("text").cast("binary"), "batch").mapInArrow(
        find, "doc binary, at int, line binary, first boolean, batch int")


def without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Each text without its lines at the ``dropped`` places, and how many it had."""
    rows = []
    for text, at in zip(texts.to_pylist(), dropped.to_pylist()):
        lines = (text or "").split("\n")
        gone = set(at or ())
        rows.append({"text": "\n".join(line for i, line in enumerate(lines) if i not in gone), "n_lines": len(lines)})
    return pa.array(rows, pa.struct([("text", pa.string()), ("n_lines", pa.int64())]))


def drop_shared_lines(docs: DataFrame, least: int = LEAST_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)`` for each row of ``docs(doc_id, text)``, without shared lines.

    A line that ``least`` documents or more hold goes from all of them; blanks at its
    ends and the case of A-Z don't matter, and blank lines stay. ``n_lines`` counts the
    lines before. A null or empty text is one empty line. Repeated rows each give a row
    and count as documents of their own. Other columns are ignored.
    """
    # Documents with the same id and text lose the same lines.
    doc = F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit("\n"),
                                 F.coalesce("text", F.lit("")))))
    keyed = docs.select("doc_id", "text", doc.alias("doc"))
    lines = keep(list_lines(keyed.withColumn("batch", F.spark_partition_id() % batches)), "lines", by=["batch"])
    with LineRuns(docs.sparkSession, least) as runs:
        for number in range(batches):
            batch = lines.where((F.col("batch") == number) & F.col("first"))
            runs.add(batch.groupBy("line").agg(F.count("*").alias("n")))
        shared = keep(runs.shared(), "shared-lines")
    dropped = keep(lines.join(shared, "line", "left_semi").groupBy("doc").agg(F.collect_set("at").alias("dropped")), "dropped")

    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, places in columns:
            yield without_lines(texts, places)

    rest = F.arrow_udf(cut, "struct<text:string,n_lines:bigint>")("text", "dropped")
    return keyed.join(dropped, "doc", "left").select("doc_id", rest.alias("rest"), F.size(
        F.coalesce("dropped", F.array())).cast("long").alias("n_dropped")).select(
        "doc_id", "rest.text", "rest.n_lines", "n_dropped")
