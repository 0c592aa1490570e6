"""A three-layer table store (staging, core, analytics) on Parquet and the Spark catalog.

Each layer is a catalog database; each table is an external Parquet table whose
location is a version folder under the store's root. Tables are never updated
in place:

* ``publish`` writes a complete new version into a fresh folder and then
  points the table at it. If the write fails, the table still points at the
  old version, so readers never see a half-written table, and a plan may read
  the current version while writing the next.
* ``append`` adds files to the current version through Spark's commit
  protocol; a failed job commits nothing.
* ``adopt`` registers existing Parquet data as a table's current version
  without copying it. The store never writes into a location it does not own:
  the first append to an adopted table first publishes a copy under the root.
* Views are stored as SQL text over the catalog tables, so they resolve the
  current version each time they are read.

The store assumes one writer per table at a time (a scheduled pipeline);
two concurrent publishes of one table both succeed and the later one wins.
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import logging
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.session import new_run_dir

log = logging.getLogger(__name__)

LAYERS = ("staging", "core", "analytics")
# Name endings of an adopted table's own data and of the rows appended to it.
ADOPTED = "__adopted"
ADDED = "__added"


def _plain_path(path: str) -> str:
    """A path without a ``file:`` scheme, for comparing local locations."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return path.rstrip("/")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """Layered tables under ``root``; ``prefix`` is prepended to database names."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    @classmethod
    def for_run(cls, spark: SparkSession, label: str) -> "Warehouse":
        """A new, empty store in a unique folder under the session's shared folder.

        Its layer databases carry a prefix unique to the run, so runs sharing a
        session never see each other's tables.
        """
        store = cls(spark, new_run_dir(spark, label), prefix=f"run_{uuid.uuid4().hex[:12]}_")
        store.create_layers()
        return store

    @classmethod
    def open(cls, spark: SparkSession, root: str, prefix: str = "") -> "Warehouse":
        """Open a store kept under ``root``, registering each table's newest version.

        Versions are folders named by their UTC write time, so the newest one
        holding Spark's ``_SUCCESS`` marker is the current version; a new
        Spark application picks up where the last one left off. Views are
        SQL text in the session catalog and are created again by their jobs.
        """
        store = cls(spark, root, prefix)
        store.create_layers()
        for layer in LAYERS:
            for table in store._list_dirs(f"{store.root}/{layer}"):
                version = store._newest_version(f"{store.root}/{layer}/{table}")
                if version is not None:
                    try:
                        schema = spark.read.parquet(version).schema
                    except Exception as exc:
                        log.warning("skipping %s.%s: no readable version (%s)", layer, table, exc)
                        continue
                    name = store.name(layer, table)
                    spark.sql(f"DROP TABLE IF EXISTS {name}")
                    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet LOCATION '{version}'")
        return store

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def _list_dirs(self, path: str) -> list[str]:
        fs, jpath = self._fs(path)
        if not fs.exists(jpath):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())

    def _newest_version(self, path: str) -> str | None:
        for name in reversed(self._list_dirs(path)):
            if name.startswith("v-"):
                fs, marker = self._fs(f"{path}/{name}/_SUCCESS")
                if fs.exists(marker):
                    return f"{path}/{name}"
        return None

    # -- names -------------------------------------------------------------

    def database(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; layers are {LAYERS}")
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"`{self.database(layer)}`.`{table}`"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{table}")

    def location(self, layer: str, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}").collect()
        for row in rows:
            if row["col_name"] == "Location":
                return row["data_type"]
        raise LookupError(f"no location for {self.name(layer, table)}")

    def _new_version_dir(self, layer: str, table: str) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.root}/{layer}/{table}/v-{stamp}-{uuid.uuid4().hex[:8]}"

    # -- layers and tables ---------------------------------------------------

    def create_layers(self) -> None:
        """Create the three layer databases if they are absent."""
        for layer in LAYERS:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` LOCATION '{self.root}/{layer}'"
            )

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def _point_to(self, layer: str, table: str, path: str, schema: T.StructType) -> None:
        name = self.name(layer, table)
        self._forget_added(layer, table)
        if self.exists(layer, table):
            current = self.table(layer, table).schema
            if [(f.name, f.dataType) for f in current.fields] == [(f.name, f.dataType) for f in schema.fields]:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                self.spark.sql(f"REFRESH TABLE {name}")
                return
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet LOCATION '{path}'")

    def create_or_replace_table(self, layer: str, table: str, schema: T.StructType) -> DataFrame:
        """Reset ``table`` to empty with exactly ``schema``, whatever it held before."""
        path = self._new_version_dir(layer, table)
        self.spark.createDataFrame([], schema).write.parquet(path)
        name = self.name(layer, table)
        self._forget_added(layer, table)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet LOCATION '{path}'")
        log.info("reset %s to an empty table", name)
        return self.table(layer, table)

    def publish(self, layer: str, table: str, df: DataFrame, label: str = "") -> DataFrame:
        """Write ``df`` as the table's new version and switch the table to it.

        ``label``, a name without dashes, becomes part of the version's name (see ``version_label``).
        """
        path = self._new_version_dir(layer, table) + (f"-{label}" if label else "")
        df.write.parquet(path)
        self._point_to(layer, table, path, df.schema)
        log.info("published a new version of %s", self.name(layer, table))
        return self.table(layer, table)

    def version_label(self, layer: str, table: str) -> str | None:
        """The label that the table's current version was published with, if any."""
        if self._is_view(layer, table):
            return None
        version = self.location(layer, table).rstrip("/").rpartition("/")[2]
        parts = version.split("-")
        return parts[3] if parts[0] == "v" and len(parts) == 4 else None

    def adopt(self, layer: str, table: str, path: str, schema: T.StructType) -> DataFrame:
        """Register Parquet data at ``path`` as the table's current version, in place.

        Rows that this store appended to it in an earlier session are read with it.
        """
        name = self.name(layer, table)
        self._drop(layer, table)
        self.spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet LOCATION '{path}'")
        if self.exists(layer, table + ADDED):
            self._read_with_added(layer, table)
        return self.table(layer, table)

    def _is_view(self, layer: str, table: str) -> bool:
        return self.exists(layer, table) and self.spark.catalog.getTable(
            f"{self.database(layer)}.{table}").tableType == "VIEW"

    def _drop(self, layer: str, table: str) -> None:
        kind = "VIEW" if self._is_view(layer, table) else "TABLE"
        self.spark.sql(f"DROP {kind} IF EXISTS {self.name(layer, table)}")

    def _forget_added(self, layer: str, table: str) -> None:
        """Before a whole new version: start without the rows appended to the adopted one."""
        if self._is_view(layer, table):
            added = table + ADDED
            schema = self.table(layer, added).schema
            self._drop(layer, table)
            self.create_or_replace_table(layer, added, schema)

    def _read_with_added(self, layer: str, table: str) -> None:
        """Make ``table`` a view of its adopted data and the rows this store appends."""
        path, schema = self.location(layer, table), self.table(layer, table).schema
        adopted = self.name(layer, table + ADOPTED)
        self.spark.sql(f"DROP TABLE IF EXISTS {adopted}")
        self.spark.sql(f"CREATE TABLE {adopted} ({_ddl(schema)}) USING parquet LOCATION '{path}'")
        if not self.exists(layer, table + ADDED):
            self.create_or_replace_table(layer, table + ADDED, schema)
        self._drop(layer, table)
        self.spark.sql(f"CREATE VIEW {self.name(layer, table)} AS SELECT * FROM {adopted} "
                       f"UNION ALL SELECT * FROM {self.name(layer, table + ADDED)}")

    def owns(self, layer: str, table: str) -> bool:
        """Whether appends to the table go to data under this store's root."""
        return self._is_view(layer, table) or _plain_path(self.location(layer, table)).startswith(_plain_path(self.root) + "/")

    def append(self, layer: str, table: str, df: DataFrame) -> None:
        """Append ``df`` (columns by name) to the table's current version.

        Rows for an adopted table go to a table of their own, which is read
        together with it, so appends neither touch nor copy data that the store
        does not own.
        """
        if not self.owns(layer, table):
            self._read_with_added(layer, table)
        name = self.name(layer, table + ADDED if self._is_view(layer, table) else table)
        columns = self.table(layer, table).columns
        df.select(*columns).write.insertInto(name)
        self.spark.sql(f"REFRESH TABLE {name}")

    def create_view(self, layer: str, view: str, select_sql: str) -> None:
        """Create or replace a view; ``select_sql`` names tables as ``{core}.x`` etc."""
        names = {layer_name: f"`{self.database(layer_name)}`" for layer_name in LAYERS}
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, view)} AS {select_sql.format(**names)}")

    def scratch_dir(self, label: str) -> str:
        """A fresh folder under the store's root for intermediate results."""
        return f"{self.root}/_scratch/{label}-{uuid.uuid4().hex[:10]}"

    @contextlib.contextmanager
    def scratch(self) -> Iterator[Callable[[str, DataFrame], DataFrame]]:
        """Intermediate results that last as long as a ``with`` block.

        The block gets a function of a label and a DataFrame, which writes the
        rows to a new folder and reads them back. Those folders are removed at
        the end of the block, so no DataFrame that reads them may leave it.
        """
        made: list[str] = []

        def keep(label: str, df: DataFrame) -> DataFrame:
            made.append(self.scratch_dir(label))
            df.write.parquet(made[-1])
            return self.spark.read.parquet(made[-1])

        try:
            yield keep
        finally:
            for path in made:
                fs, folder = self._fs(path)
                fs.delete(folder, True)


# DuckDB reference SQL: product staging reset to empty keeps only its columns.
CREATE_OR_REPLACE_TABLE_SQL = "SELECT * FROM stg_products_raw WHERE false"
