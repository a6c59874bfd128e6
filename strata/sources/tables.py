"""Reading source tables and keeping the warehouse's layered Parquet tables.

A ``Warehouse`` is a root folder on shared storage with one Parquet table per
layer and name (``<root>/<layer>/<table>``).  Tables are replaced with a full
refresh that Spark stages and swaps in at job commit, so a failure while the
new contents are computed leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BRONZE_LAYER = "bronze"
SILVER_LAYER = "silver"
GOLD_LAYER = "gold"
STAGING_LAYER = "_staging"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    With ``schema`` the declared column names and types are enforced, so a
    drifted file fails here instead of in a later step.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Warehouse:
    """The bronze, silver and gold Parquet tables under one root folder.

    A table's rows live in ``<root>/<layer>/<table>/contents=current``: one
    partition of a table partitioned by a constant.  ``replace`` writes with
    dynamic partition overwrite, so Spark writes the new files to its own
    staging folder and swaps them in for the old partition only when the job
    commits.  If computing the new rows fails, the old rows stay, and the rows
    are written once.  One load job writes to a warehouse at a time (the bronze
    load's staging tables are shared by runs); readers may read at any time.

    The gold tables belong together, so they are released as one: a load writes
    all of them to the slot (partition) that isn't in use, and ``release`` then
    turns readers to that slot by appending one row to the layer's ``releases``
    table.  The former star stays whole in the other slot until the next load.
    """

    PARTITION = "contents"
    CURRENT = "current"
    SLOTS = ("a", "b")
    RELEASES = "releases"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, table: str) -> str:
        """The folder of a table."""
        return f"{self.root}/{layer}/{table}"

    def data_path(self, layer: str, table: str) -> str:
        """The folder holding a table's current rows."""
        return self._slot_path(layer, table, self.current_slot(layer))

    def _slot_path(self, layer: str, table: str, slot: str) -> str:
        return f"{self.path(layer, table)}/{self.PARTITION}={slot}"

    def _last_release(self, layer: str) -> tuple[int, str]:
        """Number and slot of a layer's last release; 0 and the constant partition before any."""
        path = self.path(layer, self.RELEASES)
        if layer != GOLD_LAYER or not self._has_folder(path):
            return 0, self.CURRENT
        releases = self.spark.read.schema("release bigint, slot string").parquet(path)
        last = releases.agg(F.max(F.struct("release", "slot")).alias("last")).first()["last"]
        return (last["release"], last["slot"]) if last else (0, self.CURRENT)

    def current_slot(self, layer: str) -> str:
        """The partition that holds a layer's current rows."""
        return self._last_release(layer)[1]

    def free_slot(self, layer: str) -> str:
        """The slot that the next release of a layer is written to."""
        return self.SLOTS[self.current_slot(layer) == self.SLOTS[0]]

    def release(self, layer: str, slot: str) -> None:
        """Turn readers of all the layer's tables to ``slot`` in one step."""
        number = self._last_release(layer)[0] + 1
        row = self.spark.createDataFrame([(number, slot)], "release bigint, slot string").coalesce(1)
        row.write.mode("append").parquet(self.path(layer, self.RELEASES))

    def _has_folder(self, path: str) -> bool:
        context = self.spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(context._jsc.hadoopConfiguration()).exists(folder)

    def exists(self, layer: str, table: str) -> bool:
        path = self.data_path(layer, table)
        try:
            return self._has_folder(path) and bool(self.spark.read.parquet(path).columns)
        except AnalysisException:
            return False

    def read(
        self, layer: str, table: str, schema: T.StructType | None = None, slot: str | None = None
    ) -> DataFrame:
        """A table's current rows, or those of a slot not released yet."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self._slot_path(layer, table, slot) if slot else self.data_path(layer, table))

    def recreate(self, layer: str, table: str, schema: T.StructType, slot: str | None = None) -> None:
        """Replace a table with an empty one of the given schema."""
        empty = self.spark.createDataFrame([], schema)
        empty.write.mode("overwrite").parquet(self._slot_path(layer, table, slot or self.current_slot(layer)))

    def replace(self, layer: str, table: str, df: DataFrame, slot: str | None = None) -> int:
        """Full refresh: the table (or one slot of it) ends up holding exactly ``df``'s rows.

        If computing ``df`` fails, the table keeps its previous contents.
        Returns the number of rows written, observed during the write.
        """
        obs = Observation(f"replace_{uuid.uuid4().hex}")
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        slot = slot or self.current_slot(layer)
        (
            counted.withColumn(self.PARTITION, F.lit(slot))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.PARTITION)
            .parquet(self.path(layer, table))
        )
        rows = int(obs.get["rows"])
        if rows == 0:
            # An empty result writes no partition, so nothing was swapped in.
            self.recreate(layer, table, df.schema, slot)
        return rows

    def stage(self, layer: str, table: str, df: DataFrame) -> tuple[DataFrame, int]:
        """Write ``df`` completely to the table's staging copy; return it and its row count.

        For loads that decide only after computing whether to publish (the reject
        limit of the bronze load).  The staging copy is itself a table, replaced
        by the next load, so nothing accumulates.
        """
        rows = self.replace(STAGING_LAYER, f"{layer}__{table}", df)
        return self.read(STAGING_LAYER, f"{layer}__{table}"), rows

    def append(self, layer: str, table: str, df: DataFrame) -> None:
        """Add rows to a table, matching columns by name; earlier rows stay as they are.

        The new files appear when the write commits, so a failure adds nothing.
        """
        if self.exists(layer, table):
            df = df.select(*self.read(layer, table).columns)
        df.write.mode("append").parquet(self.data_path(layer, table))

    def publish_view(self, layer: str, table: str, schema: T.StructType) -> None:
        """Make a table readable as ``<layer>.<table>`` in every session of the catalog.

        The permanent view finds the current rows whenever it is read, so it
        needs no refresh after a load.
        """
        def source(name: str) -> str:
            return "parquet.`" + self.path(layer, name).replace("`", "``") + "`"

        slot = f"'{self.CURRENT}'"
        if layer == GOLD_LAYER:
            slot = f"(SELECT max_by(slot, release) FROM {source(self.RELEASES)})"
        folder = self.path("schemas", layer).replace("'", "\\'")
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION '{folder}'")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {layer}.{table} AS SELECT {', '.join(schema.names)} "
            f"FROM {source(table)} WHERE {self.PARTITION} = {slot}"
        )
