"""Warehouse tables: plain Spark tables with one partition for each load.

A layer is a database. The rows of a table ``t`` lie in the table ``t_loads``, and the view ``t`` shows its
current load. Which load that is stands in one place for the whole layer, the one-row view
``current_loads``. Replacing that view switches any number of tables at once, and until then a load
that stops or fails leaves every published table as it was.

Each write goes to a folder of its own, which becomes a partition when it is complete. Nothing is
overwritten. ``ALTER TABLE t_loads DROP PARTITION`` retires loads that are no longer needed.
One load of a layer runs at a time.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from layercake.session import warehouse_root

CURRENT = "current_loads"


def new_load_id() -> str:
    """Sortable, unique id of one load: nanosecond clock plus a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    """The layers ``bronze``, ``silver`` and ``gold`` in the session's catalog.

    ``prefix`` goes before the names of their databases, for warehouses side by side.
    """

    def __init__(self, spark: SparkSession, prefix: str = ""):
        self.spark, self.prefix = spark, prefix

    def name(self, layer: str, relation: str) -> str:
        return f"{self.prefix}{layer}.{relation}"

    # -- writing ---------------------------------------------------------------------------
    def write(self, layer: str, table: str, df: DataFrame, load_id: str, run_id: str | None = None) -> int:
        """Store ``df`` as rows of ``load_id`` and return their number, counted while they are written.

        A later run may add rows to a load under a ``run_id`` of its own; they show at once.
        """
        loads, folder = self.name(layer, f"{table}_loads"), f"{warehouse_root(self.spark)}/{self.prefix}{layer}/{table}"
        if not self.spark.catalog.tableExists(loads):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.prefix}{layer}")
            self.spark.sql(f"""CREATE TABLE IF NOT EXISTS {loads} ({columns}, load_id string, run_id string)
                USING parquet PARTITIONED BY (load_id, run_id) LOCATION '{folder}/{new_load_id()}'""")
        seen, path = Observation(), f"{folder}/{new_load_id()}"
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        self.spark.sql(f"ALTER TABLE {loads} ADD PARTITION (load_id = '{load_id}', run_id = '{run_id or load_id}') LOCATION '{path}'")
        return int(seen.get["rows"])

    def publish(self, layer: str, loads: Mapping[str, str]) -> None:
        """Make the loads in ``table -> load_id`` current, all at once; other tables keep theirs."""
        before = self.current(layer)
        row = ", ".join(f"'{load}' AS `{table}`" for table, load in sorted({**before, **loads}.items()))
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, CURRENT)} AS SELECT {row}")
        for table in loads.keys() - before.keys():
            columns = ", ".join(f"`{c}`" for c in self._shown(layer, table))
            self.spark.sql(f"""CREATE OR REPLACE VIEW {self.name(layer, table)} AS SELECT {columns}
                FROM {self.name(layer, f"{table}_loads")} WHERE load_id = (SELECT `{table}` FROM {self.name(layer, CURRENT)})""")

    def full_refresh(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Replace one table's whole contents and return the stored rows."""
        load_id = new_load_id()
        self.write(layer, table, df, load_id)
        self.publish(layer, {table: load_id})
        return self.table(layer, table, load_id)

    # -- reading ---------------------------------------------------------------------------
    def _shown(self, layer: str, table: str) -> Sequence[str]:
        """Columns for readers; a leading underscore marks where a row came from."""
        names = self.spark.table(self.name(layer, f"{table}_loads")).columns
        return [n for n in names if not n.startswith("_") and n not in ("load_id", "run_id")]

    def current(self, layer: str) -> dict[str, str]:
        """``table -> load_id`` of everything published in a layer."""
        view = self.name(layer, CURRENT)
        return self.spark.table(view).first().asDict() if self.spark.catalog.tableExists(view) else {}

    def holds(self, layer: str, table: str, load_id: str) -> bool:
        """Whether a complete load of that id is stored, published or not."""
        loads = self.name(layer, f"{table}_loads")
        return self.spark.catalog.tableExists(loads) and bool(self.spark.sql(f"SHOW PARTITIONS {loads} PARTITION (load_id = '{load_id}')").take(1))

    def rows(self, layer: str, table: str, load_id: str | None = None) -> DataFrame:
        """The stored rows of a load (the current one by default) with every column."""
        load_id = load_id or self.current(layer).get(table)
        if load_id is None:
            raise KeyError(f"{self.name(layer, table)} has not been published")
        return self.spark.table(self.name(layer, f"{table}_loads")).where(F.col("load_id") == load_id)

    def table(self, layer: str, table: str, load_id: str | None = None) -> DataFrame:
        """A load as readers see it."""
        return self.rows(layer, table, load_id).select(*self._shown(layer, table))

    def snapshot(self, layer: str) -> dict[str, DataFrame]:
        """Every published table of a layer, as they stood together at one moment."""
        return {table: self.table(layer, table, load_id) for table, load_id in self.current(layer).items()}
