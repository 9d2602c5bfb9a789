"""A table with a key that takes merges without being written anew.

The catalog entry is a view: the stored rows of all keys that no merge holds, and each other key's
rows from the last merge that holds it.  So a merge writes no more than its own rows, and replacing
the view is its commit: readers see the table before or after the merge, never a mix.  Once
:data:`MERGES_KEPT` merges have gathered, the table is written whole, which keeps reading it cheap.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators.evolve import align_to
from pagetide.operators.tables import quote, write_snapshot
from pagetide.workspace import join

MERGES_KEPT = 32

# View properties for a job that goes on with the table: the path of its stored rows,
# the table that collects the merges since, and the numbers of those that count.
STORED, LOG, MERGES = "pagetide.stored", "pagetide.log", "pagetide.merges"


class KeyedTable:
    """``name`` in the catalog, with its files under ``folder``."""

    def __init__(self, spark: SparkSession, name: str, folder: str, key: str):
        self.spark = spark
        self.name = name
        self.folder = folder
        self.key = key

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def open(self, path: str) -> None:
        """Let the table hold the rows of the Parquet files in ``path``."""
        if "`" in path:
            raise ValueError(f"unsupported character in table path: {path}")
        self._publish(path, "", [], self.spark.read.parquet(path).columns)

    def replace(self, df: DataFrame) -> None:
        """Write the table whole."""
        self.open(write_snapshot(df, self.folder))

    def merge(self, rows: DataFrame, replaced: DataFrame | None = None) -> None:
        """Replace the rows of every key in ``rows`` whole, insert new keys, keep the rest.

        Keys in ``replaced`` lose their rows too, so one without new rows ends with none.
        """
        current = self.rows()
        new, widened = align_to(rows, current)
        if widened.dtypes != current.dtypes:
            self.replace(widened)
        state = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {quote(self.name)}").collect()}
        merges = [int(m) for m in state[MERGES].split(",") if m]
        log = state[LOG] or self._new_log(new)
        # A merge that died halfway left rows under a number that is never listed or used again.
        merges.append(max([time.time_ns(), *[m + 1 for m in merges]]))
        number = F.lit(merges[-1]).cast("bigint").alias("_merge")
        written = new.select("*", number, F.lit(True).alias("_row"))
        if replaced is not None:
            emptied = replaced.select(self.key, number, F.lit(False).alias("_row"))
            written = written.unionByName(emptied, allowMissingColumns=True)
        written.write.insertInto(log)
        self._publish(state[STORED], log, merges, new.columns)
        if len(merges) >= MERGES_KEPT:
            self.replace(self.rows())

    def _new_log(self, rows: DataFrame) -> str:
        """An empty table for merges; its declared columns spare every read a look into the files."""
        log = f"{self.name}__merges_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(f"{quote_column(f.name)} {f.dataType.simpleString()}" for f in rows.schema)
        self.spark.sql(
            f"CREATE TABLE {quote(log)} ({columns}, _merge bigint, _row boolean) USING parquet "
            f"OPTIONS (compression 'zstd') LOCATION '{join(self.folder, 'm-' + uuid.uuid4().hex[:16])}'"
        )
        return log

    def _publish(self, stored: str, log: str, merges: list[int], columns: list[str]) -> None:
        names, key = ", ".join(quote_column(c) for c in columns), quote_column(self.key)
        numbers = ",".join(map(str, merges))
        query = f"SELECT {names} FROM parquet.`{stored}`"
        if merges:
            merged = f"(SELECT * FROM {quote(log)} WHERE _merge IN ({numbers}))"
            last = f"(SELECT {key} AS _key, max(_merge) AS _last FROM {merged} GROUP BY {key})"
            query += (
                f" LEFT ANTI JOIN {last} ON {key} = _key"
                f" UNION ALL SELECT {names} FROM {merged} JOIN {last} ON {key} = _key AND _merge = _last WHERE _row"
            )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quote(self.name)} "
            f"TBLPROPERTIES ('{STORED}' = '{stored}', '{LOG}' = '{log}', '{MERGES}' = '{numbers}') AS {query}"
        )


def quote_column(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
