"""The converged store: an ``orders`` fact table and a ``load_audit`` table.

``orders`` is a Parquet dataset partitioned by ``source_shard``, so replacing a
shard rewrites only its own folder and readers prune by shard.  ``load_audit``
has a single row for each shard; a file of its own would cost far more than the
row, so the rows lie in a fixed number of groups that are rewritten whole.  A third
small table, ``runs``, records which load runs are complete, so an
interrupted replay can resume.

Replacement is by partition: a load of shard B overwrites B's partition with
dynamic partition overwrite.  That never touches a partition it has no rows
for, so a shard that is to have none gets its own partition overwritten by an
empty table.  The files hold the stored rows and nothing else, whichever tool
reads them.  A log,
``load_outcomes``, tells what became of every file that was to be loaded.  Tables are always read with their declared
schema, so shard names come back exactly as written (never as numbers).
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyshard.session import keep_small

ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("region", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("customer", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("source_shard", T.StringType()),
    T.StructField("loaded_by", T.StringType()),
    T.StructField("load_ts", T.TimestampNTZType()),
])

AUDIT_SCHEMA = T.StructType([
    T.StructField("loaded_by", T.StringType()),
    T.StructField("source_shard", T.StringType()),
    T.StructField("rows_in", T.LongType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("rows_dupe", T.LongType()),
    T.StructField("load_ts", T.TimestampNTZType()),
])

RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("completed_at", T.TimestampNTZType()),
])

PARTITION = "source_shard"

OUTCOMES_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("source_shard", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
])

EMPTIED_TOGETHER = 8  # shards whose partitions are emptied at the same time

AUDIT_GROUP = "shard_group"  # partition column of the audit table
AUDIT_GROUPS = 32


def load_time(at: dt.datetime | None = None) -> Column:
    """One timestamp literal (without zone) for every row of one load."""
    at = at or dt.datetime.now()
    return F.lit(at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _select(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return _select(spark.range(0).select(*[F.lit(None).alias(f.name) for f in schema.fields]), schema)


class Store:
    """Orders, audit and run log under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def orders_path(self) -> str:
        return f"{self.root}/orders"

    @property
    def audit_path(self) -> str:
        return f"{self.root}/load_audit"

    @property
    def runs_path(self) -> str:
        return f"{self.root}/runs"

    @property
    def outcomes_path(self) -> str:
        return f"{self.root}/load_outcomes"

    # -- reading ----------------------------------------------------------------
    def read(self, path: str, schema: T.StructType) -> DataFrame:
        """A table of the store; without rows if it was never written."""
        try:
            df = self.spark.read.schema(schema).parquet(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                raise
            return _no_rows(self.spark, schema)
        return _select(df, schema)

    def orders(self) -> DataFrame:
        """Stored orders in declared column order and types."""
        return self.read(self.orders_path, ORDERS_SCHEMA)

    def audit(self) -> DataFrame:
        return self.read(self.audit_path, AUDIT_SCHEMA)

    def outcomes(self) -> DataFrame:
        """What became of each file to load: whether it was loaded, else why not.
        A batch applied again after a failure counts once."""
        return self.read(self.outcomes_path, OUTCOMES_SCHEMA).distinct()

    def completed_runs(self) -> DataFrame:
        return self.read(self.runs_path, RUNS_SCHEMA)

    def last_completed_run(self) -> int | None:
        row = self.completed_runs().agg(F.max("run_id").alias("m")).first()
        return None if row is None else row["m"]

    def sql(self, query: str) -> DataFrame:
        """Run SQL over the views ``orders`` and ``load_audit``."""
        self.orders().createOrReplaceTempView("orders")
        self.audit().createOrReplaceTempView("load_audit")
        return self.spark.sql(query)

    # -- writing ----------------------------------------------------------------
    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf).exists(p)

    def replace_orders(self, rows: DataFrame, emptied: DataFrame | None = None, together: bool = False) -> None:
        """Replace the orders of the shards present in ``rows`` by those rows, and
        leave the shards named in ``emptied`` without any.  Other shards are untouched.
        ``together`` tells that the rows of a shard already lie in as few tasks as
        its size calls for."""
        rows = _select(rows, ORDERS_SCHEMA)
        if not together:
            # Rebalancing by shard groups each shard's rows into few files while
            # adaptive execution splits a shard too large for one task.
            rows = rows.hint("rebalance", PARTITION)
        self._write_partitions(rows, self.orders_path, PARTITION)
        if emptied is not None:
            self.empty(emptied.select(PARTITION), self.orders_path, ORDERS_SCHEMA)

    def _write_partitions(self, rows: DataFrame, path: str, partition: str) -> None:
        """Replace the partitions that ``rows`` has rows for."""
        (rows.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition)
         .parquet(path))

    def empty(self, names: DataFrame, path: str, schema: T.StructType) -> None:
        """Leave the partitions named in the one column of ``names`` without rows.
        Names that are not stored are ignored."""
        column = names.columns[0]
        partition = self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
        nothing = _no_rows(self.spark, T.StructType([f for f in schema.fields if f.name != column]))

        def overwrite(name: str) -> None:
            folder = f"{path}/{partition(column, name)}"
            if self._exists(folder):
                nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)

        with ThreadPoolExecutor(EMPTIED_TOGETHER) as pool:
            for done in [pool.submit(overwrite, r[0]) for r in names.select(F.col(column).cast("string")).distinct().collect()]:
                done.result()

    def replace_audit(self, rows: DataFrame) -> None:
        """Replace the audit row of every shard present in ``rows``.  The groups of
        these shards are rewritten, so one load at a time may write to a store."""
        self._rewrite_audit(rows, rows)

    def _rewrite_audit(self, names: DataFrame, rows: DataFrame | None = None) -> None:
        """Take the audit rows of the shards in ``names`` out and put ``rows`` in."""
        group = F.pmod(F.xxhash64(PARTITION), F.lit(AUDIT_GROUPS)).cast("int").alias(AUDIT_GROUP)
        names = names.select(F.col(PARTITION).cast("string")).distinct()
        touched = names.select(group).distinct()
        stored = self.audit().select("*", group).join(touched, AUDIT_GROUP, "left_semi").join(names, PARTITION, "left_anti")
        if rows is not None:
            stored = stored.unionByName(_select(rows, AUDIT_SCHEMA).select("*", group))
        # Small as the groups are, opening their files takes time, so every core gets some.
        rewritten = stored.repartition(self.spark.sparkContext.defaultParallelism, AUDIT_GROUP)
        if rows is None:  # else every group has rows
            emptied = keep_small(touched.join(stored, AUDIT_GROUP, "left_anti"), "emptied")
        self._write_partitions(rewritten, self.audit_path, AUDIT_GROUP)
        if rows is None:
            self.empty(emptied, self.audit_path, AUDIT_SCHEMA)

    def clear_shards(self, names: DataFrame) -> None:
        """Remove the orders and audit rows of the shards in ``names``
        (source_shard).  Names that are not stored are ignored; clearing twice
        equals clearing once."""
        self.empty(names.select(PARTITION), self.orders_path, ORDERS_SCHEMA)
        if self._exists(self.audit_path):
            self._rewrite_audit(names)

    def record_outcomes(self, outcomes: DataFrame) -> None:
        """Append what became of files to the log."""
        _select(outcomes, OUTCOMES_SCHEMA).write.mode("append").parquet(self.outcomes_path)

    def record_runs(self, run_ids: DataFrame, at: dt.datetime | None = None) -> None:
        """Append completed run ids to the run log."""
        (run_ids.select(F.col("run_id").cast("long"), load_time(at).alias("completed_at"))
         .coalesce(1).write.mode("append").parquet(self.runs_path))

    def discard(self) -> None:
        """Empty both tables and the logs, as a fresh full run does."""
        for path, schema, keys in ((self.orders_path, ORDERS_SCHEMA, [PARTITION]), (self.audit_path, AUDIT_SCHEMA, []),
                                   (self.runs_path, RUNS_SCHEMA, []), (self.outcomes_path, OUTCOMES_SCHEMA, [])):
            if self._exists(path):
                # Static, whatever the session says: a dynamic overwrite by no rows keeps the old ones.
                (_no_rows(self.spark, schema).write.mode("overwrite")
                 .option("partitionOverwriteMode", "static").partitionBy(*keys).parquet(path))
