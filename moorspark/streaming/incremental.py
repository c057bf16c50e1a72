"""Incremental maintenance of keyed results over streamed deliveries.

Every result of this package is keyed: by log, by download entry or by project, and the rows of
one key depend only on the delivered rows of that key (and on the fixed tables of its project).
A streaming query therefore:

1. appends each micro-batch's delivered rows to a store, one folder per batch id, overwritten if
   the batch is replayed after a restart (so a replay never duplicates rows);
2. recomputes the batch job for the keys the micro-batch touched only, from their stored rows;
3. writes that result as the keys' snapshot for the batch id.

The current result is, for every key, its rows from the latest batch that touched it.  It depends
only on the rows that have arrived, not on their order or batching, and equals the batch job on
the whole tables once the stream has caught up.  The finer the key, the less each micro-batch
recomputes: a new delivery of one log re-parses that log only, however large its project is.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moorspark.tables import SCHEMAS, Tables, read_table, tables_from

# Columns shared by streamed log and image rows.
DELIVERY_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("project", T.StringType()),
    T.StructField("download", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("rel_path", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("text", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("blob", T.BinaryType()),
])
# The store of deliveries is partitioned by batch and by a hash of the key into so many parts.
STORE_PARTS = 64
STORE_SCHEMA = T.StructType([
    *DELIVERY_SCHEMA.fields, T.StructField("batch", T.IntegerType()), T.StructField("part", T.IntegerType()),
])
STREAMED = ("log_files", "image_files")
STATIC = ("deployments", "step_settings", "config_files", "raw_catalog")


def _as_deliveries(df: DataFrame, table: str) -> DataFrame:
    if table == "log_files":
        return df.select(
            F.lit(table).alias("table"), "project", "download", "day", "rel_path", "modified_at",
            F.col("content").alias("text"), F.lit(None).cast("long").alias("length"),
            F.lit(None).cast("binary").alias("blob"),
        )
    return df.select(
        F.lit(table).alias("table"), "project", "download", "day", "rel_path",
        F.lit(None).cast("timestamp_ntz").alias("modified_at"), F.lit(None).cast("string").alias("text"),
        "length", F.col("content").alias("blob"),
    )


def _stream_table(spark: SparkSession, table: str, path: str, files_per_batch: int | None) -> DataFrame:
    """Stream one table's Parquet files; a single file streams from its folder, filtered by name."""
    from pyarrow import fs as pafs

    filesystem, local = pafs.FileSystem.from_uri(path if "://" in path else "file://" + path)
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if filesystem.get_file_info(local).type == pafs.FileType.File:
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def delivery_stream(spark: SparkSession, sources: dict[str, str], files_per_batch: int | None = 1) -> DataFrame:
    """One stream of delivered rows from the Parquet folders or files of ``sources`` (table -> path).

    ``files_per_batch`` limits the files that a micro-batch takes from each source.  Every batch looks through
    what earlier ones stored, so many small batches cost more than their rows; None takes all that has arrived.
    """
    streams = [_as_deliveries(_stream_table(spark, table, path, files_per_batch), table) for table, path in sources.items()]
    return reduce(DataFrame.unionByName, streams)


def stored_tables(store: DataFrame, static: dict[str, DataFrame]) -> Tables:
    """Input tables rebuilt from stored deliveries plus the fixed tables."""
    spark = store.sparkSession
    logs = store.filter(F.col("table") == "log_files").select(
        "project", "download", "day", "rel_path", "modified_at", F.col("text").alias("content")
    )
    images = store.filter(F.col("table") == "image_files").select(
        "project", "download", "day", "rel_path", "length", F.col("blob").alias("content")
    )
    return tables_from(spark, log_files=logs, image_files=images, **static)


class KeyedSnapshots:
    """A streaming job whose keyed results are recomputed from the stored deliveries of each key.

    ``compute`` maps input tables to a result that carries the ``keys`` columns; ``extra`` maps
    further output names to such functions (for example a rejects table), kept the same way.
    ``keys`` start with ``project``; ``derived`` gives expressions over delivered rows for keys
    that are not delivery columns (for example the download entry of ``rel_path``).  Fixed tables
    are scoped by project.
    """

    def __init__(
        self,
        out_root: str,
        static: dict[str, DataFrame],
        compute: Callable[[Tables], DataFrame],
        extra: dict[str, Callable[[Tables], DataFrame]] | None = None,
        on_batch: Callable[[DataFrame, Tables, int], None] | None = None,
        keys: tuple[str, ...] = ("project",),
        derived: dict[str, Column] | None = None,
    ):
        if not keys or keys[0] != "project":
            raise ValueError("keys must start with project")
        self.out = out_root.rstrip("/")
        self.static = static
        self.outputs = {"result": compute, **(extra or {})}
        self.on_batch = on_batch
        self.keys = list(keys)
        self.derived = dict(derived or {})

    def _schema(self, spark: SparkSession, name: str) -> T.StructType:
        empty = tables_from(spark, **{k: v.limit(0) for k, v in self.static.items()})
        return self.outputs[name](empty).schema

    def _keyed(self, deliveries: DataFrame) -> DataFrame:
        return deliveries.withColumns(self.derived) if self.derived else deliveries

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(STORE_PARTS)).cast("int")

    def stored(self, wanted: DataFrame) -> DataFrame:
        """All stored deliveries of the keys in ``wanted``, with their bytes.

        The key lists of past batches tell which batches and parts of the store hold them; only those
        are read, so a batch does not scan the history of other keys.
        """
        spark = wanted.sparkSession
        past = spark.read.parquet(f"{self.out}/touched").join(wanted, self.keys, "left_semi")
        batches, parts = past.agg(F.collect_set("batch"), F.collect_set(self._part())).first()
        store = spark.read.schema(STORE_SCHEMA).parquet(f"{self.out}/store")
        held = store.filter(F.col("batch").isin(batches) & F.col("part").isin(parts))
        return self._keyed(held).join(wanted, self.keys, "left_semi").select(*DELIVERY_SCHEMA.names)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch and refresh the snapshots of the keys it touched."""
        spark = batch.sparkSession
        parted = self._keyed(batch).select(*DELIVERY_SCHEMA.names, self._part().alias("part"))
        parted.hint("rebalance", F.col("part")).write.mode("overwrite").partitionBy("part").parquet(
            f"{self.out}/store/batch={batch_id}"
        )
        fresh = spark.read.schema(DELIVERY_SCHEMA).parquet(f"{self.out}/store/batch={batch_id}")
        touched = self._keyed(fresh).select(*self.keys).distinct()
        touched.write.mode("overwrite").parquet(f"{self.out}/touched/batch={batch_id}")
        touched = spark.read.parquet(f"{self.out}/touched/batch={batch_id}")
        projects = touched.select("project").distinct()
        scoped_static = {k: v.join(projects, "project", "left_semi") for k, v in self.static.items()}
        tables = stored_tables(self.stored(touched), scoped_static)
        for name, compute in self.outputs.items():
            compute(tables).write.mode("overwrite").parquet(f"{self.out}/{name}/batch={batch_id}")
        if self.on_batch is not None:
            self.on_batch(fresh, tables, batch_id)

    def run(self, stream: DataFrame) -> None:
        """Process everything available now, then stop; a rerun resumes from the checkpoint."""
        query = (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.out}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def current(
        self, spark: SparkSession, name: str = "result", columns: list[str] | None = None,
        plus: DataFrame | None = None, projects: DataFrame | None = None,
    ) -> DataFrame:
        """Each key's rows from the latest batch that touched it, as ``columns`` (all by default).

        ``plus`` adds rows that no key owns, such as the raw catalog a skip-mode ingest starts from;
        ``projects`` restricts the result to those projects.
        """
        schema = self._schema(spark, name)
        rows = latest_rows(spark, f"{self.out}/{name}", f"{self.out}/touched", self.keys, schema, projects)
        rows = rows.select(*(columns or schema.names))
        if plus is not None:
            rows = rows.unionByName(plus.select(*(columns or schema.names)))
        return rows


def read_if_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``; empty if nothing was written there yet.  Other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_rows(
    spark: SparkSession, rows_path: str, touched_path: str, keys: list[str], schema: T.StructType,
    projects: DataFrame | None = None,
) -> DataFrame:
    """Rows of ``rows_path`` (partitioned by ``batch``) from the latest batch that touched their key.

    ``touched_path`` holds, per batch, the keys that batch recomputed; a key without rows in its
    latest batch has none.
    """
    key_fields = [T.StructField(k, T.StringType()) for k in keys]
    touched_schema = T.StructType([*key_fields, T.StructField("batch", T.IntegerType())])
    touched = read_if_written(spark, touched_path, touched_schema)
    if projects is not None:
        touched = touched.join(projects, "project", "left_semi")
    latest = touched.groupBy(*keys).agg(F.max("batch").alias("batch"))
    snapshot_schema = T.StructType([*schema.fields, T.StructField("batch", T.IntegerType())])
    snapshots = read_if_written(spark, rows_path, snapshot_schema)
    return snapshots.join(latest, [*keys, "batch"], "left_semi").select(*schema.names)


def static_tables(spark: SparkSession, folder: str, names=STATIC) -> dict[str, DataFrame]:
    """The fixed input tables of ``folder``."""
    return {name: read_table(spark, folder, name) for name in names}
