"""Stream plumbing: feed sources, running a stream, and epoch-versioned tables.

``foreachBatch`` may run a micro-batch again after a failure (at-least-once),
and the checkpoint guarantees the rerun sees the same rows. Every write of a
micro-batch therefore goes to a folder named by its epoch, in overwrite
mode: a rerun replaces what a failed attempt left behind. State that the
next batch needs (remaining stock, running counters, upserted results) is a
table versioned the same way; a batch reads the newest complete version
written by an earlier epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from storeline.operators.ids import id_bucket
from storeline.schema import FEED_SCHEMAS


def read_feed_stream(spark: SparkSession, feed_dir: str, name: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of one feed in ``feed_dir``.

    Files named ``<name>.parquet`` or ``<name>-*.parquet`` (or inside a
    ``<name>`` subfolder) are read with the feed's declared schema; new files
    become new micro-batches.
    """
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(feed_dir)


def run_available(writer, checkpoint: str) -> StreamingQuery:
    """Start a stream on everything available now and wait until it is processed.

    The same call later resumes from the checkpoint and takes only new files.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class EpochTable:
    """A table written once per micro-batch under ``<path>/epoch=<n>``.

    ``mode="versions"``: each epoch holds the whole current table, and
    readers take the newest complete one (for small state read by every
    batch). ``mode="parts"``: each epoch holds that batch's rows; readers take
    the union of all complete epochs, or with ``latest`` the newest row per key.
    """

    def __init__(self, spark: SparkSession, path: str, schema, mode: str = "versions"):
        self.spark, self.path, self.schema, self.mode = spark, path.rstrip("/"), schema, mode

    def _complete_epochs(self) -> list[int]:
        fs, root = _fs(self.spark, self.path)
        if not fs.exists(root):
            return []
        jvm = self.spark.sparkContext._jvm
        epochs = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("epoch="):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    epochs.append(int(name.split("=", 1)[1]))
        return sorted(epochs)

    def _epoch_path(self, epoch: int) -> str:
        return f"{self.path}/epoch={epoch}"

    def _read(self, epochs: list[int]) -> DataFrame:
        if not epochs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[self._epoch_path(e) for e in epochs])

    def before(self, epoch: int) -> DataFrame:
        """The table as earlier epochs left it."""
        earlier = [e for e in self._complete_epochs() if e < epoch]
        if self.mode == "versions":
            earlier = earlier[-1:]
        return self._read(earlier)

    def current(self) -> DataFrame:
        return self.before(1 << 62)

    def latest(self, keys: list[str]) -> DataFrame:
        """For a table of parts holding changed rows: the newest row of each key.

        Merge-on-read: a micro-batch writes only the rows it changed, so its
        cost follows the batch, not the table; the epoch folders are read with
        partition discovery and pruned to the complete ones.
        """
        epochs = self._complete_epochs()
        if not epochs:
            return self.spark.createDataFrame([], self.schema)
        fields = [f.name for f in self.schema.fields]
        with_epoch = T.StructType(list(self.schema.fields) + [T.StructField("epoch", T.LongType())])
        rows = (self.spark.read.schema(with_epoch).parquet(self.path)
                .where(F.col("epoch").isin(epochs)))
        newest = F.max_by(F.struct(*[c for c in fields if c not in keys]), F.col("epoch"))
        return (rows.groupBy(*keys).agg(newest.alias("_row"))
                .select(*keys, "_row.*").select(*fields))

    def write(self, df: DataFrame, epoch: int) -> DataFrame:
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite") \
            .parquet(self._epoch_path(epoch))
        return self.spark.read.schema(self.schema).parquet(self._epoch_path(epoch))


class BucketTable:
    """A table with one row per id that a micro-batch reads and rewrites only in the id ranges it names.

    Rows lie in folders of ``width`` ids each. An epoch writes the ranges it
    changed and a list of where each range was written last, so neither reading
    nor writing grows with the ranges that a batch leaves alone.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, width: int = 1 << 20):
        self.spark, self.path, self.schema, self.key, self.width = spark, path.rstrip("/"), schema, key, width
        self.written = EpochTable(spark, f"{path}/written", T.StructType([
            T.StructField("bucket", T.LongType()), T.StructField("at", T.LongType())]), "versions")

    def _rows(self, places: list) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/rows/epoch={r['at']}/bucket={r['bucket']}" for r in places])

    def start(self, rows: DataFrame) -> None:
        """Store the rows that the first micro-batch finds, unless an earlier run has."""
        if self.written.current().isEmpty():
            self.write(rows, -1)

    def named(self, keys: DataFrame, epoch: int) -> DataFrame:
        """All rows, as earlier epochs left them, of the ranges that ``keys`` name."""
        buckets = keys.select(id_bucket(F.col(self.key), self.width).alias("bucket")).distinct()
        return self._rows(self.written.before(epoch).join(buckets, "bucket", "left_semi").collect())

    def current(self) -> DataFrame:
        return self._rows(self.written.current().collect())

    def write(self, rows: DataFrame, epoch: int) -> DataFrame:
        """Replace the ranges of ``rows``, which must be whole; returns a scan of what was written."""
        path = f"{self.path}/rows/epoch={epoch}"
        placed = rows.select(*self.schema.fieldNames()).withColumn("bucket", id_bucket(F.col(self.key), self.width))
        placed.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        stored = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("bucket", T.LongType())])).parquet(path)
        changed = stored.select("bucket", F.lit(epoch).cast("long").alias("at")).distinct()
        self.written.write(upsert(self.written.before(epoch), changed, ["bucket"]), epoch)
        return stored.drop("bucket")


def upsert(previous: DataFrame, changed: DataFrame, keys: list[str]) -> DataFrame:
    """``previous`` with the rows of ``changed`` replacing those with equal keys (NULL keys match)."""
    changed_keys = changed.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
    cond = None
    for k in keys:
        c = previous[k].eqNullSafe(changed_keys[f"_new_{k}"])
        cond = c if cond is None else cond & c
    kept = previous.join(changed_keys, cond, "left_anti")
    return kept.unionByName(changed.select(*previous.columns))
