"""Files that arrive one after another, and stores that take each row of a stream once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

#: How the kind ``csv`` writes rows: joined by tabs as they are. Only a line feed ends a row.
TEXT = {"sep": "\t", "lineSep": "\n", "quote": "", "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false"}

#: Rows of one landed file, when files are landed together.
LANDED_ROWS = 50_000


def land_files(rows: DataFrame, landing: str, name: str = "file_name", arrived: str | None = None) -> str:
    """Writes one Parquet file for each ``name`` into a watched folder.

    A stream takes files in order of modification time. With ``arrived``, a timestamp column, files get
    times in order of arrival, then of name, so that a stored feed is replayed as it came in. The
    driver handles file names only.
    """
    spark = rows.sparkSession
    rows.withColumn("arrival", F.col(name)).repartition("arrival").write.mode("append").partitionBy("arrival").parquet(landing)
    if arrived:
        order = rows.groupBy(name).agg(F.min(arrived).alias("at")).select(F.unix_millis(F.col("at").cast("timestamp")).alias("ms"), name).orderBy("ms", name)
        place, latest = {}, 0
        for ms, file in order.toLocalIterator():
            place[file] = latest = max(ms, latest + 1)
        landed = spark.read.parquet(landing).select("arrival", F.col("_metadata.file_path").alias("path")).distinct()
        jvm = spark.sparkContext._jvm
        for file, path in landed.toLocalIterator():
            if str(file) in place:
                path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path))
                path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).setTimes(path, place[str(file)], -1)
    return landing


def land_together(rows: DataFrame, landing: str, key: str, arrived: str) -> str:
    """Lands rows in files of about ``LANDED_ROWS``, in order of arrival, then of ``key``.

    Rows with the same ``key`` stay in one file. The number of files follows the rows, however many keys
    there are.
    """
    spark = rows.sparkSession
    files = max(1, -(-rows.count() // LANDED_ROWS))
    (rows.withColumn("arrival", F.min(arrived).over(Window.partitionBy(key)))
     .repartitionByRange(files, "arrival", key).drop("arrival").write.mode("append").parquet(landing))
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    landed = sorted((f.getPath() for f in store.listStatus(folder) if f.getPath().getName().startswith("part-")), key=lambda p: p.getName())
    for place, path in enumerate(landed, 1):
        store.setTimes(path, place, -1)
    return landing


def open_store(spark: SparkSession, path: str, schema: str, kind: str = "parquet") -> DataFrame:
    """What the folder ``path`` holds, which may be nothing yet."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return spark.read.schema(schema).format(kind).options(**TEXT).load(path)


def add_new(rows: DataFrame, path: str, key: Column, part: str, kind: str = "parquet") -> None:
    """Adds the rows whose ``part`` and ``key`` the store does not hold yet, one for each pair.

    The store is kept by ``part``, so only the parts that ``rows`` belong to are read. Nothing is replaced or removed: when a batch is repeated after a stop, what it had stored stays
    and what is missing is added.
    """
    of_part = F.coalesce(F.col(part).cast("string"), F.lit(""))  # a folder name can't tell null and empty apart
    parts = [r[0] for r in rows.select(of_part).distinct().collect()]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    stored = open_store(rows.sparkSession, path, schema, kind)
    known = stored.where(of_part.isin(parts)).select(F.struct(of_part, key).alias("known_key"))
    (rows.withColumn("new_key", F.struct(of_part, key)).dropDuplicates(["new_key"])
     .join(known, F.col("new_key") == F.col("known_key"), "left_anti").drop("new_key")
     .write.mode("append").format(kind).options(**TEXT).partitionBy(part).save(path))


def watch(spark: SparkSession, landing: str, schema: str, take, checkpoint: str, files_per_batch: int,
          interval: str | None = None) -> StreamingQuery:
    """Hands new files to ``take(rows, batch_id)``, the oldest first, and remembers in ``checkpoint`` which are done.

    Without an ``interval`` the stream takes what has arrived and stops; a later call goes on from there.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("maxFileAge", "36500d").parquet(landing))  # late files count however old they are

    def batch(rows: DataFrame, batch_id: int) -> None:
        rows.persist()
        try:
            take(rows, batch_id)
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()
