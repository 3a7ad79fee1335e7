"""File sources and sinks: text, delimited, CSV with header, LIBSVM, Parquet, JSON.

All readers are lazy ``spark.read`` scans, so projections and filters that
follow are pushed into the scan where the format allows it.
"""

from __future__ import annotations

import sys
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need no copy of this package


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line of a file or folder."""
    return spark.read.text(path)


def read_corpus(spark: SparkSession, pattern: str) -> DataFrame:
    """One row per file: path, label (its parent folder) and whole text."""
    df = spark.read.text(pattern, wholetext=True)
    path = F.col("_metadata.file_path")
    return df.select(path.alias("path"), F.element_at(F.split(path, "/"), -2).alias("label"),
                     F.col("value").alias("text"))


def _file_name(path: str) -> str:
    """A relative path whose names hold only characters that every file system and reader takes."""
    names = []
    for name in path.split("/"):
        quoted = quote(name, safe="").replace("~", "%7E")
        # Readers skip files whose names begin with a dot or an underscore.
        names.append(f"%{ord(name[0]):02X}{quoted[1:]}" if name[:1] in (".", "_") else quoted)
    return "/".join(names)


def write_tree(docs: DataFrame, root: str) -> None:
    """Each row's ``text`` as one UTF-8 file at its ``path`` below ``root``, written by the tasks."""
    def write(batches):
        fs, base = FileSystem.from_uri(root)
        made, n = set(), 0
        for b in batches:
            for path, text in zip(b.column("path").to_pylist(), b.column("text").to_pylist(), strict=True):
                target = f"{base}/{_file_name(path)}"
                folder = target.rpartition("/")[0]
                if folder not in made:
                    fs.create_dir(folder, recursive=True)
                    made.add(folder)
                with fs.open_output_stream(target) as out:
                    out.write((text or "").encode())
                n += 1
        yield pa.RecordBatch.from_pydict({"n": pa.array([n], pa.int64())})

    docs.select("path", "text").mapInArrow(write, "n long").agg(F.sum("n")).collect()


def read_tree(spark: SparkSession, root: str) -> DataFrame:
    """One row per file below ``root``: its path, the name of its folder (null at the top) and its text.

    Spark's own readers leave out empty files, so tasks list the folders and open the files themselves.
    """
    fs, base = FileSystem.from_uri(root)
    top = [(f.path[len(base):].lstrip("/"), f.type == FileType.Directory) for f in fs.get_file_info(FileSelector(base))]

    def files_below(batches):
        fs, base = FileSystem.from_uri(root)
        for b in batches:
            for name, folder in zip(b.column("name").to_pylist(), b.column("folder").to_pylist(), strict=True):
                found = fs.get_file_info(FileSelector(f"{base}/{name}", recursive=True)) if folder else fs.get_file_info([f"{base}/{name}"])
                names = [f.path[len(base):].lstrip("/") for f in found if f.type == FileType.File]
                yield pa.RecordBatch.from_pydict({"name": pa.array(names, pa.string())})

    def contents(batches):
        fs, base = FileSystem.from_uri(root)
        for b in batches:
            for name in b.column("name").to_pylist():
                with fs.open_input_stream(f"{base}/{name}") as f:
                    text = f.read().decode()
                yield pa.RecordBatch.from_pydict({"path": [unquote(name)], "text": pa.array([text], pa.string())})

    listed = spark.createDataFrame(top, "name string, folder boolean").repartition("name").mapInArrow(files_below, "name string")
    read = listed.repartition(F.xxhash64("name")).mapInArrow(contents, "path string, text string")
    folder = F.try_element_at(F.split("path", "/"), F.lit(-2))
    return read.select("path", folder.alias("label"), "text")


def read_header_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV whose first line names the columns; every value stays text."""
    return spark.read.csv(path, header=True, inferSchema=False)


def read_delimited(spark: SparkSession, path: str, sep: str, schema: T.StructType | str) -> DataFrame:
    """Headerless delimited records with a fixed schema; fields past the schema are dropped."""
    return spark.read.csv(path, sep=sep, schema=schema, header=False, quote="\u0000", mode="PERMISSIVE")


def write_lines(df: DataFrame, value: Column, path: str) -> str:
    """Write one text line per row."""
    df.select(value.alias("value")).write.text(path)
    return path


def pair_lines(key: str, n: str) -> Column:
    """``(key,n)`` text, as pair outputs are conventionally printed."""
    return F.format_string("(%s,%s)", F.coalesce(F.col(key), F.lit("null")), F.col(n).cast("string"))


def round_trip_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write as Parquet and read back with the stored schema."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_merged(spark: SparkSession, root: str) -> DataFrame:
    """Union of Parquet parts with differing columns; ``key=value`` folders become columns."""
    return spark.read.option("mergeSchema", "true").parquet(root)


def libsvm_line(label: Column, features: Column) -> Column:
    """``label index:value ...`` with 1-based indices and non-zero values only."""
    idx = F.sequence(F.lit(1), F.size(features))
    pairs = F.filter(F.arrays_zip(idx.alias("i"), features.alias("v")), lambda p: p["v"] != 0.0)
    parts = F.transform(pairs, lambda p: F.concat(p["i"].cast("string"), F.lit(":"), p["v"].cast("string")))
    return F.concat_ws(" ", label.cast("double").cast("string"), F.array_join(parts, " "))


def write_libsvm(df: DataFrame, label: str, features: str, path: str) -> str:
    df.select(F.rtrim(libsvm_line(F.col(label), F.col(features))).alias("value")).write.text(path)
    return path


def read_libsvm(spark: SparkSession, path: str, n_features: int) -> DataFrame:
    """Sparse labelled rows through the LIBSVM data source, as ``label, features array<double>``."""
    from pyspark.ml.functions import vector_to_array

    df = spark.read.format("libsvm").option("numFeatures", n_features).load(path)
    return df.select(F.col("label").cast("double").alias("label"),
                     vector_to_array("features").alias("features"))


#: Points as text: ``1,2.0 3.0`` (label, a comma, features), ``-1 2.0 3.0`` (label -1 or 1 for 0 or 1), ``2.0 3.0``.
POINT_LAYOUTS = ("comma", "signed", "plain")


def write_points(df: DataFrame, label: str, features: str, layout: str, path: str) -> str:
    """One line for each point, in one of ``POINT_LAYOUTS``; labels are 0 or 1."""
    numbers = F.array_join(F.transform(features, lambda x: x.cast("string")), " ")
    start = {"comma": F.concat(F.col(label).cast("string"), F.lit(",")),
             "signed": F.concat((2 * F.col(label) - 1).cast("string"), F.lit(" ")), "plain": F.lit("")}[layout]
    return write_lines(df, F.concat(start, numbers), path)


def read_points(spark: SparkSession, path: str, layout: str, n_features: int | None = None) -> DataFrame:
    """Columns label (null if the layout has none) and features, the first ``n_features`` if given.

    Any number of spaces may separate numbers. A number that doesn't parse is an error.
    """
    lines = spark.read.text(path)
    if layout == "comma":
        label, numbers = F.substring_index("value", ",", 1), F.regexp_replace("value", "^[^,]*,", "")
    else:
        label, numbers = F.lit(None).cast("string"), F.col("value")
    found = F.transform(F.filter(F.split(numbers, " +"), lambda x: x != ""), lambda x: x.cast("double"))
    points = lines.select(label.cast("double").alias("label"), found.alias("features"))
    if layout == "signed":
        points = points.select(F.col("features")[0].alias("label"), F.slice("features", 2, F.size("features")).alias("features"))
    return points.withColumn("features", F.slice("features", 1, n_features)) if n_features else points


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def json_to_parquet(spark: SparkSession, src: str, dst: str, columns: list[str],
                    schema: T.StructType | str | None = None) -> DataFrame:
    """Project JSON lines to ``columns`` and store them as Parquet; returns the stored table."""
    df = read_json(spark, src, schema).select(*columns)
    return round_trip_parquet(df, dst)


def expand_json(df: DataFrame, col: str, schema: T.StructType | str, alias: str = "parsed") -> DataFrame:
    """A column of JSON text becomes a nested struct; invalid JSON gives NULL fields."""
    return df.withColumn(alias, F.from_json(F.col(col), schema, {"mode": "PERMISSIVE"}))


def count_tokens(value: Column) -> Column:
    """Non-empty tokens of a line split on spaces or tabs."""
    return F.size(F.filter(F.split(value, "[ \t]", -1), lambda t: t != ""))


def reconcile_copy(source: DataFrame, value: str, path: str) -> DataFrame:
    """Write a text column to ``path``, read it back and compare token totals (both on Spark)."""
    spark = source.sparkSession
    source.select(F.col(value).alias("value")).write.text(path)
    sides = (source.select(F.lit("before").alias("side"), F.col(value).alias("value"))
             .unionByName(spark.read.text(path).select(F.lit("after").alias("side"), "value")))
    n = count_tokens(F.col("value"))
    totals = sides.agg(
        F.coalesce(F.sum(F.when(F.col("side") == "before", n)), F.lit(0)).cast("long").alias("before"),
        F.coalesce(F.sum(F.when(F.col("side") == "after", n)), F.lit(0)).cast("long").alias("after"))
    return totals.withColumn("agree", F.col("before") == F.col("after"))
