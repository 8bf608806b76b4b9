"""Readers for the input tables.

Each table is one Parquet path ``<data_dir>/<name>.parquet`` (a file or a
folder of files).  Reading with the declared schema keeps column pruning
and filter pushdown intact: Catalyst narrows ``ReadSchema`` to the columns a
job uses and pushes its predicates into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.sources.schemas import INPUTS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, length and modification time of every data file under ``path``, in
    order of path.  The file system is asked directly, without a Spark job."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(folder, True)
    files = []
    while found.hasNext():
        status = found.next()
        if not status.getPath().getName().startswith(("_", ".")):
            files.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(files)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUTS[name]).parquet(table_path(data_dir, name))


def read_stream_table(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an input table as a stream of files arriving in a folder."""
    reader = spark.readStream.schema(INPUTS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
