"""Per-listener feedback log files: ``user_<user_id>.file`` holding
headerless ``artist_id,rating`` lines.

Spark's writers name files themselves, so the files are written by the
executors: the log is hash-partitioned by listener and sorted, and each task
streams its listeners' rows, batch by batch, into one file per listener
through ``pyarrow.fs`` (local, HDFS or object stores).  A retried task
rewrites its files from the start, so retries never duplicate lines.
Reading back uses Spark's CSV reader and takes the listener from the file
name.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.publish import is_missing
from encore.sources.schemas import FEEDBACK_LOG_LINE

FILE_PATTERN = r"^user_(-?[0-9]+)\.file$"


def _filesystem(folder: str):
    import pyarrow.fs as pafs

    if folder.startswith("file:"):
        local = "/" + folder[len("file:"):].lstrip("/")
        return pafs.LocalFileSystem(), local
    if "://" in folder:
        return pafs.FileSystem.from_uri(folder)
    return pafs.LocalFileSystem(), folder


def _writer(folder: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = _filesystem(folder)
        fs.create_dir(base, recursive=True)
        current, stream, counts = None, None, {}
        try:
            for pdf in batches:
                for uid, rows in pdf.groupby("user_id", sort=False):
                    if uid != current:
                        if stream is not None:
                            stream.close()
                        current = uid
                        stream = fs.open_output_stream(f"{base}/user_{int(uid)}.file")
                    text = "".join(f"{int(a)},{float(r)!r}\n"
                                   for a, r in zip(rows["artist_id"], rows["rating"]))
                    stream.write(text.encode("utf-8"))
                    counts[int(uid)] = counts.get(int(uid), 0) + len(rows)
        finally:
            if stream is not None:
                stream.close()
        yield pd.DataFrame({"user_id": list(counts), "n_lines": list(counts.values())},
                           dtype="int64")
    return write


def write_user_files(log: DataFrame, folder: str) -> int:
    """Write ``log`` (``user_id, event_id, artist_id, rating``) as one file per
    listener under ``folder``; returns the number of lines written.  A path
    without a scheme lies in Spark's default file system, where it is read."""
    jvm, conf = log.sparkSession._jvm, log.sparkSession._jsparkSession.sessionState().newHadoopConf()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    folder = path.getFileSystem(conf).makeQualified(path).toString()
    ordered = (log.select("user_id", "event_id", "artist_id", "rating")
               .repartition("user_id").sortWithinPartitions("user_id", "event_id"))
    summary = ordered.mapInPandas(_writer(folder), "user_id long, n_lines long")
    total = summary.agg(F.sum("n_lines")).first()[0]
    return int(total or 0)


def read_user_files(spark: SparkSession, folder: str) -> DataFrame:
    """``user_id, artist_id, rating`` from every ``user_<id>.file`` in ``folder``;
    no rows if there is none, as after writing an empty log."""
    try:
        # The folder is one path to list; a pattern in the path would make each file one.
        lines = spark.read.schema(FEEDBACK_LOG_LINE).option("pathGlobFilter", "user_*.file").csv(folder)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], FEEDBACK_LOG_LINE).select(
            F.lit(None).cast("int").alias("user_id"), "artist_id", "rating")
    user = F.regexp_extract(F.col("_metadata.file_name"), FILE_PATTERN, 1).cast("int")
    return lines.select(user.alias("user_id"), "artist_id", "rating")
