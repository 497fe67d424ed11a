"""Writing envelope files into the lake, and reading chosen folders of it as a whole-file listing.

The lake names every file itself (``.../ingestion_date=D/ingestion_hour=HH/<dataset>_<stamp>_pNNNNN.json``),
which Spark's file writers cannot do, and Spark's file readers pass over empty files
and those whose names begin with ``_`` or ``.``. Files are therefore written, listed and read by
tasks through Arrow's filesystem layer (local, HDFS or object stores alike).

Readers choose folders first: the driver lists only folders, one per hour, and only the
files of chosen ones are listed and opened. Writers work in two steps: tasks write under a
hidden folder, and the files move to their places when all tasks are done. A job that
fails or dies before leaves nothing that a reader sees.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from snapmart.schemas import LAKE_DATASET, LAKE_FILES_SCHEMA, LAKE_SOURCE
from snapmart.session import full_uri

READ_BYTES = 8 << 20  # text that a task holds before it passes it on


def open_root(root: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a full URI, and the path in it."""
    if root.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + root[len("file:"):].strip("/")
    fs, base = pafs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
    return fs, base.rstrip("/")


# ------------------------------------------------------------------------- writing


@dataclass
class _Written(WriterCommitMessage):
    folder: str
    paths: list[str]


class LakeSink(DataSource):
    """``df.write.format("snapshot_lake")``: each row's ``content`` becomes the file ``file_path`` below the root."""

    @classmethod
    def name(cls) -> str:
        return "snapshot_lake"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return LakeWriter(self.options["path"])


class LakeWriter(DataSourceArrowWriter):
    def __init__(self, root: str):
        self.root, self.hidden = root, f".landing-{uuid.uuid4().hex}"
        fs, base = open_root(root)
        fs.create_dir(f"{base}/{self.hidden}", recursive=True)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        """Write a task's files, by number, to a hidden folder of its own, so that an attempt that fails is in nobody's way.

        Folders above it are not made here: a task that still runs after the write was given up fails, and leaves nothing.
        Texts go to their files as they are in the batch, UTF-8; as Python strings they could take five times its memory.
        """
        fs, base = open_root(self.root)
        folder, paths = f"{self.hidden}/{uuid.uuid4().hex}", []
        fs.create_dir(f"{base}/{folder}", recursive=False)
        for batch in iterator:
            for path, text in zip(batch.column("file_path").to_pylist(), batch.column("content")):
                with fs.open_output_stream(f"{base}/{folder}/{len(paths)}", compression=None) as out:
                    out.write(text.as_buffer())
                paths.append(path)
        return _Written(folder, paths)

    def commit(self, messages: list[_Written | None]) -> None:
        """Move all files to their places, those of one folder together; files of these names are replaced."""
        fs, base = open_root(self.root)
        folders = defaultdict(list)
        for message in filter(None, messages):
            for n, path in enumerate(message.paths):
                folder, _, name = path.rpartition("/")
                folders[folder].append((f"{message.folder}/{n}", name))
        for folder, files in folders.items():
            whole = f"{base}/{self.hidden}/{uuid.uuid4().hex}"
            # Object stores have no folders to move; each file appears there as a whole.
            fresh = fs.type_name in ("local", "hdfs") and fs.get_file_info(f"{base}/{folder}").type == pafs.FileType.NotFound
            target = whole if fresh else f"{base}/{folder}"
            fs.create_dir(target, recursive=True)
            for file, name in files:
                fs.move(f"{base}/{file}", f"{target}/{name}")
            if fresh:  # the usual case: a run's folder is new, and appears with all of its files in one step
                fs.create_dir(f"{base}/{folder}".rpartition("/")[0], recursive=True)
                fs.move(whole, f"{base}/{folder}")
        self.abort(messages)

    def abort(self, messages: list[_Written | None]) -> None:
        """Remove the hidden folder of this write."""
        fs, base = open_root(self.root)
        if fs.get_file_info(f"{base}/{self.hidden}").type != pafs.FileType.NotFound:
            fs.delete_dir(f"{base}/{self.hidden}")


def write_lake_files(files: DataFrame, lake_root: str) -> None:
    """Write each row's ``content`` to ``<lake_root>/<file_path>``; all files appear when the last one is written."""
    files.sparkSession.dataSource.register(LakeSink)
    root = full_uri(files.sparkSession, lake_root)
    files.select("file_path", "content").write.format("snapshot_lake").mode("append").save(root)


# ------------------------------------------------------------------------- reading


class Folder(NamedTuple):
    """An hour's folder of the lake, by its path below the root."""

    path: str
    ingestion_date: str
    ingestion_hour: str


def hour_folders(spark: SparkSession, lake_root: str, source: str = LAKE_SOURCE, dataset: str = LAKE_DATASET) -> list[Folder]:
    """The lake's folders, in the order of their names. Only folders are listed, one per hour."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    root = hadoop.Path(lake_root)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    found = fs.globStatus(hadoop.Path(root, f"raw/{source}/{dataset}/ingestion_date=*/ingestion_hour=*")) or []
    paths = sorted(f.getPath().toUri().getPath() for f in found if f.isDirectory())
    parts = [path.split("/")[-2:] for path in paths]
    return [Folder(f"raw/{source}/{dataset}/{day}/{hour}", day.partition("=")[2], hour.partition("=")[2]) for day, hour in parts]


def list_files(spark: SparkSession, lake_root: str, folders: Iterable[str]) -> DataFrame:
    """The files of some folders: file_path below the root, modified_at and size_bytes, whatever their names and sizes."""
    root = full_uri(spark, lake_root)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_root(root)
        for folder in (f for batch in batches for f in batch.column(0).to_pylist()):
            files = [i for i in fs.get_file_info(pafs.FileSelector(f"{base}/{folder}")) if i.type == pafs.FileType.File]
            columns = [pa.array([f"{folder}/{i.base_name}" for i in files], pa.string()), pa.array([i.mtime for i in files], pa.timestamp("us", "UTC")), pa.array([i.size for i in files], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["file_path", "modified_at", "size_bytes"])

    rows = spark.createDataFrame([(f,) for f in folders], "folder string")
    return rows.mapInArrow(listed, "file_path string, modified_at timestamp, size_bytes bigint")


def read_files(spark: SparkSession, lake_root: str, files: DataFrame) -> DataFrame:
    """Listed files with their whole text, as in the ``lake_files`` table; bytes that are not UTF-8 become U+FFFD."""
    root = full_uri(spark, lake_root)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_root(root)
        for batch in batches:
            texts, size, at = [], 0, 0
            for i, path in enumerate(batch.column("file_path").to_pylist(), 1):
                with fs.open_input_stream(f"{base}/{path}", compression=None) as stream:
                    texts.append(stream.read().decode("utf-8", "replace"))
                size += len(texts[-1])
                if size >= READ_BYTES or i == batch.num_rows:
                    yield pa.RecordBatch.from_arrays([*batch.slice(at, len(texts)).columns, pa.array(texts, pa.string())], [*batch.schema.names, "content"])
                    texts, size, at = [], 0, i

    spread = files.repartition(spark.sparkContext.defaultParallelism)
    day, hour = (F.regexp_extract("file_path", rf"{name}=([^/]+)/", 1) for name in ("ingestion_date", "ingestion_hour"))
    text = spread.mapInArrow(read, "file_path string, modified_at timestamp, size_bytes bigint, content string")
    dated = text.withColumn("ingestion_date", F.when(day.rlike(r"^\d{4}-\d{2}-\d{2}$"), day.try_cast("date"))).withColumn("ingestion_hour", F.when(hour != "", hour))
    return dated.select(*[F.col(f.name).cast(f.dataType) for f in LAKE_FILES_SCHEMA.fields])


def read_lake_dir(spark: SparkSession, lake_root: str, folders: Iterable[str] | None = None) -> DataFrame:
    """A lake folder, or only some hours' folders of it, shaped like the ``lake_files`` table."""
    chosen = [f.path for f in hour_folders(spark, lake_root)] if folders is None else folders
    return read_files(spark, lake_root, list_files(spark, lake_root, chosen))
