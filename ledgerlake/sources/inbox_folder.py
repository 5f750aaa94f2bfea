"""A real storage folder as an inbox: every object is listed, and each is fetched by itself.

Spark's file sources leave out empty files and names that start with ``_`` or ``.``, and stop
the job when a file has vanished since it was listed. Here tasks list and fetch objects
through Arrow's file systems (local and mounted folders, ``s3://``, ``gs://``, ``hdfs://``),
so every object gets a row, and one that can't be read has no content but an error.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import new_work_dir

LISTED = "path string, size long, modified_at timestamp"
FETCHED = f"{LISTED}, content binary, error string"
BATCH_BYTES = 32 << 20
FILES_PER_TASK = 200


def file_system(folder: str):
    """Arrow's file system for a folder, and the folder's path in it."""
    from pyarrow import fs

    if "://" not in folder:
        folder = re.sub("^file:/*", "/", folder)  # Hadoop writes file:/folder
        return fs.LocalFileSystem(), folder.rstrip("/")
    system, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
    return system, path.rstrip("/")


def list_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Every object under ``folder`` at any depth: path below the folder, size, landing time.

    The driver lists the top level only; each folder there is listed by a task. The listing is
    written to the shared work folder, so it stays as it was when the import began. An empty
    folder gives no rows; one that does not exist is an error.
    """
    from pyarrow import fs

    system, root = file_system(folder)
    top = [(entry.base_name,) for entry in system.get_file_info(fs.FileSelector(root))]
    table = pa.schema([("path", pa.string()), ("size", pa.int64()), ("modified_at", pa.timestamp("us", "UTC"))])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                entry = system.get_file_info(f"{root}/{name}")
                inside = [entry] if entry.is_file else system.get_file_info(fs.FileSelector(entry.path, recursive=True, allow_not_found=True))
                rows = [{"path": f.path[len(root) + 1 :], "size": f.size, "modified_at": f.mtime} for f in inside if f.is_file]
                yield pa.RecordBatch.from_pylist(rows, schema=table)

    target = new_work_dir(spark, "inbox-listing")
    spark.createDataFrame(top, "name string").repartition(max(1, min(len(top), 1000))).mapInArrow(found, LISTED).write.parquet(target)
    return spark.read.schema(LISTED).parquet(target)


def fetch_objects(listing: DataFrame, folder: str) -> DataFrame:
    """The listed objects with their ``content``, or null and the ``error`` that kept it from being read."""
    table = pa.schema([("path", pa.string()), ("size", pa.int64()), ("modified_at", pa.timestamp("us", "UTC")), ("content", pa.binary()), ("error", pa.string())])

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        rows, held = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                row |= {"content": None, "error": None}
                try:
                    with system.open_input_stream(f"{root}/{row['path']}", compression=None) as stream:
                        row["content"] = stream.read()
                except OSError as error:  # this object only; the run carries on with the others
                    row["error"] = str(error)
                rows.append(row)
                held += len(row["content"] or b"")
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=table)
                    rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=table)

    tasks = max(1, min(10_000, listing.count() // FILES_PER_TASK + 1), listing.sparkSession.sparkContext.defaultParallelism)
    return listing.repartition(tasks, "path").mapInArrow(fetched, FETCHED)
