"""The ledger as committed Parquet parts, so a failed write never loses rows.

Layout under one root folder::

    part-000001-base-<token>/     a whole ledger (written by a rewrite)
    part-000002-append-<token>/   new rows appended after it
    staging-<token>/              a run's staged batch, removed by that run

A part counts once Spark's writer committed it (its ``_SUCCESS`` marker is
there); a write that fails midway leaves no marker and is ignored. The current
ledger is the latest committed base (or the initial table the store was opened
on) plus every committed append after it. Appends never touch older parts, and
a rewrite (classifying pending rows) writes a new base while readers keep
seeing the previous version until it is committed. One writer at a time.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA, RULE_COLUMNS, RULE_SCHEMA

_PART = re.compile(r"^part-(\d{6})-(base|append)-[0-9a-f]+$")


class HadoopFiles:
    """Listing, marker checks and removal through the cluster's file system layer."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs(path).listStatus(self._path(path)) if s.isDirectory()]

    def remove_tree(self, path: str) -> None:
        """Remove a folder this process created."""
        if self.exists(path):
            self._fs(path).delete(self._path(path), True)


class LedgerStore:
    """Reads and writes the ledger under ``root``, starting from ``initial_path``."""

    columns, schema = LEDGER_COLUMNS, LEDGER_SCHEMA

    def __init__(self, spark: SparkSession, root: str, initial_path: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial_path = initial_path
        self.files = HadoopFiles(spark)

    def _parts(self) -> list[tuple[int, str, str]]:
        out = []
        for name in self.files.list_dirs(self.root):
            m = _PART.match(name)
            if m:
                out.append((int(m.group(1)), m.group(2), name))
        return sorted(out)

    def committed_parts(self) -> list[tuple[int, str, str]]:
        return [p for p in self._parts() if self.files.exists(f"{self.root}/{p[2]}/_SUCCESS")]

    def current_paths(self) -> list[str]:
        """Folders that make up the current ledger version."""
        parts = self.committed_parts()
        bases = [p for p in parts if p[1] == "base"]
        start = bases[-1][0] if bases else 0
        paths = [] if bases or not self.initial_path else [self.initial_path]
        paths += [f"{self.root}/{name}" for seq, kind, name in parts if seq >= start and (seq > start or kind == "base")]
        return paths

    def read(self) -> DataFrame:
        paths = self.current_paths()
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(*paths).select(*self.columns)

    def _next_name(self, kind: str) -> str:
        parts = self._parts()
        seq = (parts[-1][0] if parts else 0) + 1
        return f"{self.root}/part-{seq:06d}-{kind}-{uuid.uuid4().hex[:12]}"

    def append(self, rows: DataFrame) -> str:
        """Commit ``rows`` as new ledger rows; returns the part folder."""
        target = self._next_name("append")
        rows.select(*self.columns).write.mode("errorifexists").parquet(target)
        return target

    def replace(self, ledger: DataFrame) -> str:
        """Commit ``ledger`` as the whole new version; older parts stay readable until then."""
        target = self._next_name("base")
        ledger.select(*self.columns).write.mode("errorifexists").parquet(target)
        return target

    def compact(self) -> str:
        """Fold the current base and its appends into one new base.

        Every import adds an append part; compacting now and then keeps the
        number of folders (and small files) a reader lists bounded. Older parts
        stay readable until the new base is committed.
        """
        return self.replace(self.read())

    def has_pending(self) -> bool:
        return not self.read().filter(F.col("classification_review_status") == "pending").isEmpty()

    def staging_path(self) -> str:
        return f"{self.root}/staging-{uuid.uuid4().hex[:12]}"


class RuleStore(LedgerStore):
    """The rule table, kept in versions like the ledger."""

    columns, schema = RULE_COLUMNS, RULE_SCHEMA
