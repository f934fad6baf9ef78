"""Tables at a fixed place whose contents are replaced as a whole or range by range.

A table's folder holds data folders, each written once, and a log. Every log entry is a
version: it names the data folders that make up the table. A writer fills new folders first
and adds one entry last, so readers of the newest entry always see a complete copy, also
while a run is writing or after one was lost. What earlier runs wrote stays; expire old
versions by your storage's own rules.

A table may be laid out by ranges of a whole-number key, each in a folder of its own. A later
version then takes over the folders of ranges that did not change.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RANGE = "key_range"
#: Range of rows without a key.
NO_KEY = "none"
WHOLE = "all"


class ConcurrentWrite(RuntimeError):
    """Another run added a version since this one read the table."""


@dataclass(frozen=True)
class Version:
    """One state of a table: data folders by range (``WHOLE`` for an undivided table)."""

    number: int
    columns: str
    parts: dict[str, str]
    width: int | None = None
    notes: dict = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.columns))


def key_range(key: str, width: int) -> Column:
    """The range that a row belongs to: as text, the key divided by ``width``, rounded down."""
    return F.coalesce(F.floor(F.col(key) / F.lit(width)).cast("string"), F.lit(NO_KEY))


def in_ranges(key: str, width: int, ranges: set[str]) -> Column:
    """Whether a row lies in one of ``ranges``; bounds on the key itself let scans skip files."""
    numbers = [int(r) for r in ranges if r != NO_KEY]
    found = key_range(key, width).isin(sorted(ranges))
    if not numbers:
        return found
    low, high = min(numbers) * width, (max(numbers) + 1) * width
    bounds = (F.col(key) >= low) & (F.col(key) < high)
    return found & ((bounds | F.col(key).isNull()) if NO_KEY in ranges else bounds)


def fitting_width(rows: DataFrame, key: str, rows_in_range: int) -> int | None:
    """A range width that puts about ``rows_in_range`` rows into each range, None without rows.

    The middle 98% of the keys decide, so that a few stray keys don't widen all ranges.
    """
    found = rows.agg(F.count(key).alias("n"), F.percentile_approx(key, F.array(F.lit(0.01), F.lit(0.99))).alias("ends")).first()
    if not found.n:
        return None
    low, high = found.ends
    return max(1, int((high - low + 1) / 0.98 * rows_in_range / found.n))


class TableLog:
    """The versions of the table in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        self._fs = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}" if name else self.folder)

    def newest(self) -> Version | None:
        """The newest version, None if there is no table yet."""
        log = self._path("_log")
        entries = [e.getPath() for e in self._fs.listStatus(log)] if self._fs.exists(log) else []
        entries = [e for e in entries if e.getName().endswith(".json")]
        if not entries:
            return None
        stream = self._fs.open(max(entries, key=lambda e: e.getName()))
        try:
            return Version(**json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def paths(self, version: Version, ranges: set[str] | None = None) -> list[str]:
        """The data folders of a version, or those of some ranges."""
        return [f"{self.folder}/{part}" for name, part in sorted(version.parts.items()) if ranges is None or name in ranges]

    def read(self, version: Version | None = None, ranges: set[str] | None = None) -> DataFrame:
        """The table in ``version`` (the newest by default), or some of its ranges."""
        version = version or self.newest()
        if version is None:
            raise FileNotFoundError(f"no table in {self.folder}")
        paths = self.paths(version, ranges)
        return self.spark.read.schema(version.schema).parquet(*paths) if paths else self.spark.createDataFrame([], version.schema)

    def new_folder(self) -> str:
        """Name of a data folder that no other write uses."""
        return f"data-{uuid.uuid4().hex}"

    def write_ranges(self, rows: DataFrame, key: str, width: int) -> dict[str, str]:
        """Write rows by range of ``key`` and return the folder of each range; no version is added yet.

        Rows are dealt by key and not by range, so a range with very many rows is shared by
        several tasks.
        """
        folder = self.new_folder()
        rows.withColumn(RANGE, key_range(key, width)).repartitionByRange(key).write.partitionBy(RANGE).parquet(f"{self.folder}/{folder}")
        written = [entry.getPath().getName() for entry in self._fs.listStatus(self._path(folder)) if entry.isDirectory()]
        return {name.split("=", 1)[1]: f"{folder}/{name}" for name in written if name.startswith(f"{RANGE}=")}

    def add(self, after: Version | None, schema: StructType, parts: dict[str, str], width: int | None = None, notes: dict | None = None) -> Version:
        """Add the version that follows ``after``; fails if another run was faster."""
        version = Version(after.number + 1 if after else 1, schema.json(), parts, width, notes or {})
        draft, entry = self._path(f"_log/.{uuid.uuid4().hex}"), self._path(f"_log/{version.number:012d}.json")
        stream = self._fs.create(draft, False)
        stream.write(bytearray(json.dumps(version.__dict__).encode()))
        stream.close()
        context = self.spark.sparkContext
        no_options = context._gateway.new_array(context._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            # Unlike a file system's own rename, this one never replaces an entry.
            files = context._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), context._jsc.hadoopConfiguration())
            files.rename(draft, entry, no_options)
        except Py4JError as error:
            self._fs.delete(draft, False)
            if self._fs.exists(entry):
                raise ConcurrentWrite(f"{self.folder}: version {version.number} exists already") from error
            raise
        return version

    def replace(self, folder: str, schema: StructType, notes: dict | None = None) -> Version:
        """Make a filled data folder the whole table, whatever other runs add meanwhile."""
        while True:
            try:
                return self.add(self.newest(), schema, {WHOLE: folder}, notes=notes)
            except ConcurrentWrite:
                continue

    def write(self, df: DataFrame, notes: dict | None = None) -> DataFrame:
        """Replace the table by ``df`` and read it back."""
        folder = self.new_folder()
        df.write.parquet(f"{self.folder}/{folder}")
        return self.read(self.replace(folder, df.schema, notes))
