"""Stored tables that change together, in whole versions.

A store is a folder of partitioned Parquet tables.  Files are never changed or
replaced: a change writes new ones, and a version file then names, for every
partition of every table, the folders that hold its rows.  Writing that one file
is the switch.  A reader sees the tables as one version or the next, a reader
already at work keeps the files it started with, and what a stopped change has
written is in no version.

Partitions, not files, are listed, so a version stays small however much data the
tables hold.  Folders that no version in use needs are left to the storage's own
clean-up rules.

A table may have a key.  Then every change leaves Bloom filters of its keys beside
its rows, and a look-up of some keys opens only the changes that may hold them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.sources import keyfilter
from civicflow.sources.sinks import clustered

#: Table name -> partition folder (``column=value``) -> folders with its rows.
Layout = dict[str, dict[str, list[str]]]
#: Entry of a layout that is no table but holds what its writers noted.
NOTES = "_notes"


class Store:
    """Versioned tables under ``path``.

    ``tables`` gives each one's schema and partition column, ``keys`` the key
    column of those that have one, and ``order`` the columns by which the rows
    of a partition are sorted in its files.  ``lookup`` names columns whose
    single values are looked up often: row groups get Parquet's own Bloom
    filters of them, and ``group_bytes`` is the size of a row group.
    """

    def __init__(
        self, spark: SparkSession, path: str, tables: dict[str, tuple[T.StructType, str]],
        keys: dict[str, str] | None = None, order: dict[str, list[str | Column]] | None = None,
        lookup: dict[str, list[str]] | None = None, group_bytes: int = 32 << 20,
    ):
        self.spark, self.path, self.tables = spark, path.rstrip("/"), tables
        self.keys, self.order, self.lookup, self.group_bytes = keys or {}, order or {}, lookup or {}, group_bytes
        self._fs = spark._jvm.org.apache.hadoop.fs

    def _at(self, name: str):
        return self._fs.Path(f"{self.path}/{name}")

    def _names(self, name: str) -> list[str]:
        folder = self._at(name)
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return [x.getPath().getName() for x in files.listStatus(folder)] if files.exists(folder) else []

    def version(self) -> int:
        """Number of the current version; 0 before the first."""
        return max((int(x.removesuffix(".json")) for x in self._names("_versions") if x.endswith(".json")), default=0)

    def layout(self, version: int | None = None) -> Layout:
        """Which folders hold the partitions of each table."""
        version = self.version() if version is None else version
        if not version:
            return {}
        stream = self._at(f"_versions/{version:010d}.json").getFileSystem(self.spark._jsc.hadoopConfiguration()).open(
            self._at(f"_versions/{version:010d}.json")
        )
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """A table as of a version, by default the current one."""
        return self.rows(table, self.layout(version))

    def rows(self, table: str, layout: Layout) -> DataFrame:
        """The rows of a table in the folders that ``layout`` names."""
        schema, held = self.tables[table][0], layout.get(table, {})
        paths = [f"{self.path}/{folder}/{part}" for part, folders in held.items() for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths).select(*schema.fieldNames())

    def holding(self, table: str, wanted: DataFrame) -> DataFrame:
        """The current rows of ``table`` in those changes that may hold a key of ``wanted``, which has the key column.

        Every row with such a key is among them; others of the same changes are too.
        """
        layout = self.layout()
        held = layout.get(table, {})
        folders = {folder for own in held.values() for folder in own}
        if folders:
            filters = self.spark.read.option("basePath", self.path).schema(f"{keyfilter.SCHEMA}, stored_change string").parquet(
                *[f"{self.path}/{folder}/_keys" for folder in folders]
            )
            found = keyfilter.may_hold(filters, "stored_change", wanted, self.keys[table])
            folders = {folder for folder in folders if folder.rpartition("stored_change=")[2] in found}
        chosen = {part: [x for x in own if x in folders] for part, own in held.items()}
        return self.rows(table, {table: chosen})

    def note(self, name: str):
        """What the writer of the current version, or of an earlier one, noted under ``name``."""
        return self.layout().get(NOTES, {}).get(name)

    def compact(self, table: str, most: int = 8) -> int:
        """Rewrite the partitions that more than ``most`` changes have added to, each as one; returns their number."""
        change = self.change()
        column = self.tables[table][1]
        parts = [part.removeprefix(f"{column}=") for part, own in change.layout.get(table, {}).items() if len(own) > most]
        if parts:
            rows = change.read(table).filter(F.col(column).isin(parts))
            change.replace(table, rows, parts).publish()
        return len(parts)

    def change(self) -> Change:
        """A change of any of the tables, based on the current version."""
        return Change(self)


class Change:
    """New rows for the tables of a store, unseen by readers until :meth:`publish`."""

    def __init__(self, store: Store):
        self.store, self.base = store, store.version()
        self.layout = store.layout(self.base)

    def _write(self, table: str, rows: DataFrame) -> dict[str, str]:
        schema, column = self.store.tables[table]
        folder = f"stored_table={table}/stored_change={uuid.uuid4().hex}"
        rows = rows.select(*schema.fieldNames()).transform(clustered, column)
        if table in self.store.order:
            rows = rows.sortWithinPartitions(column, *self.store.order[table])
        writer = rows.write.partitionBy(column).option("parquet.block.size", self.store.group_bytes)
        for name in self.store.lookup.get(table, ()):
            writer = writer.option(f"parquet.bloom.filter.enabled#{name}", "true")
        writer.parquet(f"{self.store.path}/{folder}")
        found = {part: folder for part in self.store._names(folder) if part.startswith(f"{column}=")}
        if found and table in self.store.keys:
            written = self.store.rows(table, {table: {part: [folder] for part in found}})
            keyfilter.build(written, self.store.keys[table]).write.parquet(f"{self.store.path}/{folder}/_keys")
        return found

    def note(self, name: str, value) -> Change:
        """Note a value with the version; later versions keep it."""
        self.layout.setdefault(NOTES, {})[name] = value
        return self

    def read(self, table: str) -> DataFrame:
        """A table as this change has it so far."""
        return self.store.rows(table, self.layout)

    def append(self, table: str, rows: DataFrame) -> Change:
        """Add rows, next to those that their partitions hold."""
        held = self.layout.setdefault(table, {})
        for part, folder in self._write(table, rows).items():
            held.setdefault(part, []).append(folder)
        return self

    def replace(self, table: str, rows: DataFrame, parts: Iterable | None = None) -> Change:
        """Let the partitions with the values ``parts`` hold ``rows`` and nothing else; without ``parts``, the whole table."""
        written = {part: [folder] for part, folder in self._write(table, rows).items()}
        if parts is None:
            self.layout[table] = written
            return self
        column = self.store.tables[table][1]
        named = {f"{column}={value}" for value in parts}
        if not written.keys() <= named:
            raise ValueError(f"rows outside the replaced partitions: {sorted(written.keys() - named)}")
        kept = {part: folders for part, folders in self.layout.get(table, {}).items() if part not in named}
        self.layout[table] = kept | written
        return self

    def move(self, source: str, target: str, parts: Iterable) -> Change:
        """Hand partitions over to a table with the same columns, without touching their files."""
        column = self.store.tables[source][1]
        for value in parts:
            folders = self.layout.get(source, {}).pop(f"{column}={value}", [])
            self.layout.setdefault(target, {}).setdefault(f"{column}={value}", []).extend(folders)
        return self

    def publish(self) -> int:
        """Make the change the current version and return its number.

        If another change was published since this one began, nothing happens
        but a FileExistsError: this one was based on older rows and has to be
        made again.
        """
        number = self.base + 1
        jvm = self.store.spark._jvm
        draft, final = self.store._at(f"_versions/_{uuid.uuid4().hex}"), self.store._at(f"_versions/{number:010d}.json")
        files = final.getFileSystem(self.store.spark._jsc.hadoopConfiguration())
        stream = files.create(draft)
        stream.write(bytearray(json.dumps(self.layout).encode()))
        stream.close()
        keep = self.store.spark.sparkContext._gateway.new_array(getattr(self.store._fs, "Options$Rename"), 0)
        try:
            context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), self.store.spark._jsc.hadoopConfiguration())
            context.rename(files.makeQualified(draft), files.makeQualified(final), keep)
        except Exception as exc:
            if self.store.version() >= number:
                raise FileExistsError(f"version {number} of {self.store.path} was published meanwhile") from exc
            raise
        return number
