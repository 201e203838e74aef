"""Mart tables with a schema guard and atomic switch-over, replaced whole or in parts.

Each write goes to a new folder under the table's folder; only when Spark has
committed every file is a one-line commit record written that makes the
version current. A write that stops part way leaves an unreferenced folder
and the previous version still current, so readers never see a mix of old and
new rows, and a rerun simply writes another version. The current version is
also exposed as a catalog view ``<database>.<table>`` so SQL users can query
it by name.

A table can be dealt into named parts, for example by a hash of its key. A
write then replaces some parts and leaves the folders of the others in place,
so its cost follows the rows that change. Each part notes what it was made
from, which tells a later run what is out of date.

The commit records double as the way a later session finds the current
versions: :meth:`TableStore.read` consults them when this session has not
written the table itself. Versions are numbered, and a number is taken once
only: of two sessions that write at the same time, one is refused.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemart.plans.session import literal_rows

_COMMIT_COLUMNS = [("schema", "string"), ("folders", "string"), ("made_from", "string")]
_COMMIT_SCHEMA = ", ".join(f"{name} {t}" for name, t in _COMMIT_COLUMNS)
_PART = "table_part"
# The part that holds no rows, so that a table whose parts are all empty can be read.
_EMPTY = ""


class SchemaChangedError(ValueError):
    """A guarded write would change a table's column names or types."""


@dataclass(frozen=True)
class TableVersion:
    """A committed version: where its parts lie, and what each was made from."""

    number: int
    schema: StructType
    folders: Mapping[str, str]
    made_from: Mapping[str, str] = field(default_factory=dict)


class TableStore:
    """The tables of one namespace (a stage), kept under one folder."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._current: dict[str, TableVersion] = {}
        self._written: dict[str, list[TableVersion]] = {}
        self._made: set[str] = set()
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    # -- locations -------------------------------------------------------------------

    def _commit_path(self, name: str, number: int) -> str:
        return f"{self.root}/{name}/_commits/v{number:012d}"

    def stream_path(self, name: str) -> str:
        """Folder of an append-only table fed by a streaming file sink."""
        return f"{self.root}/{name}/stream"

    def state_path(self, name: str) -> str:
        """Folder for a streaming job's checkpoint or state."""
        return f"{self.root}/_state/{name}"

    def _folder(self, path: str):
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop, hadoop.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, path: str) -> list[str]:
        """Names in a folder; none if it does not exist."""
        folder, files = self._folder(path)
        return [x.getPath().getName() for x in files.listStatus(folder)] if files.exists(folder) else []

    # -- current version -------------------------------------------------------------

    def _numbers(self, name: str) -> list[int]:
        """Numbers of the commit records, newest first."""
        return sorted((int(x[1:]) for x in self._names(f"{self.root}/{name}/_commits")
                       if x[0] == "v"), reverse=True)

    def _lookup(self, name: str) -> TableVersion | None:
        if name in self._current:
            return self._current[name]
        for number in self._numbers(name):
            record = self.spark.read.schema(_COMMIT_SCHEMA).json(self._commit_path(name, number))
            row = record.first()
            if row is not None:  # otherwise its writer stopped before the record was whole
                found = TableVersion(number, StructType.fromJson(json.loads(row["schema"])),
                                     json.loads(row["folders"]), json.loads(row["made_from"]))
                self._current[name] = found
                self._register(name, found)
                return found
        return None

    def exists(self, name: str) -> bool:
        return self._lookup(name) is not None

    def _known(self, name: str) -> TableVersion:
        found = self._lookup(name)
        if found is None:
            raise LookupError(f"table {name} has no committed version under {self.root}")
        return found

    def path(self, name: str) -> str:
        """Where the current version lies: one folder, or a pattern that matches its parts."""
        return self._pattern(name, self._known(name))

    def _pattern(self, name: str, version: TableVersion) -> str:
        folders = [x.removeprefix(f"{self.root}/{name}/") for x in version.folders.values()]
        return f"{self.root}/{name}/" + (folders[0] if len(folders) == 1 else f"{{{','.join(folders)}}}")

    def schema(self, name: str) -> StructType | None:
        found = self._lookup(name)
        return found.schema if found else None

    def made_from(self, name: str) -> dict[str, str]:
        """What each part of a table was made from; empty for a table without parts."""
        found = self._lookup(name)
        return dict(found.made_from) if found else {}

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """The current version of a table, as saved; with ``parts`` only those of it."""
        found = self._known(name)
        wanted = found.folders.keys() if parts is None else {_EMPTY, *parts} & found.folders.keys()
        return self.spark.read.schema(found.schema).parquet(*(found.folders[x] for x in wanted))

    def read_stream_table(self, name: str) -> DataFrame:
        """An append-only table written by a streaming file sink (committed files only)."""
        return self.spark.read.parquet(self.stream_path(name))

    def _register(self, name: str, version: TableVersion) -> None:
        if self.database:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW `{self.database}`.`{name}` AS "
                f"SELECT * FROM parquet.`{self._pattern(name, version)}`"
            )

    # -- writes ----------------------------------------------------------------------

    def _begin(self, df: DataFrame, name: str, replace_schema: bool
               ) -> tuple[TableVersion | None, int, str]:
        """The newest version, the next number and a new folder; refuses a changed schema."""
        number = next(iter(self._numbers(name)), 0)
        if name in self._current and self._current[name].number != number:
            del self._current[name]
        old = self._lookup(name)
        if old is not None and not replace_schema and _shape(old.schema) != _shape(df.schema):
            raise SchemaChangedError(f"table {name}: saved columns {_shape(old.schema)} "
                                     f"differ from new {_shape(df.schema)}")
        return old, number + 1, f"{self.root}/{name}/{uuid.uuid4().hex}"

    def _commit(self, name: str, schema: StructType, folders: Mapping[str, str],
                made_from: Mapping[str, str], number: int) -> DataFrame:
        version = TableVersion(number, schema, folders, made_from)
        before = self._current.get(name)
        self._made |= set(folders.values()) - set(before.folders.values() if before else ())
        record = literal_rows(self.spark, _COMMIT_COLUMNS, [
            (schema.json(), json.dumps(folders), json.dumps(made_from))])
        record.write.mode("errorifexists").json(self._commit_path(name, number))
        self._written.setdefault(name, []).append(version)
        self._current[name] = version
        self._register(name, version)
        return self.read(name)

    def write(self, df: DataFrame, name: str, replace_schema: bool = False,
              made_from: Mapping[str, str] | None = None) -> DataFrame:
        """Replace every row of a table, and return the saved table read back.

        Without ``replace_schema`` the new column names and types must equal the
        saved ones (nullability aside); otherwise :class:`SchemaChangedError` is
        raised before anything is written and the old rows stay current.
        """
        _, number, folder = self._begin(df, name, replace_schema)
        df.write.mode("errorifexists").parquet(folder)
        return self._commit(name, df.schema, {_EMPTY: folder}, made_from or {}, number)

    def write_parts(self, df: DataFrame, name: str, part: Column,
                    made_from: Mapping[str, str]) -> DataFrame:
        """Replace the parts that ``made_from`` names, and leave all others as they are.

        ``part`` tells the part of each row, which must be one of those; a named part
        without rows becomes empty. Spark splits the files of a part that is much larger
        than the others. The schema is guarded as by :meth:`write`.
        """
        old, number, folder = self._begin(df, name, False)
        dealt = df.withColumn(_PART, part).hint("rebalance", F.col(_PART))
        dealt.write.partitionBy(_PART).parquet(folder)
        written = {x.split("=", 1)[1]: f"{folder}/{x}" for x in self._names(folder) if "=" in x}
        if old is not None and old.made_from:
            kept = {k: v for k, v in old.folders.items() if k not in made_from}
        else:
            kept = {_EMPTY: f"{folder}-empty"}
            df.limit(0).write.parquet(kept[_EMPTY])
        return self._commit(name, df.schema, kept | written,
                            {**(old.made_from if old else {}), **made_from}, number)

    def drop_superseded(self, name: str) -> None:
        """Delete what this store wrote of a table and the last two versions do not use.

        The version before the current one stays, for readers that still use it.
        """
        written = self._written.get(name, [])
        used = {x for version in written[-2:] for x in version.folders.values()}
        while len(written) > 2:
            version = written.pop(0)
            for path in (self._commit_path(name, version.number),
                         *(self._made & set(version.folders.values()) - used)):
                folder, files = self._folder(path)
                files.delete(folder, True)

    def refresh(self, name: str) -> DataFrame:
        """Forget what this session knew of a table and read its newest version."""
        self._current.pop(name, None)
        return self.read(name)


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]
