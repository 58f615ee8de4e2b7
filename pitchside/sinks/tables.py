"""Stored tables whose changes become visible together.

A folder holds one or more tables. Each version of it is a small list that says
in which folders the parts of every table lie, a part being, say, one season.
A change writes the parts it touches to new folders, then a new version that
lists them along with the unchanged ones. Readers take the newest version that
Spark has marked as complete, so they see all of a change or none of it, and
any process can go on with tables that another one wrote. Nothing is deleted,
so a change can be taken back; remove old folders yourself when no version that
you still need lists them. A folder has one writer at a time.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.session import folder_names, path_exists

_LISTED = "kind string, name string, part string, folder string"
_PLAIN = r"[0-9A-Za-z_.-]{1,60}"
NULL_PART = "~null"


def part_name(value: str | None) -> str:
    """Name of the part that holds the rows with this value: the value itself if a folder can be named so."""
    if value is None:
        return NULL_PART
    return value if re.fullmatch(_PLAIN, value) else "~" + hashlib.md5(value.encode()).hexdigest()


def _part_names(value: Column) -> Column:
    plain = F.when(value.rlike(rf"\A{_PLAIN}\z"), value).otherwise(F.concat(F.lit("~"), F.md5(value)))
    return F.when(value.isNull(), NULL_PART).otherwise(plain)


class Tables:
    """The tables stored at ``path`` as of now. Changes are seen here at once, and by others after ``commit``."""

    def __init__(self, spark: SparkSession, path: str, version: str | None = None) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.version = version or self._newest()
        """The version that these tables started from; None if there is none yet."""
        self.before: str | None = None
        self._parts: dict[str, list[tuple[str, str]]] = {}
        self._batches: set[tuple[str, str]] = set()
        if self.version:
            for row in spark.read.schema(_LISTED).json(f"{self.path}/{self.version}").collect():
                if row["kind"] == "before":
                    self.before = row["name"]
                elif row["kind"] == "batch":
                    self._batches.add((row["name"], row["part"]))
                else:
                    self._parts.setdefault(row["name"], [])
                    if row["folder"]:
                        self._parts[row["name"]].append((row["part"], row["folder"]))

    def _versions(self) -> list[str]:
        return sorted(name for name in folder_names(self.spark, self.path) if name.startswith("version-"))

    def _newest(self) -> str | None:
        complete = (name for name in reversed(self._versions()) if path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"))
        return next(complete, None)

    def has(self, table: str) -> bool:
        return table in self._parts

    def parts(self, table: str) -> dict[str, list[str]]:
        """Folders of each part of a table."""
        out: dict[str, list[str]] = {}
        for part, folder in self._parts.get(table, []):
            out.setdefault(part, []).append(folder)
        return out

    def read(self, table: str, schema: T.StructType | str, parts: Iterable[str] | None = None) -> DataFrame:
        """All rows of a table, or those of some of its parts."""
        wanted = None if parts is None else set(parts)
        folders = [f"{self.path}/{folder}" for part, folder in self._parts.get(table, []) if wanted is None or part in wanted]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _write(self, table: str, rows: DataFrame, by: str | None) -> list[tuple[str, str]]:
        folder = f"tables/{table}/write-{uuid.uuid4().hex[:12]}"
        if by is None:
            rows.write.parquet(f"{self.path}/{folder}")
            return [("all", folder)]
        # Each part goes to files of a good size rather than one from every task.
        rows.withColumn("part", _part_names(F.col(by))).hint("rebalance", "part").write.partitionBy("part").parquet(
            f"{self.path}/{folder}")
        found = [name for name in folder_names(self.spark, f"{self.path}/{folder}") if name.startswith("part=")]
        return [(name.removeprefix("part="), f"{folder}/{name}") for name in sorted(found)]

    def replace(self, table: str, rows: DataFrame, by: str | None = None) -> None:
        """The table becomes exactly ``rows``, which may be read from it; one part for each value of ``by``."""
        self._parts[table] = self._write(table, rows, by)

    def replace_parts(self, table: str, rows: DataFrame, by: str, parts: Iterable[str]) -> None:
        """``rows`` take the place of these parts; the others are neither read nor written."""
        written = self._write(table, rows, by)
        self.drop_parts(table, parts)
        self._parts[table] += written

    def drop_parts(self, table: str, parts: Iterable[str]) -> None:
        gone = set(parts)
        self._parts[table] = [(part, folder) for part, folder in self._parts.get(table, []) if part not in gone]

    def append(self, table: str, rows: DataFrame, by: str | None = None, batch: str | None = None) -> None:
        """Add rows. A ``batch`` that was added before, by whatever run, isn't added again."""
        if batch is not None and self.has_batch(table, batch):
            return
        self._parts.setdefault(table, []).extend(self._write(table, rows, by))
        if batch is not None:
            self._batches.add((table, batch))

    def has_batch(self, table: str, batch: str) -> bool:
        return (table, batch) in self._batches

    def rename_parts(self, table: str, names: dict[str, str]) -> None:
        self._parts[table] = [(names.get(part, part), folder) for part, folder in self._parts.get(table, [])]

    def commit(self) -> None:
        """Make all changes visible. Fails if another writer was faster, and then nothing changes."""
        self._publish(self.version)

    def undo(self) -> None:
        """Return to what the tables were before the change that made the current version, and commit that.

        Undoing again takes back the change before it.
        """
        if self.before is None:
            raise ValueError(f"there is no earlier version of the tables at {self.path}")
        earlier = Tables(self.spark, self.path, self.before)
        self._parts, self._batches = earlier._parts, earlier._batches
        self._publish(earlier.before)

    def _publish(self, before: str | None) -> None:
        if self._newest() != self.version:
            raise RuntimeError(f"the tables at {self.path} were changed since {self.version} was read")
        rows = [("before", before, None, None)] if before else []
        rows += [("batch", table, batch, None) for table, batch in sorted(self._batches)]
        rows += [("table", table, None, None) for table in self._parts]
        rows += [("part", table, part, folder) for table, parts in self._parts.items() for part, folder in parts]
        last = self._versions()[-1:]
        number = int(last[0].split("-")[1]) + 1 if last else 1
        version = f"version-{number:010d}-{uuid.uuid4().hex[:8]}"
        self.spark.createDataFrame(rows, _LISTED).coalesce(1).write.json(f"{self.path}/{version}")
        self.version, self.before = version, before
