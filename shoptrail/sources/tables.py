"""Versioned ORC tables with snapshot reads, atomic overwrites and idempotent appends.

Spark's built-in overwrite deletes the old files first, and its append duplicates rows when a job is rerun.
Here each write is a plain Spark write to a new, numbered subdirectory, and is committed only once Spark has
written its ``_SUCCESS`` marker. A failed job leaves the table unchanged, a table can be rebuilt from
itself, and nothing is renamed or deleted. Concurrent writers are not supported.

Write directories are nested under ``rack=`` and ``shelf=`` levels with a fan-out of ``_SHELF``, and are listed
lazily, newest first. The cost of an append therefore does not grow with the table's history.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail.sources.folders import entry_names, make_folder, path_exists

_SHELF = 128
_NOW = sys.maxsize
_FOLDER = re.compile(r"write=(\d+)-(\d+)-(\d+)-([\w.-]*)", re.ASCII)
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    # IDs have high cardinality, so ORC dictionary encoding doubles the write time and saves no space.
    "orc.dictionary.key.threshold": "0",
}


class _Write(NamedTuple):
    number: int
    # Oldest write number that this write includes or supersedes: its own for an append, 0 for an overwrite.
    reaches: int
    # Compaction level: the number of times its rows have been compacted.
    level: int
    label: str

    @property
    def name(self) -> str:
        return f"write={self.number:09d}-{self.reaches}-{self.level}-{self.label}"

    @property
    def folder(self) -> str:
        return (
            f"rack={self.number // _SHELF**2}/shelf={self.number // _SHELF}/{self.name}"
        )


def _validate_label(label: str) -> str:
    if not re.fullmatch(r"[\w.-]*", label, re.ASCII):
        raise ValueError(
            f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
        )
    return label


@dataclass(frozen=True)
class Table:
    """A versioned ORC table. A table with no committed writes reads as empty.

    ``key``: columns to sort files by, so a key lookup skips most of each file.
    ``merge``: an aggregate function for each non-key column. Rows with the same key are merged, which turns
    an append into an upsert whose cost depends only on the appended rows.
    ``searched``: also range-partition files by key, so a key lookup skips all but one file.
    ``partition_by``: columns to partition the output directories by.
    ``compact_after``: number of appends to compact into one write, limiting small files from long-running streams.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    merge: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    searched: bool = False
    partition_by: Sequence[str] = ()
    compact_after: int = 16

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return self.version() > 0

    def read(self, version: int = _NOW, merged: bool = True) -> DataFrame:
        """Read a snapshot at ``version``, by default the latest. Later writes do not affect the returned DataFrame.

        Callers that aggregate the rows anyway can pass ``merged=False`` to avoid a shuffle.
        """
        snapshot = list(self._current(version))
        if version not in (_NOW, snapshot[0].number if snapshot else 0):
            raise FileNotFoundError(f"{self.path} has no version {version}")
        return (
            self._merged(self._scan(snapshot))
            if merged and len(snapshot) > 1
            else self._scan(snapshot)
        )

    def stream(self, version: int) -> DataFrame:
        """Stream a version's files as a single micro-batch, unmerged and without the ``partition_by`` columns."""
        data_fields = [
            column
            for column in StructType.fromDDL(self.schema)
            if column.name not in self.partition_by
        ]
        folders = (
            ",".join(write.folder for write in self._current(version)) or "unwritten"
        )
        reader = self.spark.readStream.schema(StructType(data_fields))
        return reader.orc(f"{self.path}/{{{folders}}}", recursiveFileLookup=True)

    def version(self, label: str | None = None) -> int:
        """Return the latest version, or that of the append with ``label``; 0 if none. Versions increase per write."""
        write = self._appended(label) if label else next(self._current(), None)
        return write.number if write else 0

    def label(self) -> str:
        """Return the label of the latest committed write, or an empty string if there is none."""
        return next((write.label for write in self._current()), "")

    def preview(self, rows: int = 5) -> DataFrame:
        """Return up to ``rows`` rows for inspection."""
        return self.read().limit(rows)

    def writes(self) -> list[tuple[str, DataFrame]]:
        """Return the label and rows of each write in the current snapshot, newest first."""
        return [(write.label, self._scan([write])) for write in self._current()]

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored rows."""
        return self._write(
            rows, _Write(self._next_number(), 0, 0, _validate_label(label))
        )

    def append(self, rows: DataFrame, label: str) -> DataFrame:
        """Append rows with ``label`` as the idempotency key, and return the rows stored under that label.

        The write is skipped if the label has already been appended since the last overwrite.
        """
        if not label:
            raise ValueError("an append needs a label")
        if committed := self._appended(label):
            return self._scan([committed])
        # Compact first so the latest append, which a restarted stream replays, stays in its own directory.
        self._compact()
        number = self._next_number()
        write = _Write(number, number, 0, label)
        make_folder(self.spark, f"{self._attempts(label)}/{write.name}")
        return self._write(self._merged(rows), write)

    def obsolete_folders(self) -> list[str]:
        """List obsolete write directories, which a retention job can delete once existing readers finish."""
        snapshot = list(self._current())
        history = self._listing(snapshot[0].number) if snapshot else []
        return [
            f"{self.path}/{write.folder}" for write in history if write not in snapshot
        ]

    def _attempts(self, label: str) -> str:
        """Return the directory that records every append attempt for a label."""
        return f"{self.path}/_labels/{zlib.crc32(label.encode()) % _SHELF}/label={_validate_label(label)}"

    def _appended(self, label: str) -> _Write | None:
        committed = next(
            filter(self._finished, self._writes_in(self._attempts(label))), None
        )
        replaced = committed and any(
            write.number > committed.number and not write.reaches
            for write in self._current()
        )
        return None if replaced else committed

    def _compact(self) -> None:
        while self.compact_after:
            runs = groupby(
                (write for write in self._current() if write.reaches),
                lambda write: write.level,
            )
            latest_run = next((list(run) for _, run in runs), [])
            if len(latest_run) < self.compact_after:
                return
            compacted = _Write(
                self._next_number(),
                latest_run[-1].reaches,
                latest_run[0].level + 1,
                latest_run[0].label,
            )
            self._write(self._merged(self._scan(latest_run)), compacted)

    def _merged(self, rows: DataFrame) -> DataFrame:
        if not self.merge:
            return rows
        merged = rows.groupBy(*self.key).agg(
            *(agg_func(name).alias(name) for name, agg_func in self.merge.items())
        )
        return merged.select(StructType.fromDDL(self.schema).names)

    def _write(self, rows: DataFrame, write: _Write) -> DataFrame:
        rows = rows.to(StructType.fromDDL(self.schema))
        # Skip the shuffle for appends, which are small and soon compacted.
        if self.searched and write.reaches < write.number:
            rows = rows.repartitionByRange(*self.key)
        if self.key:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.key)
        rows.write.options(**_WRITE_OPTIONS).partitionBy(list(self.partition_by)).orc(
            f"{self.path}/{write.folder}"
        )
        if any(
            other != write and other.number >= write.number
            for other in islice(self._listing(), 2)
        ):
            raise RuntimeError(
                f"another job wrote to {self.path} at the same time, but a table takes one writer"
            )
        return self._scan([write])

    def _scan(self, writes: Sequence[_Write]) -> DataFrame:
        schema = StructType.fromDDL(self.schema)
        if not writes:
            return self.spark.range(0).to(schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.orc([f"{self.path}/{write.folder}" for write in writes]).to(
            schema
        )

    def _current(self, version: int = _NOW) -> Iterator[_Write]:
        """Yield the committed writes of a version, newest first, skipping superseded writes without listing them."""
        for write in filter(self._finished, self._listing(version)):
            yield write
            if write.reaches < write.number:
                yield from self._current(write.reaches - 1) if write.reaches else ()
                return

    def _next_number(self) -> int:
        return next((write.number for write in self._listing()), 0) + 1

    def _listing(self, max_number: int = _NOW) -> Iterator[_Write]:
        """Yield all writes numbered up to ``max_number``, committed or not, newest first."""
        for rack_dir in self._numbered_in(self.path, "rack=", max_number // _SHELF**2):
            for shelf_dir in self._numbered_in(
                rack_dir, "shelf=", max_number // _SHELF
            ):
                yield from (
                    write
                    for write in self._writes_in(shelf_dir)
                    if write.number <= max_number
                )

    def _numbered_in(self, folder: str, prefix: str, max_number: int) -> list[str]:
        numbers = [
            int(name[len(prefix) :])
            for name in entry_names(self.spark, folder)
            if name.startswith(prefix)
        ]
        return [
            f"{folder}/{prefix}{number}"
            for number in sorted(numbers, reverse=True)
            if number <= max_number
        ]

    def _writes_in(self, folder: str) -> list[_Write]:
        matches = filter(None, map(_FOLDER.fullmatch, entry_names(self.spark, folder)))
        return sorted(
            (_Write(*map(int, match.groups()[:3]), match[4]) for match in matches),
            reverse=True,
        )

    def _finished(self, write: _Write) -> bool:
        return path_exists(self.spark, f"{self.path}/{write.folder}/_SUCCESS")
