"""Versioned Parquet tables with atomic updates.

Plain Parquet cannot be safely overwritten while it is being read. Each update therefore writes a
new folder under ``data``, then commits a manifest of the table's folders under ``versions``.
Readers never see a partial update, a failed update leaves the table unchanged, and unaffected
partitions are not rewritten. Data is never deleted, because a reader may still be using an earlier
version; ``obsolete_folders`` lists the candidates for cleanup.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylake.sources.filesystem import Folder, sequence_file_name
from staylake.sources.tables import rebalance_for_write

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partitions = Collection[str]

# Maps each partition (or other unit) of an input to a fingerprint that changes with its content.
Stamps = Mapping[str, str]


class _Version(NamedTuple):
    """Manifest of a committed table version. Version 0 means nothing has been committed."""

    number: int = 0
    batch_id: int = -1
    folders: Sequence[str] = ()
    schema: dict | None = None
    inputs: Mapping[str, Stamps] = {}

    def partitions(self) -> set[str]:
        return set(map(_parse_partition_value, self.folders))

    def folders_of(self, partitions: Partitions) -> list[str]:
        return [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in partitions
        ]


@dataclass(frozen=True)
class VersionedTable:
    """A versioned Parquet table, optionally partitioned by a date column.

    Partitions are identified by date strings such as "2024-07-06". When ``rebalance`` is enabled,
    rows are shuffled by partition before writing to avoid small files. If two updates run
    concurrently, the second to commit fails with FileExistsError.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    rebalance: bool = True

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version() > 0

    def version(self) -> int:
        """Return the current version number, which increments with each commit."""
        return self._current().number

    def last_batch(self) -> int:
        """Return the batch ID recorded by the latest update, or -1 if there is none."""
        return self._current().batch_id

    def partitions(self) -> set[str]:
        """Return the non-empty partitions."""
        return self._current().partitions()

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values in ``df`` (at most one per calendar day)."""
        value = F.coalesce(
            F.col(self.partition_by).cast("string"), F.lit(NULL_PARTITION)
        )
        dates = df.select(self.partition_by).distinct()
        return {row[0] for row in dates.select(value).collect()}

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, isolated from later updates."""
        current = self._current()
        if not current.number:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return self._read(
            current, current.partitions() if partitions is None else partitions
        )

    def overwrite(self, df: DataFrame, batch_id: int = -1) -> None:
        """Overwrite the whole table. ``df`` may be derived from the table's current contents."""
        current = self._current()
        self._publish(current, df, current.partitions(), batch_id)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self.replace_partitions(df, ())

    def replace_partitions(self, df: DataFrame, partitions: Partitions) -> None:
        """Atomically drop the given partitions and append ``df``."""
        self._publish(self._current(), df, partitions)

    def upsert(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        partitions: Partitions | None = None,
        reshape: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Union ``updates`` with the existing rows, apply ``merge_fn`` and commit the result.

        Only the partitions in ``updates`` are read and rewritten; pass ``partitions`` if known.
        If the schemas differ, ``reshape`` converts the existing rows to the schema of ``updates``.
        """
        current = self._current()
        affected = current.partitions()
        if affected and self.partition_by:
            affected &= (
                self.partitions_of(updates) if partitions is None else set(partitions)
            )
        if affected:
            existing = reshape(self._read(current, affected))
            updates = existing.unionByName(updates, allowMissingColumns=True)
        self._publish(current, merge_fn(updates), affected)

    def stamps(self) -> Stamps:
        """Return a fingerprint per partition, used by downstream tables to detect changes."""
        current = self._current()
        return {
            partition: sha256(
                " ".join(current.folders_of([partition])).encode()
            ).hexdigest()[:16]
            for partition in current.partitions()
        }

    def behind(self, source: str, fingerprints: Stamps) -> set[str]:
        """Return the parts of ``source`` added, changed or removed since the last ``caught_up``."""
        recorded = self._current().inputs.get(source, {})
        return {part for part, _ in fingerprints.items() ^ recorded.items()}

    def caught_up(self, source: str, fingerprints: Stamps) -> None:
        """Record the source fingerprints that the table is now up to date with."""
        current = self._current()
        if current.inputs.get(source) != fingerprints:
            self._commit(
                current._replace(inputs={**current.inputs, source: fingerprints})
            )

    def obsolete_folders(self) -> list[str]:
        """List unreferenced paths: replaced data and output of failed or in-progress updates."""
        data_dir = f"{self.path}/data"
        load_dirs = Folder(self.spark, data_dir).names()
        stored = {
            folder for load_dir in load_dirs for folder in self._written_by(load_dir)
        }
        return [
            f"{data_dir}/{folder}"
            for folder in sorted(stored - set(self._current().folders))
        ]

    def _current(self) -> _Version:
        versions_dir = Folder(self.spark, f"{self.path}/versions")
        if number := versions_dir.last_number(".json"):
            return _Version(
                **json.loads(versions_dir.read(sequence_file_name(number, ".json")))
            )
        return _Version()

    def _commit(self, manifest: _Version) -> None:
        """Commit an updated manifest under the next version number."""
        number = manifest.number + 1
        content = json.dumps(manifest._replace(number=number)._asdict())
        Folder(self.spark, f"{self.path}/versions").publish(
            sequence_file_name(number, ".json"), content
        )

    def _read(self, version: _Version, partitions: Partitions) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        paths = [
            f"{self.path}/data/{folder}" for folder in version.folders_of(partitions)
        ]
        reader = self.spark.read.schema(schema)
        if paths:
            reader = reader.option("basePath", f"{self.path}/data")
        return reader.parquet(*paths).select(*schema.names)

    def _publish(
        self, base: _Version, df: DataFrame, dropped: Partitions, batch_id: int = -1
    ) -> None:
        load_dir = f"load=v{base.number + 1}-{uuid.uuid4().hex}"
        output_df = rebalance_for_write(df, self.partition_by) if self.rebalance else df
        output_df.write.parquet(
            f"{self.path}/data/{load_dir}", "error", self.partition_by
        )

        folders = base.folders_of(base.partitions() - set(dropped)) + self._written_by(
            load_dir
        )
        schema = df.schema.jsonValue()
        self._commit(base._replace(batch_id=batch_id, folders=folders, schema=schema))

    def _written_by(self, load_dir: str) -> list[str]:
        if not self.partition_by:
            return [load_dir]
        return [
            f"{load_dir}/{name}"
            for name in Folder(self.spark, f"{self.path}/data/{load_dir}").names()
        ]


def _parse_partition_value(folder: str) -> str:
    """Parse a folder's partition value. In unpartitioned tables, each load acts as a partition."""
    return folder.rpartition("=")[2]
