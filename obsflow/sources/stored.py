"""Versioned outputs that stay readable while they are being replaced.

Spark's overwrite mode deletes the old files before the new ones exist, so a failed write loses the table.
Instead, each version is written to a new subfolder, and a small pointer file is then updated to reference the
current subfolders. Nothing is ever deleted; ``superseded`` lists what a retention job may expire. Each output
supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from obsflow.sources.files import (
    resolve_filesystem,
    qualify_path,
    replacing,
    list_subfolders,
)

WHOLE_TABLE_PART = "all"
_POINTER_FILE = "_current.json"
_VERSION_PREFIX = "version-"
_PARTS_PER_TIER = 8


class VersionedFolder:
    """A folder of version subfolders, with a pointer file that tracks the current version of each part."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self._system, self._root = resolve_filesystem(self.folder)

    def exists(self) -> bool:
        """Return whether the output has been committed and not dropped since."""
        return bool(self._pointer())

    def parts(self) -> dict[str, str]:
        """Return the current subfolder of each part."""
        return self._pointer().get("parts", {})

    def note(self, key: str) -> Any:
        """Return the metadata value last committed under ``key``, or ``None``."""
        return self._pointer().get(key)

    def schema(self) -> StructType:
        """Return the schema of the current version."""
        return StructType.fromJson(self._pointer()["schema"])

    def location(self) -> str:
        """Return the current data folder of an output that was written as a whole."""
        return self.path(self.parts()[WHOLE_TABLE_PART])

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch was the last one committed, as when Spark replays it after a restart."""
        return self.note("batch_id") == batch_id

    def path(self, subfolder: str) -> str:
        """Return the full path of a subfolder."""
        return f"{self.folder}/{subfolder}"

    def new_version(self) -> str:
        """Generate a unique subfolder name for a new version."""
        return f"{_VERSION_PREFIX}{uuid.uuid4().hex[:12]}"

    def commit(
        self, parts: Mapping[str, str], schema: StructType, **metadata: object
    ) -> None:
        """Atomically make ``parts`` current, along with any ``metadata`` that must stay consistent with them."""
        if WHOLE_TABLE_PART in parts:
            self._system.create_dir(f"{self._root}/{parts[WHOLE_TABLE_PART]}")
        self._point_to(
            {
                **self._pointer(),
                "parts": parts,
                "schema": schema.jsonValue(),
                **metadata,
            }
        )

    def drop(self) -> None:
        """Drop the output by clearing its pointer. Its files are retained and listed by ``superseded``."""
        self._point_to({})

    def superseded(self) -> list[str]:
        """List version folders not referenced by current parts or metadata, including failed or in-progress writes."""
        pointer_json = json.dumps(self._pointer())
        versions = (
            name
            for name in list_subfolders(self.folder)
            if name.startswith(_VERSION_PREFIX)
        )
        return [self.path(name) for name in versions if name not in pointer_json]

    def _pointer(self) -> dict:
        if not self._system.get_file_info(f"{self._root}/{_POINTER_FILE}").is_file:
            return {}
        with self._system.open_input_stream(f"{self._root}/{_POINTER_FILE}") as stream:
            return json.loads(stream.read())

    def _point_to(self, state: dict) -> None:
        with replacing(self._system, f"{self._root}/{_POINTER_FILE}") as stream:
            stream.write(json.dumps(state).encode())


class StoredTable(VersionedFolder):
    """A Parquet table that can be overwritten in full or by part, such as one partition per month."""

    def read(
        self, parts: Collection[str] | None = None, *, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally restricted to ``parts``.

        If ``like`` is given, its schema is used for the read, and a table that was never written reads as empty.
        """
        paths = [
            self.path(subfolder)
            for part, subfolder in self.parts().items()
            if parts is None or part in parts
        ]
        if not paths and like is not None:
            return like.limit(0)
        return self.spark.read.schema(
            self.schema() if like is None else like.schema
        ).parquet(*paths)

    def pattern(self) -> str:
        """Return a single glob path that matches all current parts."""
        folders = list(self.parts().values())
        return self.path(
            folders[0] if len(folders) == 1 else f"{{{','.join(folders)}}}"
        )

    def write_version(self, df: DataFrame) -> str:
        """Write ``df`` to a new, uncommitted version subfolder and return its name."""
        version = self.new_version()
        df.write.parquet(self.path(version))
        return version

    def replace(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Overwrite the whole table and return the stored rows."""
        self.commit(
            {WHOLE_TABLE_PART: self.write_version(df)}, df.schema, batch_id=batch_id
        )
        return self.read()

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append rows and return them as stored. A replay of the last micro-batch is returned without writing."""
        if batch_id is not None and self.has_batch(batch_id):
            return df
        version = self.write_version(df)
        self.append_version(version, df.schema, batch_id)
        return self.spark.read.schema(df.schema).parquet(self.path(version))

    def append_version(
        self, version: str, schema: StructType, batch_id: int | None = None
    ) -> None:
        """Commit an already written version as a new part, with tiered compaction.

        When a tier reaches eight parts, they are compacted into one part in the next tier. After a million
        appends, a table has fewer than fifty parts and no row has been written more than seven times.
        """
        parts = self.parts()
        for tier in count():
            tier_parts = [name for name in parts if name.startswith(f"tier-{tier}-")]
            if len(tier_parts) + 1 < _PARTS_PER_TIER:
                break
            folders = [
                self.path(subfolder)
                for subfolder in (*map(parts.pop, tier_parts), version)
            ]
            version = self.write_version(
                self.spark.read.schema(schema).parquet(*folders).hint("rebalance")
            )
        self.commit(
            parts | {f"tier-{tier}-{len(tier_parts)}": version},
            schema,
            batch_id=batch_id,
        )

    def put(self, part: str, df: DataFrame) -> DataFrame:
        """Add or overwrite one named part and return its stored rows."""
        self.commit({**self.parts(), part: self.write_version(df)}, df.schema)
        return self.read([part])

    def replace_parts(
        self,
        parts: Collection[str],
        df: DataFrame,
        partition_expr: Column,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite ``parts`` with ``df``, partitioned by ``partition_expr``. Other parts keep their files."""
        version = self.new_version()
        # Rebalance so that each task does not write a small file to every partition. Large partitions are still split.
        partitioned_df = df.withColumn("part", partition_expr).hint("rebalance", "part")
        partitioned_df.write.partitionBy("part").parquet(self.path(version))
        unchanged_parts = {
            part: subfolder
            for part, subfolder in self.parts().items()
            if part not in parts
        }
        partition_folders = (
            name
            for name in list_subfolders(self.path(version))
            if name.startswith("part=")
        )
        new_parts = {
            name.removeprefix("part="): f"{version}/{name}"
            for name in partition_folders
        }
        self.commit(unchanged_parts | new_parts, df.schema, batch_id=batch_id)
