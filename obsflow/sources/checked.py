"""A table of rows that passed validation, with rejected rows quarantined alongside it."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from obsflow.sources.files import make_folder
from obsflow.sources.stored import WHOLE_TABLE_PART, StoredTable

log = logging.getLogger(__name__)

_ACCEPTED = "outcome=accepted"
_REJECTED = "outcome=rejected"


class ValidatedTable(StoredTable):
    """Writes accepted and rejected rows in one pass and one atomic commit, so together they equal the input."""

    def load(
        self,
        validated_df: DataFrame,
        columns: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``columns`` of the rows whose ``reason`` is null, and return it.

        Rows with a ``reason`` are quarantined with all remaining columns, and their count is logged.
        """
        output_cols = [*columns, *partition_by]
        reject_schema = validated_df.drop(*output_cols).schema
        output_df = validated_df.selectExpr(
            *output_cols,
            f"if(reason IS NULL, NULL, struct({', '.join(reject_schema.names)})) AS reject",
            "if(reason IS NULL, 'accepted', 'rejected') AS outcome",
        )
        if partition_by:
            # Rebalance so that each task does not write a small file to every partition. Large partitions are split.
            output_df = output_df.hint("rebalance", *partition_by)
        version = self.new_version()
        metrics = Observation()
        output_df = output_df.observe(
            metrics, count("*").alias("lines"), count("reject").alias("rejected")
        )
        output_df.write.partitionBy("outcome", *partition_by).parquet(
            self.path(version)
        )
        reject_metadata = {
            "folder": f"{version}/{_REJECTED}",
            "schema": reject_schema.jsonValue(),
        }
        make_folder(self.spark, self.path(reject_metadata["folder"]))
        self.commit(
            {WHOLE_TABLE_PART: f"{version}/{_ACCEPTED}"},
            validated_df.selectExpr(*output_cols).schema,
            rejects=reject_metadata,
        )
        total_count = metrics.get["lines"]
        rejected_count = metrics.get["rejected"]
        level = logging.WARNING if rejected_count else logging.INFO
        log.log(
            level,
            "Loaded %d lines into %s and set %d aside",
            total_count - rejected_count,
            self.folder,
            rejected_count,
        )
        return self.read()

    def rejected(self) -> DataFrame:
        """Return the rows rejected by the latest load, with their source location and reason; empty if never loaded."""
        if not (reject_metadata := self.note("rejects")):
            return self.spark.sql("SELECT string(NULL) AS reason LIMIT 0")
        schema = StructType().add(
            "reject", StructType.fromJson(reject_metadata["schema"])
        )
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(reject_metadata["folder"]))
            .select("reject.*")
        )
