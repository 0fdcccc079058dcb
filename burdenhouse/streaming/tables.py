"""Output tables to which each micro-batch appends only its changes. No job reads them as state."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burdenhouse.sinks.store import Draft, Version

# Number of parts in one tier that are compacted into a single part of the next tier.
_PARTS_PER_COMPACTION = 8


class IncrementalTable:
    """A merge-on-read table that appends one part per version; `merge` combines rows across parts.

    Tiered compaction rewrites each row a logarithmic number of times and leaves readers few parts
    to merge. Parts are stored as `<name>_changes` so they are not mistaken for the merged table.
    """

    def __init__(self, name: str, merge: Callable[[DataFrame], DataFrame]):
        self.name = name
        self.changes = f"{name}_changes"
        self.merge = merge

    def add(self, draft: Draft, changes_df: DataFrame) -> DataFrame:
        """Append one batch's pre-merged changes, compact if due, and return the written rows."""
        written_df = draft.append(self.changes, changes_df)
        part_count = draft.number
        while part_count % _PARTS_PER_COMPACTION == 0:
            draft.merge_last(self.changes, _PARTS_PER_COMPACTION, self.merge)
            part_count //= _PARTS_PER_COMPACTION
        return written_df

    def read(self, version: Version) -> DataFrame:
        df = version.read(self.changes)
        return self.merge(df) if len(version.parts(self.changes)) > 1 else df


class UpsertTable(IncrementalTable):
    """An incremental table that keeps the latest row for each key."""

    def __init__(self, name: str, key: Sequence[str]):
        super().__init__(name, self._newest)
        self.key = key

    def add(self, draft: Draft, changes_df: DataFrame) -> DataFrame:
        versioned_df = changes_df.withColumn(
            "as_of_version", F.lit(draft.number).cast("bigint")
        )
        return super().add(draft, versioned_df)

    def read(self, version: Version) -> DataFrame:
        return super().read(version).drop("as_of_version")

    def _newest(self, df: DataFrame) -> DataFrame:
        value_cols = [column for column in df.columns if column not in self.key]
        latest_exprs = [
            F.max_by(column, "as_of_version").alias(column) for column in value_cols
        ]
        return df.groupBy(*self.key).agg(*latest_exprs)


class AppendOnlyTable(IncrementalTable):
    """An incremental table of immutable rows, whose parts can be read directly without merging."""

    def __init__(self, name: str):
        super().__init__(name, lambda df: df)
        self.changes = name
