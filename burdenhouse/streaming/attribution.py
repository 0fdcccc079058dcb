"""Match USA totals and attributable estimates that arrive on two separate streams.

A slice is one location, cause, year, sex and age. A stream-stream join would keep every row in
state and fan out on duplicate keys. Instead, the state store holds each side's sums per slice,
keyed by location and year. A micro-batch loads only the keys it updates, so its cost does not
grow with the stream's history.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from burdenhouse.catalog import query
from burdenhouse.operators.staging import open_store
from burdenhouse.plans.subnational.usa import (
    ATTRIBUTABLE_TABLE,
    SCOPE_KEY,
    TOTALS_TABLE,
    filter_slice_estimates,
    union_estimates,
)
from burdenhouse.sinks.store import TableStore
from burdenhouse.sources.tables import stream_table
from burdenhouse.streaming.batches import publish_batches
from burdenhouse.streaming.tables import UpsertTable

# Pickle the helpers below by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MATCHES = UpsertTable("matches", ("location_id", "cause_id", "risk_id", "year"))

# Grouping columns that identify a sum within one scope.
_SIDE_COLUMNS = ["sex_id", "age_id", "is_total", "risk_id"]
# PySpark builds a pandas Series per key and column, which costs far more than summing the rows.
# All causes therefore share a state key, and the remaining codes are packed into one array column.
# The code lists bound the state size per key, and including the year spreads a pooled location
# over several tasks.
_STATE_KEY = ["location_id", "year"]
_STATE_SCHEMA = "sides array<array<int>>, sums array<double>"
_MATCH_COLUMN_TYPES = {
    "location_id": "bigint",
    "year": "int",
    "cause_id": "int",
    "risk_id": "int",
    "slices": "bigint",
    "total_deaths": "double",
    "attributable_deaths": "double",
}
_PREAGGREGATE_BATCH_ROWS = 1_000_000


def start_attribution_match(
    totals_df: DataFrame,
    attributable_df: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert sums over slices present in both streams into `MATCHES`, with no lateness limit."""
    estimates_df = filter_slice_estimates(
        union_estimates(totals_df, attributable_df)
    ).fillna(0)
    df = estimates_df.select(
        *SCOPE_KEY, *(F.col(name).cast("int") for name in _SIDE_COLUMNS), "value"
    )
    fraction = F.expr(
        "if(total_deaths > 0, attributable_deaths / total_deaths, NULL) AS fraction"
    )
    schema = ", ".join(map(" ".join, _MATCH_COLUMN_TYPES.items()))
    matches_df = (
        df.mapInArrow(_preaggregate_partition, df.schema)
        .select(*_STATE_KEY, _side_codes().alias("side"), "value")
        .groupBy(*_STATE_KEY)
        .applyInPandasWithState(
            _update_match_state,
            schema,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .select(*MATCHES.key, "slices", "total_deaths", "attributable_deaths", fraction)
    )
    return publish_batches(
        matches_df,
        store,
        lambda batch_df, draft: MATCHES.add(draft, batch_df),
        "update",
        every,
    )


def _preaggregate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute map-side partial sums so a pooled location shuffles few rows to its stateful task."""

    def aggregate_batches(buffered: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(buffered)
        sums = table.group_by(
            [*SCOPE_KEY, *_SIDE_COLUMNS], use_threads=False
        ).aggregate([("value", "sum")])
        return (
            sums.rename_columns({"value_sum": "value"}).cast(table.schema).to_batches()
        )

    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= _PREAGGREGATE_BATCH_ROWS:
            yield from aggregate_batches(buffered)
            buffered = []
    yield from aggregate_batches(buffered) if buffered else ()


def _side_codes() -> Column:
    """Build an array of cause, sex and age IDs, plus the risk ID for attributable estimates."""
    id_cols = ["cause_id", "sex_id", "age_id"]
    return F.when(F.col("is_total") == 1, F.array(*id_cols)).otherwise(
        F.array(*id_cols, "risk_id")
    )


def _update_match_state(
    key: tuple, arrived: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update the sums for one location and year, and recompute matches for the affected causes."""
    side_keys, values = state.get if state.exists else ([], [])
    sums = defaultdict(float, zip(map(tuple, side_keys), values, strict=True))
    updated_causes = set()
    for pdf in arrived:
        for codes, value in zip(
            pdf["side"].tolist(), pdf["value"].tolist(), strict=True
        ):
            side_key = tuple(codes.tolist())
            sums[side_key] += value
            updated_causes.add(side_key[0])
    state.update(([*sums], [*sums.values()]))
    matches = defaultdict(list)
    for (cause, sex, age, *risk), value in sums.items():
        if (
            risk
            and cause in updated_causes
            and (total := sums.get((cause, sex, age))) is not None
        ):
            matches[(cause, *risk)].append((1, total, value))
    if matches:
        rows = [
            (*key, *ids, *map(sum, zip(*measures))) for ids, measures in matches.items()
        ]
        yield pd.DataFrame(rows, columns=list(_MATCH_COLUMN_TYPES))


@query
def stream_attribution_match(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute attributable fractions for every USA risk and cause from two separate streams."""
    store = open_store(spark, output, "stream_attribution_match")
    streams = [
        stream_table(spark, data_dir, name)
        for name in (TOTALS_TABLE, ATTRIBUTABLE_TABLE)
    ]
    start_attribution_match(*streams, store).awaitTermination()
    return MATCHES.read(store.current())
