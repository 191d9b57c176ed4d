"""An as-of join that avoids a Cartesian product within each join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from doorstep.operators.ordering import order_and_slice
from doorstep.sources.scratch import materialize


def asof_join(
    df: DataFrame,
    events_df: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    event_order: Sequence[str],
) -> DataFrame:
    """Join each row to the latest event for its key at or before `time_col`, dropping unmatched rows.

    `event_order` lists the event time column, followed by tie-break columns where the highest value wins.
    Apart from the join keys, the two sides must not share column names. The sides are unioned and
    the latest event is forward-filled within each key, so the join costs a single sort.
    """
    left_cols = [name for name in df.columns if name not in join_keys]
    event_cols = [
        *event_order,
        *(name for name in events_df.columns if name not in (*join_keys, *event_order)),
    ]
    left_df = df.select(
        *join_keys,
        col(time_col).alias("_at"),
        lit(True).alias("_asks"),
        struct(*left_cols).alias("_row"),
    )
    right_df = events_df.select(
        *join_keys,
        col(event_order[0]).alias("_at"),
        lit(False).alias("_asks"),
        struct(*event_cols).alias("_event"),
    )
    union_df = materialize(
        left_df.unionByName(right_df, allowMissingColumns=True).filter(
            col("_at").isNotNull()
        )
    )
    filled_df = (
        order_and_slice(union_df, join_keys, ["_at"], ["_asks"])
        .with_earlier_maxima(_latest=col("_event"))
        .rows
    )
    return filled_df.filter(col("_asks") & col("_latest").isNotNull()).select(
        *join_keys, "_row.*", "_latest.*"
    )
