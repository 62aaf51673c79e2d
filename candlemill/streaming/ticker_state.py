"""Incremental feature updates from a small per-ticker state instead of the full history.

The state holds a ticker's most recent bars, the count of earlier bars, and the exponential moving
averages at the first retained bar. This is sufficient for new dates and recent corrections. Full
history is read only for tickers whose older bars changed; an unchanged redelivery costs one lookup.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    lag,
    lead,
    min_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from candlemill.functions.compare import null_to_false
from candlemill.functions.windows import DAILY_SERIES, partition_agg
from candlemill.jobs.bar_store import get_rows_to_upsert
from candlemill.operators.bars import filter_by_tickers
from candlemill.operators.features import LONG_LOOKBACK, with_features
from candlemill.operators.shuffles import by_ticker, materialize_by_ticker
from candlemill.runtime import materialize, scratch_scope
from candlemill.schemas import (
    BARS,
    DAILY_BARS,
    DATE,
    DOUBLE,
    FEATURES,
    LONG,
    STRING,
    schema,
)
from candlemill.sources.layout import Layout
from candlemill.sources.table import ParquetTable

# Number of most recent bars per ticker that can be corrected without reading the full history.
CORRECTABLE_BARS = 20

_BAR_STRUCT = StructType(BARS.fields[1:])
_STATE_SCHEMA = schema(
    ticker=STRING,
    bars_before=LONG,
    macd_state=ArrayType(DOUBLE),
    settled_until=DATE,
    recent=ArrayType(_BAR_STRUCT),
)


@dataclass(frozen=True)
class TickerState:
    """A store of all current ``bars``, partitioned by month, and their per-ticker ``states``."""

    bars: ParquetTable
    states: ParquetTable

    @classmethod
    def at(cls, spark: SparkSession, base_dir: str, buckets: int = 1) -> "TickerState":
        bar_layout = Layout("month", buckets=buckets)
        state_layout = Layout(None, buckets=buckets)
        return cls(
            ParquetTable(spark, f"{base_dir}/bars", DAILY_BARS, layout=bar_layout),
            ParquetTable(
                spark, f"{base_dir}/states", _STATE_SCHEMA, ["ticker"], state_layout
            ),
        )

    @scratch_scope()
    def advance(
        self,
        batch_df: DataFrame,
        publish: Callable[[DataFrame], None],
        latest_only: bool = False,
        columns: Sequence[str] = tuple(FEATURES.names),
    ) -> None:
        """Ingest a batch of bars and ``publish`` each ticker's features from its earliest change.

        Published rows contain ``columns`` and a running ``bar_count``. Bars are written last, so
        retrying the batch after a failure detects the same changes.
        """
        self.states.recover()
        upserts_df = materialize_by_ticker(get_rows_to_upsert(self.bars, batch_df))
        changes_df = upserts_df.filter("change != 'unchanged'").select(*BARS.names)
        min_dates_df = changes_df.groupBy("ticker").agg(
            F.min("date").alias("first_change")
        )
        cutoffs_df = self.states.read_around(changes_df).select(
            "ticker", "settled_until"
        )
        is_replayed = null_to_false(col("first_change") <= col("settled_until")).alias(
            "is_replayed"
        )
        tickers_df = materialize(
            min_dates_df.join(cutoffs_df, "ticker", "left").select("*", is_replayed)
        )
        ticker_count, replay_count = tickers_df.agg(
            count("*"), count_if("is_replayed")
        ).first()
        if ticker_count:
            existing_df = self._known_bars(tickers_df, replay_count > 0)
            features_df = materialize_by_ticker(
                _apply_changes_to_state(existing_df, changes_df, latest_only, columns)
            )
            publish(features_df.filter("is_affected").select(*columns, "bar_count"))
            self.states.upsert(_build_next_states(features_df))
        self.bars.upsert(upserts_df)

    def _known_bars(self, tickers_df: DataFrame, has_replays: bool) -> DataFrame:
        states_df = filter_by_tickers(
            self.states.read_around(tickers_df), tickers_df.filter("NOT is_replayed")
        )
        recent_df = states_df.select(
            "ticker", "bars_before", "macd_state", inline("recent")
        )
        if not has_replays:
            return recent_df
        replay_df = tickers_df.filter("is_replayed")
        history_df = filter_by_tickers(
            self.bars.read_around(replay_df), replay_df
        ).select(*BARS.names)
        return recent_df.unionByName(history_df, allowMissingColumns=True)


def _apply_changes_to_state(
    existing_df: DataFrame,
    changes_df: DataFrame,
    latest_only: bool,
    columns: Sequence[str],
) -> DataFrame:
    """Return the feature rows affected by the changes and the rows needed for the next states."""
    window, day = DAILY_SERIES.window(), col("date")
    union_df = existing_df.unionByName(
        changes_df.withColumn("changed_on", day), allowMissingColumns=True
    )
    is_outdated = lead(day).over(window.orderBy(day, "changed_on")).eqNullSafe(day)
    bars_df = (
        by_ticker(union_df)
        .withColumn("is_outdated", is_outdated)
        .filter("NOT is_outdated")
    )
    row_number = F.row_number().over(window)
    bars_after = partition_agg(count("*"), window) - row_number
    is_after_change = day >= partition_agg(F.min("changed_on"), window)
    position_cols = {
        "bar_count": row_number
        + zeroifnull(partition_agg(F.max("bars_before"), window)),
        "is_affected": bars_after == 0 if latest_only else is_after_change,
        "is_recent": bars_after < LONG_LOOKBACK + CORRECTABLE_BARS,
    }
    is_affected = col("is_affected")
    is_recent = col("is_recent")
    flag_cols = {
        "is_needed": is_recent | lead(is_affected, LONG_LOOKBACK, True).over(window),
        "starts_state": is_recent & ~lag(is_recent, 1, False).over(window),
    }
    flagged_df = bars_df.withColumns(position_cols).withColumns(flag_cols)
    features_df = with_features(
        flagged_df, macd_state="macd_state", keep=col("is_needed")
    )
    feature_cols = (name for name in columns if name not in BARS.names)
    return features_df.filter(is_affected | is_recent).select(
        *BARS.names,
        *(when(is_affected, col(name)).alias(name) for name in feature_cols),
        when(col("starts_state"), col("macd_state")).alias("macd_state"),
        *position_cols,
    )


def _build_next_states(features_df: DataFrame) -> DataFrame:
    """Aggregate each ticker's recent bars into its next state.

    Changes on or before ``settled_until`` lack enough lookback in ``recent`` and require a replay.
    """
    cutoff_date = get("recent", LONG_LOOKBACK - 1)["date"]
    return (
        by_ticker(features_df.filter("is_recent"))
        .groupBy("ticker")
        .agg(
            (F.min("bar_count") - 1).alias("bars_before"),
            min_by("macd_state", "date").alias("macd_state"),
            sort_array(collect_list(struct(*_BAR_STRUCT.names))).alias("recent"),
        )
        .withColumn("settled_until", when(col("bars_before") > 0, cutoff_date))
    )
