"""High-water marks for incremental loads, based on the maximum value in the target table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, lit, timestamp_micros, unix_micros
from pyspark.sql.types import DataType, TimestampType

from martwright.functions.names import column
from martwright.functions.times import interval_literal


@dataclass(frozen=True)
class HighWaterMark:
    """The maximum value of a column, or None if it has no non-null values.

    The value is stored as a string to avoid the local time zone conversion of a Python ``datetime``.
    """

    name: str
    data_type: DataType
    text: str | None

    @classmethod
    def of(
        cls, target_df: DataFrame, col_name: str, previous_mark: str | None = None
    ) -> HighWaterMark:
        """Compute the high-water mark of a column in ``target_df``.

        A serialized ``previous_mark`` lets the scan skip older files. This is only an optimization:
        if no row is at or above it, a full scan follows. Spark's Parquet reader supports data
        skipping on numbers, dates and TIMESTAMP, but not TIMESTAMP_NTZ, which needs date partitions.
        """
        data_type = target_df.select(column(col_name)).schema[0].dataType
        recent_df = target_df
        if previous_mark is not None:
            recent_df = target_df.filter(
                column(col_name) >= _from_text(previous_mark, data_type)
            )
        text = recent_df.agg(_to_text(F.max(column(col_name)), data_type)).first()[0]
        if text is None and previous_mark is not None:
            return cls.of(target_df, col_name)
        return cls(col_name, data_type, text)

    def rows_past(
        self,
        df: DataFrame,
        lookback: timedelta | None = None,
        date_column: str | None = None,
    ) -> DataFrame:
        """Return the rows strictly above the high-water mark.

        Late-arriving rows, ties and nulls are excluded. With a ``lookback``, rows at or after
        ``mark - lookback`` are returned instead. Without a mark, all rows are returned so that a
        truncated table is reloaded. If ``df`` has a ``date_column`` holding the date of the mark's
        column, it is also filtered to enable partition pruning and file skipping.
        """
        if self.text is None:
            return df
        lower_bound = _from_text(self.text, self.data_type)
        if lookback is not None:
            lower_bound -= interval_literal(lookback)
        if date_column in df.columns:
            # The date may have been derived from the timestamp in any time zone.
            margin_days = 2 if isinstance(self.data_type, TimestampType) else 0
            df = df.filter(
                column(date_column) >= date_sub(lower_bound.cast("date"), margin_days)
            )
        mark_col = column(self.name).cast(self.data_type)
        return df.filter(
            mark_col > lower_bound if lookback is None else mark_col >= lower_bound
        )


def _to_text(value: Column, data_type: DataType) -> Column:
    """Serialize a value. Timestamps use epoch microseconds, as local time is ambiguous when DST ends."""
    return (unix_micros(value) if isinstance(data_type, TimestampType) else value).cast(
        "string"
    )


def _from_text(text: str, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampType):
        return timestamp_micros(lit(text).try_cast("bigint"))
    return lit(text).try_cast(data_type)
