"""Time arithmetic that is independent of the session time zone. All timestamps are UTC."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    make_dt_interval,
)

SECONDS_PER_DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to integer epoch seconds."""
    return (timestamp - expr(_EPOCH)).cast("bigint")


def to_utc_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``."""
    return expr(_EPOCH) + make_dt_interval(secs=seconds)


def to_utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))


def interval(duration: timedelta) -> Column:
    """Convert a ``timedelta`` to a day-time interval that can be added to a ``timestamp_ntz``."""
    return make_dt_interval(secs=lit(duration.total_seconds()))
