"""Time windows, cleaning and deduplication of event rows."""

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstream.functions.messages import calendar_parts, hour_key
from millstream.schemas import PARTS, STATUS_FAILURE


def utc(moment: datetime) -> datetime:
    """A timezone-aware UTC datetime; naive values are taken as UTC."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def now_utc() -> datetime:
    return datetime.now(timezone.utc)


def _ts(moment: datetime) -> Column:
    return F.lit(utc(moment)).cast("timestamp")


def _hour_bound(moment: datetime) -> Column:
    m = utc(moment)
    return F.lit(m.year * 1000000 + m.month * 10000 + m.day * 100 + m.hour)


def _parts_key() -> Column:
    return hour_key(*[F.col(p) for p in PARTS])


def lookback_filter(
    df: DataFrame, as_of: datetime, hours: float = 1, partitioned: bool = False
) -> DataFrame:
    """Rows with ``timestamp >= as_of - hours``; no upper bound, nulls dropped.

    On a table partitioned by hour, ``partitioned=True`` adds the same bound on
    the partition columns so that older partitions are never listed or read.
    """
    lo = utc(as_of) - timedelta(hours=hours)
    out = df.where(F.col("timestamp") >= _ts(lo))
    if partitioned:
        out = out.where(_parts_key() >= _hour_bound(lo))
    return out


def time_range_filter(
    df: DataFrame, as_of: datetime, hours: float = 1, partitioned: bool = False
) -> DataFrame:
    """Rows with ``as_of - hours <= timestamp <= as_of``, both ends inclusive."""
    hi = utc(as_of)
    lo = hi - timedelta(hours=hours)
    out = df.where(F.col("timestamp").between(_ts(lo), _ts(hi)))
    if partitioned:
        out = out.where(_parts_key().between(_hour_bound(lo), _hour_bound(hi)))
    return out


def _floor_hour(moment: datetime) -> datetime:
    return moment.replace(minute=0, second=0, microsecond=0)


def touched_hours(as_of: datetime, hours: float = 1) -> tuple[datetime, datetime]:
    """First and last UTC hour overlapping ``[as_of - hours, as_of]``."""
    hi = utc(as_of)
    lo = hi - timedelta(hours=hours)
    return _floor_hour(lo), _floor_hour(hi)


def hours_filter(df: DataFrame, first_hour: datetime, last_hour: datetime) -> DataFrame:
    """Rows whose partition hour lies in ``[first_hour, last_hour]`` (partition pruning)."""
    return df.where(_parts_key().between(_hour_bound(first_hour), _hour_bound(last_hour)))


def drop_null_keys(df: DataFrame, cols: Sequence[str] = ("event_id", "machine_id", "timestamp")):
    """Drop rows where any of ``cols`` is null; null readings stay."""
    return df.na.drop(how="any", subset=list(cols))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per key: the greatest by ``order``, ties broken by the other columns.

    Written as an aggregation rather than a window, so a key that holds a
    large share of rows is combined map-side before the shuffle instead of
    landing whole in one task. Rows with a null key form one group per key
    value, as in ``GROUP BY``.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c not in order]
    ranked = F.struct(*[F.col(c) for c in [*order, *others]])
    return df.groupBy(*keys).agg(F.max(ranked).alias("_row")).select(
        *keys, *[F.col("_row").getField(c).alias(c) for c in [*order, *others]]
    ).select(*df.columns)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per key: the least by ``order`` (see :func:`latest_per_key`)."""
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c not in order]
    ranked = F.struct(*[F.col(c) for c in [*order, *others]])
    return df.groupBy(*keys).agg(F.min(ranked).alias("_row")).select(
        *keys, *[F.col("_row").getField(c).alias(c) for c in [*order, *others]]
    ).select(*df.columns)


def failure_flag(status: Column) -> Column:
    """True only for the exact status ``FAILURE``; a null status gives false."""
    return status.eqNullSafe(F.lit(STATUS_FAILURE))


def to_silver(bronze: DataFrame, processed_at: datetime) -> DataFrame:
    """Clean bronze rows into silver rows.

    Rows missing ``event_id``, ``machine_id`` or ``timestamp`` are dropped
    first, so an invalid twin never displaces a valid row; then each
    ``event_id`` keeps its row with the latest timestamp. Readings are cast
    with ``try_cast`` (a value that does not convert becomes null),
    ``is_failure`` and ``processed_at`` (one value per run) are added and the
    calendar parts are recomputed from the timestamp. Text stays untrimmed.
    """
    cleaned = drop_null_keys(bronze.select(*[c for c in bronze.columns if c not in PARTS]))
    latest = latest_per_key(cleaned, ["event_id"], ["timestamp"])
    typed = latest.withColumns(
        {
            "temperature": F.col("temperature").try_cast("double"),
            "vibration": F.col("vibration").try_cast("double"),
            "energy_kw": F.col("energy_kw").try_cast("double"),
            "production_count": F.col("production_count").try_cast("int"),
            "is_failure": failure_flag(F.col("status")),
            "processed_at": _ts(processed_at),
        }
    )
    return calendar_parts(typed)
