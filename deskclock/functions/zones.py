"""Time zone conversion and business hours, with daylight saving time support."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskclock.functions import ColumnOrName, as_column
from deskclock.functions.times import DAY, HOUR

# Zone IDs that the JVM accepts but are not IANA names: offsets and JVM-specific abbreviations.
_NON_IANA_PATTERN = r"^(?:(?:UTC?|GMT)?[+-].*|Z|UT|[A-Z]{3}|SystemV/.*)\z"
# Valid IANA names that also match the pattern above.
_SHORT_IANA_NAMES = (
    "CET EET EST GMT GMT+0 GMT-0 HST MET MST PRC ROK UCT UTC WET".split()
)
# IANA aliases that the JVM recognizes only by their canonical name.
_JVM_ZONE_ALIASES = {"ROC": "Asia/Taipei"}

# No zone changes its UTC offset twice within MAX_OFFSET_SPAN_SECONDS (about three days).
MAX_OFFSET_SPAN_BITS = 18
MAX_OFFSET_SPAN_SECONDS = 1 << MAX_OFFSET_SPAN_BITS


def validate_iana_zone(name: ColumnOrName) -> Column:
    """Return the zone if it is an exact IANA name that the JVM can resolve, otherwise null.

    Spark on its own would accept ``+02:00`` and raise an error on a typo. This check is slow, so
    apply it per account rather than per conversation.
    """
    name = as_column(name)
    zone = F.when(name.isin(_SHORT_IANA_NAMES) | ~name.rlike(_NON_IANA_PATTERN), name)
    for alias, canonical_name in _JVM_ZONE_ALIASES.items():
        zone = F.when(name == alias, canonical_name).otherwise(zone)
    dummy_timestamp_parts = [F.lit(part) for part in (2000, 1, 1, 0, 0, 0)]
    return F.when(
        F.try_make_timestamp_ltz(*dummy_timestamp_parts, zone).isNotNull(), zone
    )


def to_local_time(timestamp: ColumnOrName, zone: ColumnOrName) -> Column:
    """Convert a UTC timestamp to a zone from :func:`validate_iana_zone`; a null zone means UTC."""
    utc = F.lit("UTC")
    return F.convert_timezone(utc, F.coalesce(zone, utc), timestamp)


def utc_offset(epoch_second: Column, zone: Column) -> Column:
    """Return the zone's offset in seconds ahead of UTC at ``epoch_second``."""
    return (
        F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(epoch_second), zone))
        - epoch_second
    )


def find_offset_transition(
    start: Column, end: Column, zone: Column, start_offset: Column
) -> Column:
    """Binary search for the first second after ``start`` with a different UTC offset.

    The range must contain a transition and be at most :data:`MAX_OFFSET_SPAN_SECONDS` long.
    """

    def search_step(last_unchanged: Column, stride: Column) -> Column:
        candidate = last_unchanged + stride
        is_unchanged = (candidate < end) & (utc_offset(candidate, zone) == start_offset)
        return F.when(is_unchanged, candidate).otherwise(last_unchanged)

    strides = F.lit([1 << bit for bit in reversed(range(MAX_OFFSET_SPAN_BITS))])
    return F.aggregate(strides, start, search_step) + 1


def business_seconds_between(
    local_start: Column, local_end: Column, open_hour: Column, close_hour: Column
) -> Column:
    """Count the seconds within business hours between two local times at a constant UTC offset.

    If ``open_hour`` is greater than ``close_hour``, business hours span midnight.
    """
    range_start = F.least(open_hour, close_hour) * HOUR
    range_length = F.abs(close_hour - open_hour) * HOUR

    def cumulative_seconds_in_range(local_second: Column) -> Column:
        partial_day = F.least(
            F.greatest(F.pmod(local_second, DAY) - range_start, F.lit(0)), range_length
        )
        return F.floor(local_second / DAY) * range_length + partial_day

    seconds_in_range = cumulative_seconds_in_range(
        local_end
    ) - cumulative_seconds_in_range(local_start)
    return F.when(open_hour <= close_hour, seconds_in_range).otherwise(
        local_end - local_start - seconds_in_range
    )
