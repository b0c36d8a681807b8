"""Deterministic pseudo-random column expressions.

Each value is a hash of the row's key, so it is stable across task retries and independent of row order and
partitioning. Each use case passes its own salt, so values generated from the same key are mutually independent.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodmill.functions.times import SECONDS_PER_DAY

DEFAULT_SEED = 42


def random_bits(key: Column | str, salt: str, seed: int) -> Column:
    """Return a uniformly distributed 64-bit integer for each key."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key)


def random_fraction(key: Column | str, salt: str, seed: int) -> Column:
    """Return a uniformly distributed double in [0, 1) for each key."""
    return F.shiftrightunsigned(random_bits(key, salt, seed), 11) / float(2**53)


def random_time(
    key: Column | str, end_time: datetime, days_back: int, seed: int
) -> Column:
    """Return a whole-second timestamp in the ``days_back`` days up to ``end_time`` (UTC if naive), bounds included."""
    if days_back < 0:
        raise ValueError(f"days_back must not be negative, got {days_back}")
    end_epoch_seconds = int(
        end_time.replace(tzinfo=end_time.tzinfo or timezone.utc).timestamp()
    )
    offset_seconds = F.pmod(
        random_bits(key, "time", seed), days_back * SECONDS_PER_DAY + 1
    )
    return F.timestamp_seconds(end_epoch_seconds - offset_seconds)
