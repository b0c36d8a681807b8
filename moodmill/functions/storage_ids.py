"""Storage ids: 24 lowercase hex digits that identify a document and serve as the sort key for listings."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodmill.functions.times import utc_day

STORAGE_ID_PATTERN = "[0-9a-fA-F]{24}"


def _to_padded_hex(number: Column | str, width: int) -> Column:
    return F.lpad(F.lower(F.hex(number)), width, "0")


def generate_storage_id(stored_at: float) -> Column:
    """Generate an id for each row of a write at Unix time ``stored_at``. Later writes get higher ids.

    The first ten digits encode the time in 1/256ths of a second. The rest are a row counter with a random offset,
    which avoids collisions between concurrent writes. Apply it after the last shuffle, where a retried task
    replaces all of its earlier output.
    """
    row_number = F.monotonically_increasing_id() + secrets.randbits(55)
    return F.concat(
        F.lit(f"{int(stored_at * 256):010x}"), _to_padded_hex(row_number, 14)
    )


def backfill_storage_id() -> Column:
    """Build a deterministic id from a record's day and ``comment_id``, so rerunning a backfill yields the same ids.

    Day numbers are much smaller than Unix timestamps, so backfilled documents are listed after live ones.
    """
    day_number = F.datediff(utc_day("ingested_at"), F.expr("DATE '0000-01-01'"))
    return F.concat(
        _to_padded_hex(F.coalesce(day_number, F.lit(0)), 8),
        _to_padded_hex("comment_id", 16),
    )
