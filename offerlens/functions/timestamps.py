"""Parsing ISO-8601 time text into UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date, optionally followed by 'T' or one space and HH:MM:SS, an optional
# fraction of a second and an optional 'Z' or +-HH:MM offset.
ISO_TS = (r"^(\d{4})-(\d{2})-(\d{2})"
          r"(?:[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?\z")


def parse_iso_ts(text: Column | str) -> Column:
    """ISO text to a UTC timestamp.  A bare date is midnight, no zone means
    UTC, offsets are converted, fractions of a second are dropped.  Empty,
    malformed or impossible values give NULL."""
    t = F.col(text) if isinstance(text, str) else text

    def part(i: int) -> Column:
        return F.regexp_extract(t, ISO_TS, i)

    ok = F.coalesce(t.rlike(ISO_TS), F.lit(False))
    has_time = part(4) != ""
    zone = part(8)
    tz = F.when((zone == "") | (zone == "Z"), F.lit("UTC")).otherwise(zone)

    def num(i: int) -> Column:
        return F.when(has_time, part(i).cast("int")).otherwise(F.lit(0))

    made = F.try_make_timestamp(part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
                                num(4), num(5), num(6), tz)
    return F.when(ok & (num(6) < 60), made)
