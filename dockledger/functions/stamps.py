"""Ledger time stamps and attachment links."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_seconds(ts: Column) -> Column:
    """Drop sub-second digits of a wall-clock (zone-less) timestamp, keeping its type."""
    frac = F.date_part(F.lit("SECOND"), ts) - F.second(ts)
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), frac)


def ledger_stamp(ts: Column) -> Column:
    """The ledger's text stamp, ``yyyy-MM-dd HH:mm:ss``.

    Taken from the text of the zone-less timestamp, since formatting it would go through the session time zone.
    """
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19)


def file_stamp(ts: Column) -> Column:
    """The file-name stamp, ``yyyyMMdd_HHmmss``."""
    return F.translate(ledger_stamp(ts), " -:", "_")


def attachment_path(submitted_at: Column, file_name: Column) -> Column:
    """``uploads/<stamp>_<name>``, or ``''`` when no file was given.

    The name is kept byte for byte; it is data and never used as a path.
    """
    has_file = file_name.isNotNull() & (file_name != "")
    link = F.concat(F.lit("uploads/"), file_stamp(truncate_to_seconds(submitted_at)), F.lit("_"), file_name)
    return F.when(has_file, link).otherwise(F.lit(""))


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a wall-clock timestamp, as a double.

    Computed from its calendar fields, so the session time zone plays no part.
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("double")
    secs = F.date_part(F.lit("SECOND"), ts).cast("double")
    return days * 86400.0 + F.hour(ts) * 3600.0 + F.minute(ts) * 60.0 + secs
