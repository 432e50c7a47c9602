"""Time periods and timestamp literals.

Periods are half-open ``[start, end)``. Literals are built from text with an explicit
type, so results never depend on the session time zone: business times are
``timestamp_ntz`` and request and log times are UTC ``timestamp``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The parcels table holds rows created before this instant: the last monthly
#: partition ends here, and later rows fit no partition.
PARTITIONED_UNTIL = "2026-03-01 00:00:00"

#: Default reporting month of the promotion jobs.
DEFAULT_PERIOD_START = "2026-02-01 00:00:00"
DEFAULT_PERIOD_END = "2026-03-01 00:00:00"


def ntz(text: str) -> Column:
    """A ``timestamp_ntz`` literal from ``yyyy-MM-dd[ HH:mm:ss]`` text."""
    return F.lit(text).cast("timestamp_ntz")


def utc(text: str) -> Column:
    """A UTC ``timestamp`` literal from ``yyyy-MM-dd[ HH:mm:ss]`` text."""
    full = text if len(text) > 10 else f"{text} 00:00:00"
    return F.lit(f"{full}Z").cast("timestamp")


@dataclass(frozen=True)
class Period:
    """A half-open business-time period ``[start, end)``."""

    start: str = DEFAULT_PERIOD_START
    end: str = DEFAULT_PERIOD_END

    def contains(self, ts: Column | str) -> Column:
        ts = F.col(ts) if isinstance(ts, str) else ts
        return (ts >= ntz(self.start)) & (ts < ntz(self.end))

    def before(self, ts: Column | str) -> Column:
        ts = F.col(ts) if isinstance(ts, str) else ts
        return ts < ntz(self.start)


def partitioned_parcels(parcels):
    """Parcels held by the monthly partitions: created before the last partition ends.

    The filter is a plain comparison on ``created_at`` and is pushed into the scan.
    """
    return parcels.filter(F.col("created_at") < ntz(PARTITIONED_UNTIL))


def utc_wall_clock(spark, ts: Column) -> Column:
    """A UTC ``timestamp`` as the ``timestamp_ntz`` wall-clock time in UTC.

    Business times are stored without zone; request times are UTC instants. The
    conversion undoes the session zone that a plain cast would apply.
    """
    session_zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
    return F.convert_timezone(F.lit(session_zone), F.lit("UTC"), ts.cast("timestamp_ntz"))
