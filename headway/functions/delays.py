"""The delay rules of the pipeline.

Three rules coexist on purpose and differ at exactly 60 s, 300 s and on NULL:

* the raw stream's status: above 300 s SEVERE, above 60 s MINOR, else ON_TIME
  (a NULL delay is ON_TIME);
* the fact table's status and delayed flag: from 300 s SEVERE, from 60 s MINOR,
  from 0 s ON_TIME, else EARLY (a NULL delay is EARLY and not delayed);
* the punctuality measures: on time up to 60 s inclusive, severe above 300 s,
  with NULL delays counting as neither but staying in the denominator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINOR_SECONDS = 60
SEVERE_SECONDS = 300


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stream_delay_status(delay: Column | str = "delay_seconds") -> Column:
    """The raw stream's status: SEVERE above 300 s, MINOR above 60 s, else ON_TIME (NULL included)."""
    d = _col(delay)
    return (
        F.when(d > SEVERE_SECONDS, F.lit("SEVERE"))
        .when(d > MINOR_SECONDS, F.lit("MINOR"))
        .otherwise(F.lit("ON_TIME"))
    )


def fact_delay_status(delay: Column | str = "delay_seconds") -> Column:
    """The fact status: SEVERE from 300 s, MINOR from 60 s, ON_TIME from 0 s, else EARLY (NULL included)."""
    d = _col(delay)
    return (
        F.when(d >= SEVERE_SECONDS, F.lit("SEVERE"))
        .when(d >= MINOR_SECONDS, F.lit("MINOR"))
        .when(d >= 0, F.lit("ON_TIME"))
        .otherwise(F.lit("EARLY"))
    )


def is_delayed(delay: Column | str = "delay_seconds") -> Column:
    """The fact table's delayed flag: 1 from 60 s, else 0; never NULL."""
    return F.when(_col(delay) >= MINOR_SECONDS, F.lit(1)).otherwise(F.lit(0))


def on_time_flag(delay: Column | str = "delay_seconds") -> Column:
    """1 when the delay is at most 60 s (early running included), else 0."""
    return F.when(_col(delay) <= MINOR_SECONDS, F.lit(1)).otherwise(F.lit(0))


def severe_flag(delay: Column | str = "delay_seconds") -> Column:
    """1 when the delay is above 300 s, else 0."""
    return F.when(_col(delay) > SEVERE_SECONDS, F.lit(1)).otherwise(F.lit(0))
