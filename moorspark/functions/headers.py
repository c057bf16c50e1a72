"""Field splices that rewrite 2023-layout header lines into the 2021 layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field the 2021 HW layout adds after the 13th field of a 2023 line.
HW_FILLER_ADDRESS = "193.49.112.100"
# Values the 2021 ACQ layout adds: blocs_per_pt, limit_lpm_detection_size, minimum_object_number.
ACQ_BLOCS_PER_PT = "1"
ACQ_LIMIT_LPM_DETECTION_SIZE = "10"
ACQ_MINIMUM_OBJECT_NUMBER = "0"


def _one(value: str) -> Column:
    return F.array(F.lit(value))


def migrate_hw_line(line: Column) -> Column:
    """HW line with 13 or more fields: ``h0..h6, 0, h7..h12, <address>, h13..``; shorter lines unchanged."""
    a = F.split(line, ",")
    n = F.size(a)
    spliced = F.concat(
        F.slice(a, 1, 7), _one("0"), F.slice(a, 8, 6), _one(HW_FILLER_ADDRESS), F.slice(a, 14, n - 13)
    )
    return F.when(n >= 13, F.array_join(spliced, ",")).otherwise(line)


def migrate_acq_line(line: Column) -> Column:
    """ACQ line with 16 or more fields: ``a0..a4, 1, a5..a8, 10, a9..a15, 0, a16..a(n-6), a(n-2), a(n-1)``.

    Given 16 or 17 fields the last two repeat, and given 19 or more up to three fields drop out;
    this matches the files the instrument software reads.  Shorter lines stay unchanged.
    """
    a = F.split(line, ",")
    n = F.size(a)
    spliced = F.concat(
        F.slice(a, 1, 5),
        _one(ACQ_BLOCS_PER_PT),
        F.slice(a, 6, 4),
        _one(ACQ_LIMIT_LPM_DETECTION_SIZE),
        F.slice(a, 10, 7),
        _one(ACQ_MINIMUM_OBJECT_NUMBER),
        F.slice(a, 17, F.greatest(n - 21, F.lit(0))),
        F.slice(a, -2, 2),
    )
    return F.when(n >= 16, F.array_join(spliced, ",")).otherwise(line)
