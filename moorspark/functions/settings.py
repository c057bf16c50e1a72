"""Acquisition settings: field names, comparison keys and group labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from moorspark.functions.text import NUMBER

# The 23 comma-separated fields of an ACQ_CONF line, in order.
ACQ_FIELDS = [
    "rame", "configuration_name", "pt_mode", "acquisition_frequency", "frames_per_bloc",
    "blocs_per_pt", "pressure_for_auto_start", "pressure_difference_for_auto_stop", "result_sending",
    "save_synthetic_data_for_delayed_request", "limit_lpm_detection_size", "save_images",
    "vignetting_lower_limit_size", "appendices_ratio", "interval_for_measuring_background_noise",
    "image_nb_for_smoothing", "analog_output_activation", "gain_for_analog_out",
    "minimum_object_number", "maximal_internal_temperature", "operator_email", "reserved",
    "sd_card_mem",
]
# The first 22 fields define a configuration group; sd_card_mem does not.
GROUP_FIELDS = ACQ_FIELDS[:22]

_ALPHABET = "abcdefghijklmnopqrstuvwxyz"
# Labels up to seven letters cover more than eight billion groups per project.
_MAX_LABEL_LETTERS = 7


def comparable(field: Column) -> Column:
    """Comparison key of one setting: numbers by value (``2`` equals ``2.000``), other text as is.

    Numbers become ``n:`` and their value's text, other values ``t:`` and the text; nulls stay
    null, so null equals null and differs from any value in grouping and joins.
    """
    as_number = F.concat(F.lit("n:"), (field.cast("double") + F.lit(0.0)).cast("string"))
    return F.when(field.rlike(NUMBER), as_number).otherwise(F.concat(F.lit("t:"), field))


def settings_key(prefix: str = "") -> Column:
    """Array of the comparison keys of the 22 group-defining fields.

    One small lambda over an array keeps the expression, and its generated code, compact.
    """
    return F.transform(F.array(*[F.col(prefix + name) for name in GROUP_FIELDS]), comparable)


def group_label(index: Column) -> Column:
    """Label of a zero-based group index: a..z, then aa, ab, ... (index 26 is ``aa``).

    Labels with L letters follow all shorter ones, so an index past the 26 + 26**2 + ... labels of
    fewer letters is written as L base-26 digits of what remains.
    """
    i = index.cast("long")
    sizes = [26**k for k in range(1, _MAX_LABEL_LETTERS + 1)]
    starts = [sum(sizes[:k]) for k in range(1, _MAX_LABEL_LETTERS)]
    shorter = reduce(lambda acc, k: acc + F.when(i >= starts[k], F.lit(sizes[k])).otherwise(F.lit(0)),
                     range(len(starts)), F.lit(0).cast("long"))
    letters = reduce(lambda acc, k: acc + F.when(i >= starts[k], F.lit(1)).otherwise(F.lit(0)),
                     range(len(starts)), F.lit(1))
    rest = i - shorter

    def letter(power: Column) -> Column:
        digit = F.pmod(F.floor(rest / F.pow(F.lit(26.0), power)), F.lit(26))
        return F.lit(_ALPHABET).substr(digit + 1, F.lit(1))

    return F.array_join(F.transform(F.sequence(letters - 1, F.lit(0), F.lit(-1)), letter), "")
