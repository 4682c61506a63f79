"""Column expressions over file paths: base name, extension and activity keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def file_ext(path) -> Column:
    """Lower-case text after the last '.' of the base name; null when it has no '.'."""
    b = base_name(path)
    return F.when(F.instr(b, ".") > 0, F.lower(F.substring_index(b, ".", -1)))


def activity_key(path) -> Column:
    """The first run of nine or more digits in the base name, as bigint; null if none."""
    digits = F.regexp_extract(base_name(path), r"([0-9]{9,})", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def floor_seconds(ts) -> Column:
    """A timestamp floored to whole seconds."""
    return F.date_trunc("second", _col(ts))
