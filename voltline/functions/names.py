"""Feature and column name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_name(name: Column) -> Column:
    """Lower-case, then replace every character outside a-z and 0-9 by one underscore.

    Runs are not collapsed and ends are not trimmed:
    ``OutputState_Derated Mode`` becomes ``outputstate_derated_mode``.
    """
    return F.regexp_replace(F.lower(name), "[^a-z0-9]", "_")
