"""Lookups in small static mappings, using map literals to avoid a join."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapewell.functions.sql_text import literals


def look_up(mapping: Mapping, key: Column | str) -> Column:
    """Return the value for `key`, or null if it is not in `mapping`."""
    entries = ", ".join(literals(k, v) for k, v in mapping.items())
    return F.try_element_at(F.expr(f"map({entries})"), key) if mapping else F.lit(None)
