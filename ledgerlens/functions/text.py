"""Text expressions for addresses and identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def chain_prefix(address: Column | str) -> Column:
    """Text before the first '.', the whole text when there is none; NULL stays NULL."""
    address = F.col(address) if isinstance(address, str) else address
    return F.substring_index(address, ".", 1)


def abbreviate(value: Column | str, length: int = 5) -> Column:
    """First ``length`` characters, the whole text when shorter; NULL stays NULL."""
    value = F.col(value) if isinstance(value, str) else value
    return F.substring(value, 1, length)
