"""Column functions: epoch text parsing, age bands and name normal forms."""

from hiring_mart.functions.bands import AGE_BANDS, age_band
from hiring_mart.functions.epoch import (
    epoch_category,
    epoch_date,
    epoch_seconds,
    epoch_timestamp,
    yyyymmdd,
)

__all__ = [
    "AGE_BANDS",
    "age_band",
    "epoch_category",
    "epoch_date",
    "epoch_seconds",
    "epoch_timestamp",
    "yyyymmdd",
]
