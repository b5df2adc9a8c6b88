"""Column functions shared by batch and streaming operators."""

from shoplens.functions.numeric import (
    half_up_quotient,
    is_missing,
    money,
    money_mean,
    money_mean_rounded,
    money_sum,
    price_band,
    price_band_order,
    PRICE_BAND_EDGES,
    safe_rate,
    usable_price,
)
from shoplens.functions.time import (
    EVENT_TIME_PATTERN,
    EVENT_TIME_SPELLINGS,
    format_utc,
    parse_event_time,
    parse_time_multi,
    utc_wall_clock,
)

__all__ = [
    "EVENT_TIME_PATTERN",
    "EVENT_TIME_SPELLINGS",
    "PRICE_BAND_EDGES",
    "format_utc",
    "half_up_quotient",
    "is_missing",
    "money",
    "money_mean",
    "money_mean_rounded",
    "money_sum",
    "parse_event_time",
    "parse_time_multi",
    "price_band",
    "price_band_order",
    "safe_rate",
    "usable_price",
    "utc_wall_clock",
]
