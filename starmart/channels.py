"""Definitions of the Internet and Reseller sales channels."""

from __future__ import annotations

from typing import NamedTuple


class Channel(NamedTuple):
    key: int
    name: str
    source_table: str
    buyer_column: str

    @property
    def raw_table(self) -> str:
        return f"fact_{self.source_table}"


INTERNET = Channel(1, "Internet", "internet_sales", "CustomerKey")
RESELLER = Channel(2, "Reseller", "reseller_sales", "ResellerKey")
CHANNELS = (INTERNET, RESELLER)
CHANNEL_NAMES = tuple(channel.name for channel in CHANNELS)

# `Canal` value for report rows aggregated across both channels.
TOTAL = "Total"
