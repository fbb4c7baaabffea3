"""Readers for landed payloads and lake layers, and writers for the layers."""

from candela.sources.tables import read_table
from candela.sources.pages import decode_candle_pages, page_status
from candela.sources.caps import decode_market_caps, latest_fetch

__all__ = [
    "read_table",
    "decode_candle_pages",
    "page_status",
    "decode_market_caps",
    "latest_fetch",
]
