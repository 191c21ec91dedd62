"""Column expressions: time parsing, JSON payloads, geometry, validity rules."""

from farestream.functions import geo, payload, quality, times

__all__ = ["geo", "payload", "quality", "times"]
