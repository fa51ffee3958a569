"""Column expressions shared by the jobs."""

from . import crypto, dates, durations, text

__all__ = ["crypto", "dates", "durations", "text"]
