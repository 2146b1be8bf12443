"""Structured Streaming versions of staging and reporting."""

from farebox.streaming.late import late_row_counts
from farebox.streaming.staging import StagingUpsert, raw_stream, start_staging_stream

__all__ = ["StagingUpsert", "late_row_counts", "raw_stream", "start_staging_stream"]
