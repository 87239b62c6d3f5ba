"""Structured Streaming versions of the crime reports over arriving report files."""

from patrolstat.streaming.crime_stream import (
    crime_report_stream,
    csv_report_stream,
    run_convert_stream,
    run_nearest_division_stream,
    run_street_share_stream,
    run_top_months_stream,
)

__all__ = [
    "crime_report_stream",
    "csv_report_stream",
    "run_convert_stream",
    "run_nearest_division_stream",
    "run_street_share_stream",
    "run_top_months_stream",
]
