"""Column expressions: every function takes and returns ``pyspark.sql.Column``."""

from patrolstat.functions.bands import DEFAULT_BANDS, NIGHT, time_band, time_band_python
from patrolstat.functions.geo import EARTH_RADIUS_MILES, haversine_arrays, haversine_miles, haversine_python
from patrolstat.functions.parsing import (
    clean_digits,
    decimal_number,
    is_street,
    parse_money,
    parse_report_date,
    report_date,
    whole_number,
)

__all__ = [
    "DEFAULT_BANDS",
    "EARTH_RADIUS_MILES",
    "NIGHT",
    "clean_digits",
    "decimal_number",
    "haversine_miles",
    "haversine_arrays",
    "haversine_python",
    "is_street",
    "parse_money",
    "parse_report_date",
    "report_date",
    "time_band",
    "time_band_python",
    "whole_number",
]
