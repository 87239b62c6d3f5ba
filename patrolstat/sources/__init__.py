"""Readers and writers for the raw source files and the report outputs."""

from patrolstat.sources.census import flatten_census_blocks, read_census_blocks
from patrolstat.sources.crime import (
    CRIME_COLUMNS,
    CRIME_SCHEMA,
    load_crimes,
    read_crime_csv,
    union_by_name,
)
from patrolstat.sources.income import clean_income, read_income_csv
from patrolstat.sources.sinks import write_parquet, write_single_csv
from patrolstat.sources.stations import clean_stations
from patrolstat.sources.tables import read_table, table_path
from patrolstat.sources.workspace import work_dir

__all__ = [
    "CRIME_COLUMNS",
    "CRIME_SCHEMA",
    "clean_income",
    "clean_stations",
    "flatten_census_blocks",
    "load_crimes",
    "read_census_blocks",
    "read_crime_csv",
    "read_income_csv",
    "read_table",
    "table_path",
    "union_by_name",
    "work_dir",
    "write_parquet",
    "write_single_csv",
]
