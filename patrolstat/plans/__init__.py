"""End-to-end reports. Each public query is a function of (spark, data_dir, ...) that reads
the source tables from ``data_dir`` and returns a DataFrame; pure transformations over
DataFrames sit beside them so they can be reused on other inputs (CSV files, streams).
"""
