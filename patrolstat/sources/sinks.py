"""Writing results.

Both sinks replace the target folder. The single-file CSV sink is for small, final
reports: it funnels the last stage into one task, so it must never receive a large table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_single_csv(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as exactly one comma-separated part file with a header, replacing the
    folder, and returns the file read back with the same schema.

    NULL is written as an empty field and empty text as ``""``, so both come back as they were,
    as do outer spaces and quotes. Reading the one file back preserves the written row order.
    """
    layout = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.coalesce(1).write.mode("overwrite").options(**layout).csv(path)
    # Naming another NULL text than the empty one makes the reader tell an empty field from "".
    back = df.sparkSession.read.schema(df.schema).options(**layout, multiLine=True, nullValue="\0")
    return back.csv(path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as unpartitioned Parquet, replacing the folder, and returns it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
