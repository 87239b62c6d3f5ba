"""Session settings the reports are tuned for.

The library never changes a session's settings; callers building a session apply these.

* ``spark.sql.codegen.hugeMethodLimit=8000`` keeps whole-stage generated methods under the
  JVM's JIT size limit. The nearest-station scoring projection compiles one distance term
  per station; without this limit it becomes a single method the JIT refuses to compile
  and runs several times slower.
* Adaptive execution re-plans joins and coalesces shuffle partitions from runtime sizes,
  and splits skewed join partitions.
"""

from __future__ import annotations

RECOMMENDED_CONF = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(builder):
    """Applies the recommended settings to a ``SparkSession.Builder`` and returns it."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder
