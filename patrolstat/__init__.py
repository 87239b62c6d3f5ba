"""patrolstat: Spark-native analyses of city crime reports, census blocks, income and stations.

The package is a set of functions over DataFrames and Columns. Nothing in it owns a
SparkSession or a path: callers pass both in. Sub-packages:

* ``functions``  column expressions (parsing raw text, time-of-day bands, distances, UDFs)
* ``sources``    readers and writers for the raw crime, census, income and station files
* ``operators``  reusable relational building blocks (shares, top-k, hinted joins, nearest site)
* ``plans``      the end-to-end reports, each a function of (spark, data_dir)
* ``streaming``  Structured Streaming versions of the reports over arriving report files
"""
