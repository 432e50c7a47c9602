"""parcelgrid: Spark-native analytics and governance jobs for a parcel network.

The package is organised the way a Spark job is read:

* ``sources``   typed table loads, generators and storage layouts
* ``functions`` column expressions shared by many jobs (periods, money, JSON images)
* ``operators`` the DataFrame operators: metrics, searches, visibility, integrity,
  lifecycle, audit and guards
* ``plans``     ready-made queries of ``(spark, root)`` over a folder of Parquet tables
* ``streaming`` Structured Streaming forms of the continuous jobs

Every operator takes DataFrames and returns DataFrames; nothing is collected to the
Spark driver, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
