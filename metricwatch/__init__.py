"""metricwatch: anomaly monitoring for machine metrics on Apache Spark.

The library turns archives of raw metric files into sampled training tables,
learns normal operating behaviour with k-means, and scores tables or live
streams of CPU, disk and network readings against that model.  Every step is a
DataFrame transformation, so the same operators serve batch jobs and
Structured Streaming queries.

Subpackages
-----------
functions   column expressions: field extraction, number grammar, formatting
operators   DataFrame -> DataFrame steps: records, series, features, clustering
sources     readers and writers: archive files, feed folders, models, tables
streaming   Structured Streaming monitors and the verdict sink
plans       end-to-end jobs that compose the operators over named tables
"""

METRICS = ("cpu", "disk", "net")

__all__ = ["METRICS"]
