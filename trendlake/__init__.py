"""trendlake: Spark-native pipeline and analytics for daily trending-video charts.

Landed chart responses, raw chart CSV rows, category list documents and storage
notifications go in; typed, region-partitioned tables and chart analytics come out.
Every transform is a DataFrame function, so the same code serves batch jobs,
incremental streams and ad-hoc queries.
"""

__version__ = "0.1.0"
