"""weft: Spark-native jobs for web-crawl, text-corpus, event and star-schema analytics.

Every job is a function from DataFrames (or a table folder) to a DataFrame,
built from Spark SQL expressions so Catalyst can prune, push down and plan it.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
