"""samovar: Spark jobs for fleet, venue, receipt and advertising data.

Every job is a function from DataFrames (or table folders) to DataFrames,
built from Spark SQL operators so that Catalyst can prune, push down and
re-plan it.  See the README for the list of jobs.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
