"""Hiring analytics on Spark.

Loads headerless CSV landing files of departments, jobs and hires into a keyed
Parquet store, checks and profiles the data, and answers the hiring reports
(hires per quarter, departments above the mean hires) as DataFrame plans.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
