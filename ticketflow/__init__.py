"""Traffic-ticket analytics on Spark DataFrames.

The package loads ticket, people and vehicle records, validates tickets
against declarative rules, checks referential integrity, prices tickets from
a zone-based fee schedule and answers calendar-trend and leaderboard
questions. Every operator takes and returns Spark DataFrames and is built from
Spark's own expressions, so Catalyst plans the work and the same code runs on
one machine or a cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
