"""Structured Streaming jobs over tickets and landed files as they arrive.

Every job reads a streaming DataFrame, keeps its progress and state in a
checkpoint folder, and survives restarts without losing or repeating rows.
Rows that never change go to Spark's file sink. Running counts and totals are
appended as changes with the number of their micro-batch, so a batch written
twice counts once. A ``read_*`` function next to each job turns its tables into
the final result as a batch DataFrame.
"""
