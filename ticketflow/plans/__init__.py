"""Jobs: each reads the stored tables (or the landed files) from a folder and runs one report.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs that
write tables put them under the session's checkpoint folder (see
``ticketflow.plans.workspace``) and return what they wrote.
"""
