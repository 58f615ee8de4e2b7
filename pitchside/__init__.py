"""pitchside: fantasy-football match history, scoring and schedule jobs on Apache Spark.

The package turns stored web pages, JSON feeds and CSV exports into typed
tables, computes "ghost points" (points not owed to goals, assists or clean
sheets) and re-centres every match score on the most specific large-enough
group of comparable matches. Every job is a DataFrame plan; Python runs on
executors only to parse HTML and CSV documents.
"""

__version__ = "0.1.0"
