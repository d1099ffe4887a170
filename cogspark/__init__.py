"""Spark-native scoring of mobile cognitive assessments.

The package turns raw exports of a phone-based cognitive test platform
(record metadata, task rows, item steps, screen interactions) into one
long-format score table per study, plus the reports and models a data
team builds on top of those scores.  Every job is a DataFrame plan:
studies and instruments are columns, never driver-side loops.
"""

__all__ = ["rules"]
