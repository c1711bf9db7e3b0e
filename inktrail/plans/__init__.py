"""Named queries. Each takes a SparkSession and an export directory, and returns a DataFrame.

Queries only wire tables to operators and jobs. Those that modify tables use a scratch store,
so the export itself is never written to.
"""

from datetime import date

# Default as-of date: the last complete day of an export.
AS_OF = date(2024, 4, 30)
