"""mirrorkit: copy database tables into an analytics target with Spark and query the copies.

The package reads source tables whole, by page or in ranked chunks; replaces or appends
target tables behind a publish step; moves rows through SQL dump text; applies row-change
feeds; checks that copies agree with their sources; and runs SQL scripts over the copies.
Every step is a DataFrame or Spark SQL plan, so planning, shuffles and retries are Spark's.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
