"""quarry: Spark DataFrame jobs for market signals, electricity bills and music libraries.

Every public job is a plain function from DataFrames (or a folder of landed
tables) to a DataFrame.  Nothing is collected to the driver except bounded
summaries (a few scalars, a small Gram matrix for least squares, a category
vocabulary), and every heavy step is a Spark join, aggregate or window.
"""

__all__ = ["session"]
