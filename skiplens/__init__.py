"""Session-sequence analytics for skip prediction on Spark.

The library turns an ordered log of listening sessions, a track catalogue and a
track prior into clean tables, profiles, per-session feature tables and tensors,
trained per-horizon classifiers, blended scores and submitted answer strings.
Every step is a DataFrame operation, so the same code runs on a laptop and on a
cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
