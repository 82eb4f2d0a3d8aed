"""marquee: film and television catalogue analytics on Spark DataFrames.

The package loads the catalogue's tab-separated dump files into typed, validated
DataFrames and answers questions about titles, ratings, crews and people with
plain Spark SQL plans. Every public function takes and returns DataFrames, so the
caller owns the session, the storage and the action that runs the plan.
"""

__version__ = "0.1.0"
