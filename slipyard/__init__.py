"""slipyard: set-based ingestion, search and correction of delivery notes and their page images.

The library is a set of functions from DataFrame to DataFrame, with I/O only in
``slipyard.sources`` and ``slipyard.streaming``.  ``slipyard.plans`` holds the
named jobs: each takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame.
"""

__version__ = "0.1.0"
