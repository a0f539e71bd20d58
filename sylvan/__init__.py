"""sylvan: supervised learning on tables and image collections, as Spark jobs.

The package turns used-car listings into an elastic-net price model and leaf
photographs into histogram-of-oriented-gradient features for disease
classifiers.  Every operator takes and returns Spark DataFrames; the driver
only ever holds dictionaries, model weights and metric rows.

Sub-packages:

* ``functions`` - column expressions (row hash, percent decoding, pixel maths).
* ``sources``   - readers for the listing, CSV-line and image tables.
* ``operators`` - DataFrame-to-DataFrame operators and fitted models.
* ``plans``     - named jobs that read tables from a directory and compose
                  operators into a result.
* ``streaming`` - Structured Streaming versions of the ingest jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
