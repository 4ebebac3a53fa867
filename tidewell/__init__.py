"""tidewell: flight, review and employee analytics jobs on Spark DataFrames.

The package is organised by layer:

* ``tidewell.functions``  column expressions (lenient parsing, calendar and text helpers)
* ``tidewell.sources``    readers and writers for CSV, JSON lines and partitioned Parquet tables
* ``tidewell.operators``  DataFrame -> DataFrame transformations (conforming, cleaning,
  upserts, clustering, marts, ordering)
* ``tidewell.ml``         feature encoding, model training, evaluation and text models
* ``tidewell.streaming``  Structured Streaming decoders, stateful windows and sinks
* ``tidewell.plans``      end-to-end jobs that read raw tables and return result frames
"""

__version__ = "0.1.0"
