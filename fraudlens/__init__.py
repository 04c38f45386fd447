"""fraudlens: payment-transaction risk analytics as Spark DataFrame jobs.

The package deduplicates and summarises transaction feeds, breaks fraud down by
channel, place and time, profiles and segments customers, trains and applies
fraud classifiers, finds outliers with a distributed Isolation Forest, and
filters, searches and pages the results.  Every operator is a function from
DataFrames to DataFrames so that Catalyst plans the whole job.

Subpackages:

* ``functions`` - column expressions (features, exact rounding, formatting).
* ``sources``   - readers and writers (Parquet tables, raw CSV export lines,
  prediction request bodies, JSON reports).
* ``operators`` - cleaning, aggregation, sampling, metrics, classification,
  segmentation and anomaly detection.
* ``plans``     - the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming ingestion and scoring.
"""

__version__ = "0.1.0"
