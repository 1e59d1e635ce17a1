"""tidewater: Spark-native table preparation, feature engineering, validation
and model monitoring.

The library is a set of plain functions from DataFrames to DataFrames (or
Columns to Columns). Heavy lifting stays inside Spark: projections, filters,
grouped aggregates, joins and windows are declared with the DataFrame API so
Catalyst can prune, push down and pick join strategies. Learned statistics
(bin edges, medians, vocabularies) are fitted with one aggregate and applied
with a projection, so only small, bounded results ever reach the driver.

Subpackages:

* ``functions`` - column-level helpers that pin down semantics that differ
  from Spark defaults (missing values, rounding, week labels, ...) and
  vector (array column) functions.
* ``sources`` - table readers with declared schemas, file sinks and sources.
* ``operators`` - relational, aggregate, window, ranking, cleaning, feature,
  validation, drift and monitoring operators.
* ``plans`` - the jobs built from the operators over the monitoring, loan,
  churn, profile, serving, experiment, feed and vector tables.
* ``streaming`` - incremental versions of batch jobs on Structured Streaming.
"""

__version__ = "0.1.0"
