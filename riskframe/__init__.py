"""riskframe: transaction-risk data work as Spark DataFrame operators.

The package validates landed transactions against a data contract, builds
versioned risk features, trains and applies fraud classifiers, measures data
and model drift, joins decisions to late labels, protects personal data and
summarizes scoring telemetry.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so the same code serves batch and
Structured Streaming and scales with the cluster.

Layout:

* ``riskframe.contract`` - the transaction contract, vocabularies and feature
  list, as data.
* ``riskframe.functions`` - column expressions (parsing, features, hashing,
  scoring).
* ``riskframe.sources`` - table, CSV, broker-message and log readers and the
  sinks that write results.
* ``riskframe.operators`` - DataFrame operators grouped by domain.
* ``riskframe.streaming`` - Structured Streaming jobs.
* ``riskframe.plans`` - runnable jobs: each takes a SparkSession and a folder
  of tables and returns the job's result DataFrame.
"""

__version__ = "0.1.0"
