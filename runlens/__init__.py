"""runlens: Spark jobs over CI/CD execution records.

The package turns landed run ("pipeline") and job records into daily job
metrics, per-run report tables, failure reports, feature stores, anomaly
models and recommendations. Every operator is a DataFrame transformation, so
all projects are processed in one distributed job.

Layout:

* ``sources``   - readers and writers at the edges (Parquet tables, JSON and
  CSV landing folders).
* ``functions`` - column expressions shared by the operators (run ids, UTC
  days, text rules, quantiles).
* ``operators`` - DataFrame -> DataFrame transformations.
* ``plans``     - whole jobs over a folder of tables, one function per job.
* ``streaming`` - Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Pandas UDFs defined here (the isolation forest) then run on executors that
    do not have the package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:  # Spark is not installed; nothing to ship
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
