"""Seller revenue KPIs on Spark.

The package turns raw sales uploads, a seller location sheet and a seller
budget sheet into monthly, quarterly, projection, budget-compliance,
concentration and reactivation reports.  Every analysis is a function that
takes and returns Spark DataFrames, so the whole report is one lazy plan per
output that Catalyst optimizes and the cluster executes.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Arrow-batched functions (the workbook decoder, accent folding) run in
    Python workers; pickling them by value means executors need not have the
    package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
