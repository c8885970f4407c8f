"""Ship-operations analytics on Spark.

The package turns daily vessel reports and generator/boiler consumption drops
into enriched extracts, restated propelling-hour histories, missing-report
matrices and boiler consumption reports.  Every job is a plan of DataFrame
operators; I/O stays at the edges (``tidewater.sources``) and run dates are
always arguments.
"""

__version__ = "0.1.0"
