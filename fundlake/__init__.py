"""fundlake: Spark jobs for investment-fund holdings.

The library loads monthly fund statements, reconciles reported prices with
market data, ranks funds by realised profit and loss and publishes the
reports.  Every operator is a DataFrame-in, DataFrame-out function built from
Spark's own expressions, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
