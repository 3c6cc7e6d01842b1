"""farewise: fare-integrity analytics for ride-hailing data on Apache Spark.

The library compares the fare each passenger was quoted with the fare they
were charged, splits the gap into its parts, assigns a cause, keeps a carried
over balance from being counted twice, and tracks daily rates by market and
city against their own history.  Every operator is a DataFrame transform;
money stays in exact decimals from the scan to the report.
"""

from farewise.config import FareConfig, DEFAULT_CONFIG

__all__ = ["FareConfig", "DEFAULT_CONFIG"]
