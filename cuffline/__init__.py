"""Blood-pressure monitoring on Spark, from cuff readings to alerts, archives and dashboards."""

__version__ = "0.1.0"
