"""Ad-log matching, effect rollups and audience analytics on PySpark."""

__version__ = "0.1.0"
