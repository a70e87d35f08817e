"""souk: marketplace analytics on Spark.

Reads the raw tables of an online marketplace with many independent sellers,
validates them, derives money figures exactly, and builds the store's
reports as DataFrame functions.
"""

from souk.sources.store import Store, read_table

__all__ = ["Store", "read_table"]
