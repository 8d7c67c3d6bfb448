"""regiolab: Spark jobs for a regional small-business and lending panel.

The library ingests a business register (XML records), lending and debt
workbooks, a region classifier and key-rate service replies, resolves
free-text region names to classifier codes, builds a monthly
region-by-entity-type panel, and runs statistics, feature scaling and model
selection over that panel.  Every operator is a ``DataFrame -> DataFrame``
function or a ``pyspark.ml`` stage; nothing collects fact rows to the driver.
"""

__all__ = ["config"]
