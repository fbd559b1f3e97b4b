"""Product analytics and experiment statistics over feed and messenger logs, on Spark."""

import sys

from pyspark import cloudpickle

from feedgauge.period import Period
from feedgauge.sources.warehouse import CatalogWarehouse, ParquetWarehouse, Warehouse

__all__ = ["CatalogWarehouse", "ParquetWarehouse", "Period", "Warehouse"]

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
