"""Feature engineering and demand forecasting for large panels of daily series, on PySpark."""

import sys

from pyspark import cloudpickle

from panelcast.panel import SALES, Holdout, Panel

__all__ = ["SALES", "Holdout", "Panel"]
__version__ = "0.1.0"

# Pickle the few executor-side functions by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
