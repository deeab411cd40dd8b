"""storeboard: shop KPIs, top-down planning and metric feeds as Spark DataFrame jobs.

The package turns daily sales and website fact tables into dashboard metrics,
spreads annual targets over days, products and funnel stages, and publishes the
results as a JSON metric feed.  Every calculation is a DataFrame
transformation built from Spark's own functions, so the same code serves one
shop or many thousands.

Functions that run on executors are sent there by value, so workers need no copy of
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["schemas", "session"]
