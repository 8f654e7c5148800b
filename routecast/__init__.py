"""Build distance-by-time route weather grids from periodically issued point forecasts on Spark."""

import sys

from pyspark import cloudpickle

from routecast.schemas import SchemaError
from routecast.session import session_builder
from routecast.settings import Gaps, Settings
from routecast.sources.inputs import Inputs

__all__ = ["Gaps", "Inputs", "SchemaError", "Settings", "session_builder"]

# Pickle the few functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
