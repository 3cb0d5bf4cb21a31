"""Ship UDF code to Python workers with the function itself.

Executors may not have this package installed.  Modules that define UDFs
call :func:`ship_with_udfs` at import; cloudpickle then serialises their
functions and classes by value instead of by import path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_udfs(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
