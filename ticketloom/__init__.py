"""Find duplicate and related vehicle-defect tickets with Spark.

``ticketloom.plans`` contains the runnable jobs. The other packages provide the DataFrame operators
those jobs are built from.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the NumPy helpers with their tasks so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
