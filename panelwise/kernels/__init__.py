"""Small NumPy kernels that each run in a single task, on input whose size Spark has already measured.

They are pickled by value with the task, so this package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
