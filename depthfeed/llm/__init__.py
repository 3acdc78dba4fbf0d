"""Jobs that turn raw text, web pages and vectors into training data.

Functions that run inside tasks travel with the job, so executors need numpy,
pyarrow and pandas but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
