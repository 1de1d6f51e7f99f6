"""Operators that prepare text, chats and vectors for training language models.

All operators follow the same conventions. Null text is treated as an empty string, and invalid
UTF-8 bytes are decoded as U+FFFD. Ids are integers. Operators that add columns overwrite input
columns of the same name and preserve all others. Empty input produces empty output. Each text is
processed whole by a single task. Intermediate tables are written to `spark.checkpoint.dir`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
