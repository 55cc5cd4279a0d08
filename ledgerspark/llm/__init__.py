"""Operators that prepare text, chats and embeddings for training language models.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed, not the package itself.
# This requires task code to reference functions directly rather than through their modules.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
