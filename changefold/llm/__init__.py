"""Text preprocessing for language-model training: filtering, deduplication, redaction, formatting and tokenization.

Nothing else in the library imports this package.

Operators read only the columns named by their parameters, so other input columns can have any name. Output
column names are fixed. Empty input produces an empty result with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
