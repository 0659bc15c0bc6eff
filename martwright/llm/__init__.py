"""Operators that turn raw text, chats and vectors into training data for language models.

All operators follow three conventions. The caller specifies the input columns. Other columns pass
through, unless the operator has its own output schema. An output column overwrites any input column
with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
