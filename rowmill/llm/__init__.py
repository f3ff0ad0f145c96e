"""Text corpus preprocessing for language model training.

The operators take *documents*: a DataFrame with a bigint ``doc_id`` and a string ``text``. Unless
documented otherwise, null text is treated as empty, every input row produces an output row even if
its id is null or duplicated, other columns are ignored, and empty input produces empty output.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
