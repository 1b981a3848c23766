"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them.

Each operator takes a DataFrame of documents and the names of its id and text columns. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Ids are integers and may be null or duplicated. Rows with the same id and text get the same result.
- Other columns are never read, regardless of their names. Operators named `drop_...` pass them through unchanged.
- Empty input returns an empty DataFrame with the usual output schema.
- The documents are scanned more than once, which is cheaper than shuffling them. Materialize expensive inputs first.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
