"""Text corpus preprocessing for language model training.

Nothing else in the library imports this package. Its executor-side code is pickled by value with
each job, so executors need only the third-party packages in the ``llm`` extra.
"""

from pyspark import cloudpickle

import dealmill

cloudpickle.register_pickle_by_value(dealmill)
