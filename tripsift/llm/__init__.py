"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame-in, DataFrame-out functions; ``jobs`` applies them
to the tables of a data folder.
"""

from pyspark import cloudpickle

import tripsift

# Python workers may not have the package installed, so its functions travel with the tasks.
cloudpickle.register_pickle_by_value(tripsift)
