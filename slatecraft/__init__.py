"""Daily fantasy baseball on Spark: player pools, lineup search and season tables."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few Python helpers used in tasks are shipped with the job. Executors need
# numpy and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
