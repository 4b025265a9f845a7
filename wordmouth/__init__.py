"""wordmouth: word-of-mouth analytics on Spark.

Posts about a product are ingested (as a stream or in hourly batches),
deduplicated, filtered and cleaned, labelled with sentiment buckets and their
leading topics, and published to a serving table that is queried by creation
date and hour.  Topic models are trained with distributed variational Bayes:
a review model supplies a word prior to a guided model of posts, which is
retrained every month and promoted through a version pointer.
"""

import sys

from pyspark import cloudpickle

# Python functions that run on executors (pandas UDFs, mapInPandas bodies) are
# shipped by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session", "schemas"]
