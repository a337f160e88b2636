"""keelson: Spark-native passenger survival analytics and modelling.

Profiles manifest tables, derives text and group features, imputes, bins,
encodes and scales columns, trains, tunes, combines and evaluates
classifiers, and writes batch predictions.  Every operator is a DataFrame
transformation or a ``pyspark.ml`` stage, so the work runs on the cluster.
"""

__version__ = "0.1.0"
