"""A persistable standardisation stage with the population deviation.

MLlib's ``StandardScaler`` divides by the sample deviation; this stage
divides by the population deviation (0 output for a constant feature), and
saves and loads with the rest of a ``Pipeline``.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import functions as F


class _ScalerParams(HasInputCol, HasOutputCol):
    pass


class PopulationStandardScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    mean = Param(Params._dummy(), "mean", "fitted means", typeConverter=TypeConverters.toListFloat)
    std = Param(Params._dummy(), "std", "fitted population deviations", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, mean=None, std=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset):
        mu, sd = self.getOrDefault("mean"), self.getOrDefault("std")
        arr = vector_to_array(F.col(self.getInputCol()))
        scaled = F.array(*[F.lit(0.0) if s == 0 else (arr[i] - F.lit(m)) / F.lit(s)
                           for i, (m, s) in enumerate(zip(mu, sd))])
        return dataset.withColumn(self.getOutputCol(), array_to_vector(scaled))


class PopulationStandardScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCol=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset):
        arr = vector_to_array(F.col(self.getInputCol()))
        size = len(dataset.select(self.getInputCol()).first()[0])
        row = dataset.select(arr.alias("a")).agg(
            *[F.avg(F.col("a")[i]).alias(f"m{i}") for i in range(size)],
            *[F.stddev_pop(F.col("a")[i]).alias(f"s{i}") for i in range(size)]).first()
        return PopulationStandardScalerModel(
            inputCol=self.getInputCol(), outputCol=self.getOutputCol(),
            mean=[float(row[f"m{i}"]) for i in range(size)], std=[float(row[f"s{i}"] or 0.0) for i in range(size)])
