"""Spark ML pipeline stages for steps that users place inside their own pipelines."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import TEXT
from riskloom.functions.text import join_present_texts


class TextCombiner(Transformer, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Joins the present, non-null text columns with one space and strips the ends.

    A column missing from the input counts as empty; inner white space is
    kept. Stateless, so fitting is not needed; saves and loads with the
    pipeline.
    """

    textColumns = Param(Params._dummy(), "textColumns", "text columns to join, in order",
                        typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, textColumns=None, outputCol="combined_text"):
        super().__init__()
        self._setDefault(textColumns=list(TEXT), outputCol="combined_text")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = [F.col(c) if c in df.columns else F.lit(None).cast("string")
                for c in self.getOrDefault(self.textColumns)]
        return df.withColumn(self.getOutputCol(), join_present_texts(cols))
