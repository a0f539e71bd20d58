"""Spark ML stages that can be saved, loaded and put into a ``Pipeline``.

They wrap the library's own operators: category codes by frequency, the exact
elastic net, and the removal of an image's background.  A fitted
``PipelineModel`` of them keeps codes and coefficients together, so another
session predicts exactly the same.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.operators import encoding, images, regression


class _FittedWriter(MLWriter):
    def __init__(self, fitted: _Fitted):
        super().__init__()
        self.fitted = fitted

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.fitted, path, self.sparkSession, {"fitted": self.fitted.save_fit(path)})


class _FittedReader(MLReader):
    def __init__(self, kind: type[_Fitted]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> _Fitted:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        fitted = self.kind()
        fitted._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(fitted, metadata)
        fitted.load_fit(self.sparkSession, path, metadata["fitted"])
        return fitted


class _Fitted(Model, MLReadable, MLWritable):
    """A fitted stage: parameters, and what ``save_fit`` returns as JSON or writes below the stage's folder."""

    def save_fit(self, path: str) -> object:
        raise NotImplementedError

    def load_fit(self, spark: SparkSession, path: str, saved: object) -> None:
        raise NotImplementedError

    def write(self) -> MLWriter:
        return _FittedWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _FittedReader(cls)


class _CoderParams(HasInputCols):
    unseen = Param(Params._dummy(), "unseen", "keep: values without a code, and null, get the next code; error: null", TypeConverters.toString)


class FrequencyCoderModel(_Fitted, _CoderParams):
    """Adds ``<column>_index`` for every input column from the fitted ``codes``."""

    codes: DataFrame

    def save_fit(self, path: str) -> None:
        self.codes.write.parquet(f"{path}/codes")

    def load_fit(self, spark: SparkSession, path: str, saved: None) -> None:
        self.codes = spark.read.parquet(f"{path}/codes")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return encoding.apply_codes(dataset, self.codes, self.getInputCols(), unseen=self.getOrDefault(self.unseen))


class FrequencyCoder(Estimator, _CoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Codes the values of each input column from 0, the most frequent first."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, unseen: str = "keep"):
        super().__init__()
        self._setDefault(unseen="keep")
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> FrequencyCoderModel:
        model = self._copyValues(FrequencyCoderModel())
        model.codes = encoding.fit_frequency_codes(dataset, self.getInputCols())
        return model


class _NetParams(HasInputCols, HasLabelCol, HasPredictionCol):
    regParam = Param(Params._dummy(), "regParam", "weight of the penalty", TypeConverters.toFloat)
    elasticNetParam = Param(Params._dummy(), "elasticNetParam", "share of the penalty on absolute values", TypeConverters.toFloat)
    fitWhere = Param(Params._dummy(), "fitWhere", "SQL condition for the rows to fit on", TypeConverters.toString)


class ElasticNetModel(_Fitted, _NetParams):
    """Adds the prediction of the fitted ``model``; null where an input is null."""

    model: regression.LinearModel

    def save_fit(self, path: str) -> dict[str, object]:
        return {"intercept": self.model.intercept, "coefficients": self.model.coefficients, "n": self.model.n}

    def load_fit(self, spark: SparkSession, path: str, saved: dict[str, object]) -> None:
        self.model = regression.LinearModel(**saved)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getPredictionCol(), self.model.prediction([F.col(c) for c in self.getInputCols()]))


class ElasticNet(Estimator, _NetParams, DefaultParamsReadable, DefaultParamsWritable):
    """Linear regression with an elastic-net penalty, solved exactly from one pass over the rows."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, labelCol: str = "label", regParam: float = 0.3, elasticNetParam: float = 0.8,
                 fitWhere: str = "true"):
        super().__init__()
        self._setDefault(labelCol="label", regParam=0.3, elasticNetParam=0.8, fitWhere="true")
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> ElasticNetModel:
        model = self._copyValues(ElasticNetModel())
        model.model = regression.fit_elastic_net(dataset.where(self.getOrDefault(self.fitWhere)), self.getInputCols(), self.getLabelCol(),
                                                 self.getOrDefault(self.regParam), self.getOrDefault(self.elasticNetParam))
        return model


class BackgroundRemover(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Blacks out the background in a table of resized pixels; see :func:`sylvan.operators.images.remove_background`."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return images.remove_background(dataset)
