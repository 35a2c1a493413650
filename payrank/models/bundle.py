"""A fitted model bundled with its feature encoders."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from payrank.models.boosting import BoostedModel
from payrank.models.linear import LinearModel
from payrank.operators.encoding import Encoders
from payrank.schema import PROBABILITY
from payrank.sources.outputs import Output

_MODEL_CLASSES = {"logistic": LinearModel, "boosted": BoostedModel}


@dataclass(frozen=True)
class ModelBundle:
    """The encoders and model needed to score rows of the feature table."""

    encoders: Encoders
    model: LinearModel | BoostedModel

    def score(self, features: DataFrame, output_col: str = PROBABILITY) -> DataFrame:
        """Encode rows of the feature table and add their probability of payment."""
        return self.model.score(self.encoders.apply(features), output_col)

    def publish(self, output: Output, **metadata) -> "ModelBundle":
        """Save the bundle as the next version of `output`."""
        kind = next(
            name
            for name, model_class in _MODEL_CLASSES.items()
            if isinstance(self.model, model_class)
        )
        with output.publishing(kind=kind, **metadata) as version:
            self.encoders.save(output.spark, version.path)
            self.model.save(output.spark, version.path)
        return self

    @classmethod
    def load(cls, output: Output) -> "ModelBundle":
        """Load the bundle from the current version of `output`."""
        version = output.current()
        model = _MODEL_CLASSES[version.facts["kind"]].load(output.spark, version.path)
        return cls(Encoders.load(output.spark, version.path), model)


Scorer = LinearModel | ModelBundle
