"""The anomaly detection model: a scaler, an autoencoder and a threshold that must be used together."""

from dataclasses import dataclass
from datetime import datetime
from math import isfinite

from quotemill.errors import ModelError
from quotemill.schemas import FEATURES


@dataclass(frozen=True)
class Scaler:
    """Standardizes each feature as (value - mean) / scale."""

    means: list[float]
    scales: list[float]


@dataclass(frozen=True)
class Model:
    """A persisted model artifact. `weights` is indexed [layer][input][output] and `biases` [layer][output]."""

    features: list[str]
    means: list[float]
    scales: list[float]
    weights: list[list[list[float]]]
    biases: list[list[float]]
    threshold: float
    contamination: float
    training_size: int
    model_id: int = 0
    trained_at: datetime | None = None

    def __post_init__(self):
        num_features = len(FEATURES)
        if (
            tuple(self.features) != FEATURES
            or len(self.means) != num_features
            or len(self.scales) != num_features
        ):
            raise ModelError(
                f"Model {self.model_id} doesn't take the features {', '.join(FEATURES)}."
            )
        layer_sizes = [num_features, *map(len, self.biases)]
        expected_shapes = [
            [outputs] * inputs
            for inputs, outputs in zip(layer_sizes, layer_sizes[1:], strict=False)
        ]
        if (
            not expected_shapes
            or layer_sizes[-1] != num_features
            or [list(map(len, layer)) for layer in self.weights] != expected_shapes
        ):
            raise ModelError(
                f"The layers of model {self.model_id} don't lead from {num_features} inputs to {num_features} outputs."
            )
        vectors = [
            self.means,
            self.scales,
            *self.biases,
            *(row for layer in self.weights for row in layer),
        ]
        if (
            not all(x is not None and isfinite(x) for vector in vectors for x in vector)
            or min(self.scales) <= 0
        ):
            raise ModelError(
                f"Model {self.model_id} holds a number that is not finite, or a scale not above 0."
            )

    @property
    def scaler(self) -> Scaler:
        return Scaler(self.means, self.scales)
