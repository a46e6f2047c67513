"""Save and load a deep click model, and expose its scoring as a column expression.

A model is stored as the tables ``model_embeddings`` (one row per categorical value) and
``model_layers`` (one row per unit). Trained models add ``model.json``, which lists their features.
Layer sizes are fixed by the training config. The embedding table grows with the impression log, so
it is broadcast only when small, and is otherwise joined to the input rows.
"""

import io
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, array_prepend, arrow_udf, col, lit

from slotwise.functions.probability import sigmoid
from slotwise.models.calibrator import Calibrator
from slotwise.models.network import PARAMETER_DEFAULTS, Weights, score_terms
from slotwise.models.vocabulary import Vocabulary
from slotwise.operators.encoding import FeatureSet, get_feature_codes
from slotwise.operators.skew import lookup_join
from slotwise.sources import files
from slotwise.sources.tables import read_table, table_path, write_table

# Default features for a model stored without a ``model.json``.
SERVING_FEATURES = FeatureSet(
    sparse=("cuisine", "city", "time_of_day"),
    dense=("ad_position", "bid_amount", "norm_rating", "cuisine_match"),
)
TERMS = ("linear_term", "pairwise_term", "tower_term")
TOP_POSITION = 1.0
# Embedding tables with at most this many codes are broadcast.
MAX_BROADCAST_CODES = 65_536
MANIFEST = "model.json"
_CALIBRATOR_LAYER = "platt"


@dataclass(frozen=True)
class ClickModel:
    """A click model's features, vocabulary, embedding table, layer weights and calibrator.

    ``takes_request_codes`` means the model uses the category codes sent in ad server requests.
    """

    features: FeatureSet
    vocabulary: Vocabulary
    embeddings: DataFrame
    weights: Weights
    calibrator: Calibrator | None = None
    factorized: bool = True
    takes_request_codes: bool = False

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Encode raw categorical features and prepare the rows for scoring."""
        return self.with_embeddings(self.vocabulary.encode(rows))

    def with_embeddings(self, encoded_df: DataFrame) -> DataFrame:
        """Prepare encoded rows for scoring: join embeddings on clamped codes, unless broadcast."""
        if self._is_small:
            return encoded_df
        joined_df = keyed_df = encoded_df.withColumns(
            {
                f"_code_{name}": self.vocabulary.clamped(name)
                for name in self.features.sparse
            }
        )
        # The largest tables may need a shuffle, so join them first while the rows are still narrow.
        for name in sorted(
            self.features.sparse, key=self.vocabulary.sizes.get, reverse=True
        ):
            key = f"_code_{name}"
            lookup_df = get_feature_codes(self.embeddings, name).select(
                "code", _code_weights()
            )
            lookup_df = lookup_df.toDF(key, f"_weights_{name}")
            joined_df = lookup_join(joined_df, lookup_df, [key], census=keyed_df).drop(
                key
            )
        return joined_df

    def with_terms(self, prepared_df: DataFrame) -> DataFrame:
        """Add the three log-odds ``TERMS`` as columns to rows prepared for scoring."""
        terms = self._terms()
        return prepared_df.withColumns({name: terms[name] for name in TERMS})

    def probability(self, **overrides: Column) -> Column:
        """Return the uncalibrated click probability of a prepared row.

        ``overrides`` replaces dense features by name.
        """
        terms = self._terms(**overrides)
        return sigmoid(sum(terms[name] for name in TERMS))

    def neutral_probability(self) -> Column:
        """Return ``probability`` evaluated at the top position, to remove position bias."""
        return self.probability(ad_position=lit(TOP_POSITION))

    def calibrated(self, probability: Column) -> Column:
        """Apply the model's calibrator, if any, to ``probability``."""
        return (
            probability
            if self.calibrator is None
            else self.calibrator.apply(probability)
        )

    @property
    def _is_small(self) -> bool:
        return sum(self.vocabulary.sizes.values()) <= MAX_BROADCAST_CODES

    @cached_property
    def _shared_weights(self) -> Broadcast:
        """Broadcast layer weights and, for a small model, the per-code weights ordered by ID."""
        matrix = None
        if self._is_small:
            feature_index = array_position(
                lit(list(self.features.sparse)), col("feature")
            )
            codes_df = self.embeddings.select(
                feature_index.alias("place"), "code", _code_weights()
            )
            ordering = [("place", "ascending"), ("code", "ascending")]
            matrix = _as_matrix(
                codes_df.where("place > 0").toArrow().sort_by(ordering)["weights"]
            )
        return self.embeddings.sparkSession.sparkContext.broadcast(
            (self.weights, matrix)
        )

    def _terms(self, **overrides: Column) -> Column:
        weights_bc = self._shared_weights
        factorized = self.factorized
        sparse = self.features.sparse

        @arrow_udf(", ".join(f"{name} double" for name in TERMS))
        def click_model_terms(*inputs: pa.Array) -> pa.Array:
            (layers, matrix), categories, rows = (
                weights_bc.value,
                inputs[: len(sparse)],
                len(inputs[0]),
            )
            if matrix is None:
                matrix = np.vstack(
                    [_as_matrix(feature_weights) for feature_weights in categories]
                )
                categories = np.arange(len(matrix)).reshape(-1, rows)
            code_weights = {
                "codes.linear_weight": matrix[:, 0],
                "codes.embedding": matrix[:, 1:],
            }
            dense = np.column_stack([np.empty((rows, 0)), *inputs[len(sparse) :]])
            terms = score_terms(
                layers | code_weights, np.column_stack(categories), dense, factorized
            )
            return pa.StructArray.from_arrays(list(terms), TERMS)

        categories = (
            self.vocabulary.ids()
            if self._is_small
            else [f"_weights_{n}" for n in sparse]
        )
        dense = [
            overrides.get(name, col(name)).cast("double")
            for name in self.features.dense
        ]
        return click_model_terms(*categories, *dense)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model. The manifest is written last, so its presence marks a complete save."""
        write_table(self.embeddings, folder, "model_embeddings")
        buffer = io.BytesIO()
        pq.write_table(self._layers(), buffer)
        files.write_bytes(spark, table_path(folder, "model_layers"), buffer.getvalue())
        settings = {
            "factorized": self.factorized,
            "takes_request_codes": self.takes_request_codes,
        }
        files.write_json(
            spark, files.join_path(folder, MANIFEST), asdict(self.features) | settings
        )

    def _layers(self) -> pa.Table:
        layers = [
            name.removesuffix(".bias")
            for name in self.weights
            if name.endswith(".bias")
        ]
        units = [
            {"layer": layer, "unit": np.int32(unit)}
            | {
                param: self.weights[f"{layer}.{param}"][unit]
                for param in ("weights", *PARAMETER_DEFAULTS)
            }
            for layer in layers
            for unit in range(len(self.weights[f"{layer}.bias"]))
        ]
        if self.calibrator is not None:
            params = {
                "weights": np.array([self.calibrator.slope]),
                "bias": self.calibrator.intercept,
            }
            units.append(
                {"layer": _CALIBRATOR_LAYER, "unit": np.int32(0)}
                | PARAMETER_DEFAULTS
                | params
            )
        return pa.Table.from_pylist(units)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, calibrator_path: str | None = None
    ) -> "ClickModel":
        """Load a saved model, inferring layer sizes from its weights.

        The calibrator saved at ``calibrator_path``, if given, overrides the model's own.
        """
        features, settings = read_manifest(spark, folder)
        embeddings_df = read_table(spark, folder, "model_embeddings")
        vocabulary = load_vocabulary(embeddings_df, features)
        units = read_table(spark, folder, "model_layers").toArrow().sort_by("unit")

        weights, calibrator = {}, None
        for layer in sorted(units["layer"].unique().to_pylist()):
            params = units.filter(pc.field("layer") == layer)
            if layer == _CALIBRATOR_LAYER:
                calibrator = Calibrator(
                    params["weights"][0][0].as_py(), params["bias"][0].as_py()
                )
                continue
            weights[f"{layer}.weights"] = _as_matrix(params["weights"])
            weights |= {
                f"{layer}.{param}": params[param].to_numpy()
                for param in PARAMETER_DEFAULTS
            }
        if calibrator_path is not None:
            calibrator = Calibrator.load(spark, calibrator_path)
        return cls(features, vocabulary, embeddings_df, weights, calibrator, **settings)


def load_vocabulary(embeddings_df: DataFrame, features: FeatureSet) -> Vocabulary:
    """Load the vocabulary from ``model_embeddings``, which must cover every categorical feature."""
    codes_df = embeddings_df.select("feature", col("value_name").alias("value"), "code")
    vocabulary = Vocabulary.of(codes_df, features.sparse)
    if missing_features := [
        name for name, size in vocabulary.sizes.items() if not size
    ]:
        raise ValueError(
            f"The model has no embeddings for {', '.join(missing_features)}"
        )
    return vocabulary


def read_manifest(spark: SparkSession, folder: str) -> tuple[FeatureSet, dict]:
    """Return the feature set and remaining settings of the model saved in ``folder``."""
    path = files.join_path(folder, MANIFEST)
    if not files.exists(spark, path):
        return SERVING_FEATURES, {"takes_request_codes": True}
    manifest = files.read_json(spark, path)
    feature_groups = [
        tuple(manifest.pop(name)) for name in ("sparse", "dense", "from_store")
    ]
    return FeatureSet(*feature_groups), manifest


def _code_weights() -> Column:
    return array_prepend("embedding", col("linear_weight")).alias("weights")


def _as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)
