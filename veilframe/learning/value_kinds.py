"""Classify values by semantic type (kind), training on columns whose kind is known."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    floor,
    get,
    length,
    lit,
    log2,
    regexp_extract,
    struct,
)

from veilframe.functions.quoting import column
from veilframe.learning.features import coarse_word_shape
from veilframe.plans.shaping import create_local_df

# Strings treated as missing values.
PLACEHOLDERS = ("", "n/a")

_NUM_FEATURES = 1 << 14
_SMOOTHING = 0.01


def cells(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot text columns to ``column_name`` and ``value``, retaining ``keep`` columns and dropping missing values."""
    unpivoted_df = df.unpivot(
        list(map(column, keep)), list(map(column, columns)), "column_name", "value"
    )
    return unpivoted_df.filter(~col("value").isin(*PLACEHOLDERS))


@dataclass(frozen=True)
class ValueKinds:
    """A naive Bayes classifier over value formats. Training takes one aggregation regardless of input size."""

    kinds: Sequence[str]
    model: NaiveBayesModel

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> "ValueKinds":
        """Fit one class per column. Values with the same format features are aggregated into one weighted example."""
        label = array_position(lit(list(columns)), col("column_name")) - 1
        examples = (
            cells(df, columns)
            .groupBy(label.alias("label"), _look(col("value")).alias("_look"))
            .count()
        )
        # NaiveBayes indexes classes by observed label, so add near-zero-weight examples in case a column has no values.
        dummy_examples = create_local_df(
            df.sparkSession,
            [(label, ("", 0, ""), 1e-9) for label in range(len(columns))],
            "label bigint, _look struct<shape: string, size: bigint, opening: string>, count double",
        )
        classifier = NaiveBayes(
            featuresCol="_features",
            weightCol="count",
            predictionCol="_kind",
            rawPredictionCol="",
            probabilityCol="",
            smoothing=_SMOOTHING,
        )
        return cls(
            columns,
            classifier.fit(_with_features(examples.unionByName(dummy_examples))),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_kind``, based only on the ``value`` column."""
        predictions = self.model.transform(
            _with_features(df.withColumn("_look", _look(col("value"))))
        )
        kind = get(lit(list(self.kinds)), col("_kind").cast("int"))
        return predictions.select(
            *map(column, df.columns), kind.alias("predicted_kind")
        )


def _look(value: Column) -> Column:
    """Return a struct of format features: coarse word shape, log-scaled length and alphabetic prefix."""
    return struct(
        coarse_word_shape(value).alias("shape"),
        floor(4 * log2(length(value) + 1)).alias("size"),
        regexp_extract(value, r"^\p{L}{0,3}", 0).alias("opening"),
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Hash the three ``_look`` fields and the character trigrams of its shape into a feature vector."""
    terms = expr("""concat(
            array(concat_ws(' ', 'shape', _look.shape), concat_ws(' ', 'size', string(_look.size)),
                concat_ws(' ', 'opening', _look.opening)),
            regexp_extract_all(concat_ws('', '^', _look.shape, '$'), '(?s)(?=(...)).', 1)
        )""")
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="_features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(df.withColumn("_terms", terms))
