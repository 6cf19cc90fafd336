"""Train a classifier on labelled examples to detect sensitive text."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    percentile_approx,
    pmod,
    regexp_extract_all,
    shiftleft,
    transform,
    xxhash64,
)

from veilframe.functions.quoting import column
from veilframe.functions.text import redact_text
from veilframe.learning.features import coarse_word_shape
from veilframe.learning.models import save_and_reload
from veilframe.plans.workspace import materialize
from veilframe.sources.versions import VersionedDirectory

HOLDOUT_FRACTION = 0.2

_NUM_FEATURES = 1 << 15
_NO_ITERATION_LIMIT = 2**31 - 1
_PRIOR_STRENGTH = 1.0


def score_sensitivity(
    df: DataFrame,
    key: str,
    text_cols: Sequence[str],
    label_col: str,
    target: str,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Train on rows whose ``label_col`` is 0 or 1, excluding a 20% holdout set, and score every row.

    Returns the key, the label, ``rules_flag`` (whether redaction changes any text column), ``held_out`` and ``score``,
    the estimated probability that the row is sensitive. The model, a logistic regression over hashed terms, is fitted
    until it converges within ``tolerance`` and saved as the current version of ``target``. Features are materialized
    only for labelled rows; unlabelled rows are scored as they are read.
    """
    has_label = column(label_col).isin(0, 1).eqNullSafe(True)
    labelled_df = materialize(
        _extract_features(df.filter(has_label), key, text_cols, label_col), "features"
    )
    num_labelled, holdout_cutoff = labelled_df.agg(
        count("*"), percentile_approx("_draw", HOLDOUT_FRACTION)
    ).first()
    labelled_df = labelled_df.withColumn("held_out", col("_draw") < lit(holdout_cutoff))
    unlabelled_df = _extract_features(
        df.filter(~has_label), key, text_cols, label_col
    ).withColumn("held_out", lit(False))
    features_df = labelled_df.unionByName(unlabelled_df)
    if num_labelled:
        classifier = LogisticRegression(
            featuresCol="_features",
            labelCol="_label",
            regParam=_PRIOR_STRENGTH / num_labelled,
            standardization=False,
            maxIter=_NO_ITERATION_LIMIT,
            tol=tolerance,
        )
        train_df = labelled_df.filter("NOT held_out").select(
            "_features", column(label_col).alias("_label")
        )
        # Labelled rows may be sparse; rebalance to avoid the overhead of nearly empty partitions in every iteration.
        model = save_and_reload(
            classifier.fit(train_df.hint("rebalance")),
            VersionedDirectory(df.sparkSession, target),
        )
        scored_df = model.transform(features_df).withColumn(
            "score", vector_to_array("probability")[1]
        )
    else:
        scored_df = features_df.withColumn("score", lit(0.5))
    return scored_df.select(
        column(key), column(label_col), "rules_flag", "held_out", "score"
    )


def _extract_features(
    df: DataFrame, key: str, text_cols: Sequence[str], label_col: str
) -> DataFrame:
    raw_texts = array(*[coalesce(column(name), lit("")) for name in text_cols])
    redacted_df = df.withColumn("_raw", raw_texts).withColumn(
        "_redacted", transform("_raw", lambda text: redact_text(text))
    )
    terms_df = redacted_df.withColumn("_text", array_join("_redacted", "\n")).select(
        column(key),
        column(label_col),
        (col("_redacted") != col("_raw")).alias("rules_flag"),
        _draw(col("_raw"), column(key)).alias("_draw"),
        extract_terms(col("_text")).alias("_terms"),
    )
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="_features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(terms_df).drop("_terms")


def _draw(texts: Column, key: Column) -> Column:
    """Return a pseudorandom sort key that keeps duplicates adjacent, so at most one text spans the holdout split."""
    return shiftleft(F.hash(texts).cast("bigint"), 20) + pmod(
        xxhash64(key), lit(1 << 20)
    )


def extract_terms(redacted: Column) -> Column:
    """Extract words, redaction markers (with and without the preceding word) and word shapes from redacted text."""
    return concat(
        regexp_extract_all(
            lower(redacted), lit(r"(?<![\p{L}\p{N}])\p{L}{2,}+(?![\p{L}\p{N}])"), 0
        ),
        regexp_extract_all(redacted, lit(r"\[REDACTED:\w++\]"), 0),
        regexp_extract_all(
            redacted, lit(r"(?<!\p{L})\p{L}++\P{L}{0,3}?\[REDACTED:\w++\]"), 0
        ),
        regexp_extract_all(
            coarse_word_shape(redacted), lit(r"[^\s.,]++(?:[.,][^\s.,]++)*+"), 0
        ),
    )
