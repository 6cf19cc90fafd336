"""Train a classifier on reviewed sessions to predict which deviations from a user's baseline get flagged."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit

from veilframe.learning.models import save_and_reload
from veilframe.learning.unusual_sessions import score_against_baseline
from veilframe.plans.workspace import materialize
from veilframe.sources.versions import VersionedDirectory

HOLDOUT_MODULUS = 5

_FEATURES = (
    "statements",
    "refused",
    "pages",
    "refused / statements",
    "pages / statements",
    "usual_refused_share",
    "usual_pages_share",
    "probing_score",
    "paging_score",
)
# Declare both classes explicitly in case the training labels contain only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def predict_reviews(
    log: DataFrame,
    reviews: DataFrame,
    target: str,
    num_trees: int = 40,
    max_depth: int = 6,
) -> DataFrame:
    """Return one row per session in the log with ``score``, the estimated probability that a review would flag it.

    Trains a random forest on the sessions whose ``review_label`` is 0 or 1, excluding a 20% ``held_out`` set, and saves
    it as the current version of ``target``. Features come from session counts and user baselines, never ids, names or
    text. Conflicting reviews resolve to 1, and reviews of unknown sessions are ignored. With no training data, every
    score is 0.5. ``finding`` comes from the baseline comparison alone and does not depend on reviews.
    """
    labels = (
        reviews.filter("review_label IN (0, 1)")
        .groupBy("session_id")
        .agg(F.max("review_label").alias("label"))
    )
    is_held_out = expr(
        f"label IS NOT NULL AND pmod(xxhash64(session_id), {HOLDOUT_MODULUS}) = 0"
    )
    sessions = (
        score_against_baseline(log)
        .join(labels, "session_id", "left")
        .withColumn("held_out", is_held_out)
    )
    sessions = materialize(sessions, "reviewed-sessions")
    sessions = sessions.withColumn(
        "features", array_to_vector(array(*map(expr, _FEATURES)))
    )

    train_df = sessions.filter("label IS NOT NULL AND NOT held_out").withMetadata(
        "label", _BINARY_LABEL_METADATA
    )
    if train_df.isEmpty():
        scored_df = sessions.withColumn("score", lit(0.5))
    else:
        classifier = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=3, seed=0
        )
        model = save_and_reload(
            classifier.fit(train_df), VersionedDirectory(log.sparkSession, target)
        )
        scored_df = model.transform(sessions).withColumn(
            "score", vector_to_array("probability")[1]
        )
    count_cols = ["statements", "refused", "pages"]
    return scored_df.selectExpr(
        "session_id",
        "db_user",
        *count_cols,
        "finding",
        "label AS review_label",
        "held_out",
        "score",
    )
