"""Estimate each user's baseline query behaviour and rank sessions by anomaly score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    rtrim,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from veilframe.functions.statements import fingerprint_statement
from veilframe.operators.statement_audit import classify
from veilframe.plans.joins import skew_aware_join
from veilframe.plans.ordering import with_global_row_number
from veilframe.plans.workspace import materialize

# Scores are log-likelihood ratios. By the Chernoff bound, normal behaviour reaches this with probability below 0.1%.
ANOMALY_SCORE_THRESHOLD = 7.0

_BEHAVIOR_METRICS = ("refused", "pages")
_LOWER_BOUND_PATTERN = r"(?i)(?:\bOFFSET|\bBETWEEN|>=?) ?('[^']*+'|\d++)"
_MIN_FORWARD_STEPS = (
    3  # a long session can repeat a query fingerprint once or twice by chance
)
_MIN_FORWARD_BACKWARD_RATIO = 3
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 20.0, 10_000.0


def rank_sessions(log: DataFrame) -> DataFrame:
    """Return the output of :func:`score_against_baseline` with a ``session_rank`` by descending score."""
    return with_global_row_number(
        score_against_baseline(log), "session_rank", [desc("score"), "session_id"]
    )


def score_against_baseline(log: DataFrame) -> DataFrame:
    """Return one row per session, scored by how far its rejection and pagination rates exceed the user's baseline.

    ``refused`` counts statements that fail the read-only check, a sign of probing. ``pages`` counts reads that continue
    an earlier one from a higher offset or key, a sign of paginating to bypass the row limit. Baseline rates come from
    the user's other sessions, shrunk towards the global rate according to how similar users are (empirical Bayes).
    ``finding`` is ``probing`` or ``paging`` for an anomalous session, otherwise null.
    """
    sessions = materialize(_session_counts(log), "sessions")
    user_totals = sessions.groupBy("user_key").agg(
        *[
            F.sum(name).alias(f"user_{name}")
            for name in ("statements", *_BEHAVIOR_METRICS)
        ]
    )
    priors = user_totals.agg(
        *[_beta_binomial_prior(metric) for metric in _BEHAVIOR_METRICS]
    ).first()
    baseline_df = skew_aware_join(
        sessions, user_totals, ["user_key"], spread_by="session_id", how="inner"
    )
    for metric, (prior_mean, prior_strength) in zip(_BEHAVIOR_METRICS, priors):
        smoothed_count = (
            col(f"user_{metric}") - col(metric) + prior_mean * prior_strength
        )
        baseline_rate = smoothed_count / (
            col("user_statements") - col("statements") + prior_strength
        )
        baseline_df = baseline_df.withColumn(f"usual_{metric}_share", baseline_rate)
    probing_score = col("probing_score")
    paging_score = col("paging_score")
    anomaly_type = when(probing_score >= paging_score, "probing").otherwise("paging")
    finding = when(
        greatest(probing_score, paging_score) >= ANOMALY_SCORE_THRESHOLD, anomaly_type
    )
    return baseline_df.select(
        "session_id",
        "db_user",
        "statements",
        *_BEHAVIOR_METRICS,
        *[f"usual_{metric}_share" for metric in _BEHAVIOR_METRICS],
        _excess_log_likelihood_ratio("refused").alias("probing_score"),
        _excess_log_likelihood_ratio("pages").alias("paging_score"),
    ).withColumns({"score": probing_score + paging_score, "finding": finding})


def _session_counts(log: DataFrame) -> DataFrame:
    normalized_sql = col("normalized")
    lower_bounds = regexp_extract_all(normalized_sql, lit(_LOWER_BOUND_PATTERN), 1)
    position = transform(
        lower_bounds,
        lambda x: struct(x.try_cast("double").alias("number"), x.alias("text")),
    )
    fingerprint = xxhash64(
        rtrim(lower(fingerprint_statement(normalized_sql)), lit("; "))
    )
    page = struct(fingerprint.alias("shape"), position.alias("position"))
    page = when(
        col("is_read_only") & normalized_sql.rlike(_LOWER_BOUND_PATTERN), page
    ).alias("page")
    statements = classify(log).select(
        "statement_id", "session_id", "db_user", "issued_at", "reason", page
    )
    statements = materialize(statements.distinct(), "judged-statements")
    counts = statements.groupBy("session_id").agg(
        F.min("db_user").alias("db_user"),
        count("*").alias("statements"),
        count("reason").alias("refused"),
    )
    counts = counts.join(
        _count_pagination_steps(statements), "session_id", "left"
    ).fillna(0, "pages")
    # A struct makes the join key null-safe, so sessions without a user also share a baseline.
    return counts.withColumn("user_key", struct("db_user"))


def _count_pagination_steps(statements: DataFrame) -> DataFrame:
    """Return ``session_id, pages``, counting forward steps among same-fingerprint reads that advance consistently.

    Only a page's first request counts. Consecutive pages are joined by row number, so no task sorts a whole session.
    """
    group_cols = ["session_id", "shape"]
    reads = statements.filter("page IS NOT NULL").select(
        "session_id", "page.*", "issued_at", "statement_id"
    )
    pages = reads.groupBy(*group_cols, "position").agg(
        F.min(struct("issued_at", "statement_id")).alias("asked")
    )
    pages = with_global_row_number(pages, "place", [*group_cols, "asked"])
    steps = pages.join(
        pages.selectExpr(*group_cols, "place + 1 AS place", "position AS previous"),
        [*group_cols, "place"],
    )
    step_counts = steps.groupBy(*group_cols).agg(
        expr("count_if(position > previous) AS forward"), count("*").alias("steps")
    )
    paginated_df = step_counts.filter(
        f"forward >= {_MIN_FORWARD_STEPS} AND forward > {_MIN_FORWARD_BACKWARD_RATIO} * (steps - forward)"
    )
    return paginated_df.groupBy("session_id").agg(F.sum("forward").alias("pages"))


def _beta_binomial_prior(metric: str) -> Column:
    """Estimate a beta-binomial prior's mean and strength (in statements) across users by the method of moments."""
    successes = col(f"user_{metric}").cast("double")
    trials = col("user_statements").cast("double")
    prior_mean = coalesce((F.sum(successes) + 1) / (F.sum(trials) + 2), lit(0.5))
    dof = count("*") - 1
    chi_squared = (
        F.sum(successes * successes / trials) - F.sum(successes) ** 2 / F.sum(trials)
    ) / (prior_mean * (1 - prior_mean))
    correlation = try_divide(
        chi_squared - dof, F.sum(trials) - F.sum(trials * trials) / F.sum(trials) - dof
    )
    prior_strength = 1 / greatest(correlation, lit(1 / _STRONGEST_PRIOR)) - 1
    return struct(
        prior_mean.alias("share"),
        greatest(prior_strength, lit(_WEAKEST_PRIOR)).alias("strength"),
    )


def _excess_log_likelihood_ratio(metric: str) -> Column:
    """Return the binomial log-likelihood ratio of the session's rate against the baseline, or 0 if it is not higher."""
    successes = col(metric)
    trials = col("statements")
    baseline_rate = col(f"usual_{metric}_share")
    rate = successes / trials
    failure_term = when(
        successes < trials,
        (trials - successes) * F.log((1 - rate) / (1 - baseline_rate)),
    ).otherwise(0.0)
    return when(
        rate > baseline_rate,
        greatest(successes * F.log(rate / baseline_rate) + failure_term, lit(0.0)),
    ).otherwise(0.0)
