"""Evaluate the redaction rules on real text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    expr,
    flatten,
    lit,
    posexplode,
    posexplode_outer,
    transform,
)

from veilframe.functions.measures import passes_luhn
from veilframe.functions.quoting import column
from veilframe.functions.rules import CARD_NUMBERS, KINDS, RULES
from veilframe.functions.text import (
    extract_marker_kinds,
    match_counts,
    extract_matches,
    may_match,
    redact_text,
    trace_redaction,
)
from veilframe.plans.shaping import evaluate_once, create_local_df, union_all


def measure_rule_shadowing(df: DataFrame, text_col: str) -> DataFrame:
    """Count each rule's matches in isolation, its matches within the rule chain, and the rows it matches in the chain."""
    raw_text = column(text_col)
    candidates_df = evaluate_once(
        df.select(raw_text), _suspect=may_match(raw_text)
    ).filter("_suspect")
    fired_rules = trace_redaction(raw_text)["removed"]["rule_no"]
    matches_df = candidates_df.select(
        match_counts(raw_text).alias("alone"), fired_rules.alias("fired")
    )
    per_row_df = matches_df.select(posexplode_outer("alone"), "fired").selectExpr(
        "pos + 1 AS rule_no",
        "col AS alone",
        "size(fired) - size(array_remove(fired, pos + 1)) AS in_chain",
    )
    zero_counts = [(rule_no, 0, 0) for rule_no in range(1, len(RULES) + 1)]
    counts_df = union_all(
        [
            per_row_df,
            create_local_df(
                df.sparkSession, zero_counts, "rule_no int, alone int, in_chain int"
            ),
        ]
    )
    kind = element_at(lit([rule.kind for rule in RULES]), col("rule_no"))
    return counts_df.groupBy("rule_no").agg(
        kind.alias("kind"),
        F.sum("alone").alias("matches_alone"),
        F.sum("in_chain").alias("matches_in_chain"),
        count_if(col("in_chain") > 0).alias("lines_in_chain"),
    )


def find_non_idempotent_redactions(
    df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return the distinct rows whose redacted text changes on a second redaction pass."""
    first_pass_df = evaluate_once(df, first_pass=redact_text(column(text_col)))
    # Skip rows that the first pass left unchanged, since a second pass cannot change them either.
    second_pass_df = evaluate_once(
        first_pass_df.filter(col("first_pass") != column(text_col)),
        second_pass=redact_text(col("first_pass")),
    )
    return (
        second_pass_df.filter("second_pass != first_pass")
        .select(column(id_col), "first_pass", "second_pass")
        .distinct()
    )


def audit_card_checksums(
    df: DataFrame, id_col: str, text_col: str, by: str
) -> DataFrame:
    """Return card number matches, Luhn-valid matches and the invalid share per group. Duplicate rows count once."""
    (rule,) = CARD_NUMBERS
    matches_df = df.select(
        column(by), column(id_col), posexplode(extract_matches(column(text_col), rule))
    )
    checked_df = matches_df.withColumn("col", passes_luhn(col("col"))).distinct()
    totals_df = checked_df.groupBy(column(by)).agg(
        count("*").alias("matches"), count_if("col").alias("valid_matches")
    )
    return totals_df.withColumn(
        "invalid_share", expr("(matches - valid_matches) / matches")
    )


def evaluate_against_labels(
    df: DataFrame, text_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Compute precision and recall per kind and overall (``any``), with labels 1 for sensitive and 0 for non-sensitive."""
    kinds = transform(
        array(*map(column, text_cols)),
        lambda text: extract_marker_kinds(redact_text(coalesce(text, lit("")))),
    )
    labelled_df = df.filter(column(label_col).isin(0, 1)).select(
        (column(label_col) == 1).alias("sensitive"),
        array_distinct(flatten(kinds)).alias("kinds"),
    )
    predicates = {kind: f"array_contains(kinds, '{kind}')" for kind in KINDS} | {
        "any": "size(kinds) > 0"
    }
    count_exprs = [
        f"struct('{kind}' AS kind, count_if(sensitive AND {predicate}) AS true_hits, "
        f"count_if(NOT sensitive AND {predicate}) AS false_hits, count_if(sensitive) AS sensitive)"
        for kind, predicate in predicates.items()
    ]
    return labelled_df.selectExpr(
        f"inline_outer(array({', '.join(count_exprs)}))"
    ).selectExpr(
        "kind",
        "true_hits",
        "false_hits",
        "sensitive - true_hits AS misses",
        "try_divide(true_hits, true_hits + false_hits) AS hit_precision",
        "try_divide(true_hits, sensitive) AS hit_recall",
    )
