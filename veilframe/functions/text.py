"""Redaction of free text with built-in expressions.

One scan for any rule's screen lets clean text through untouched. Other text is folded over the rules, each of which
runs only if its own screen passes. A fold names the text once; nested ``when`` guards would double the expression with
every rule. The lambdas are written as SQL, which costs one call to the JVM instead of hundreds.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    call_function,
    expr,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from veilframe.functions.quoting import sql_string
from veilframe.functions.rules import (
    KINDS,
    MARKER_PREFIX,
    RULES,
    SECRET_NAME_PATTERN,
    Rule,
    Prefilter,
)


def may_match(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """False only where none of the rules can match."""
    screens = dict.fromkeys(rule.screen for rule in rules)
    if not screens:
        raise ValueError("At least one rule is needed")
    pattern = "|".join(screen.pattern for screen in screens)
    if len(screens) > 1:
        first = "".join(dict.fromkeys(screen.first for screen in screens))
        pattern = f"(?=[{first}])(?:{pattern})"
    return text.rlike(pattern)


def redact_text(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Apply each rule once, in order, replacing its matches with ``[REDACTED:kind]``. Null stays null."""
    steps = [
        _prefilter_sql(
            "text", screen, reduce(_replace_sql, family.values(), "text"), "text"
        )
        for screen, family in _group_by_prefilter(rules)
    ]
    redacted = _fold(len(steps), text, f"(text, step) -> elt(step, {', '.join(steps)})")
    return when(may_match(text, rules), redacted).otherwise(text)


def trace_redaction(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Redact, and tell what went: ``struct<text, removed: array<struct<rule_no, value>>>``, rules counted from 1.

    ``value`` is null for rules whose matches include context that stays.
    """

    def applied(rule_no: int, rule: Rule) -> str:
        value = "CAST(NULL AS STRING)" if rule.keeps_lead else "found"
        removed = (
            f"transform(regexp_extract_all(state.text, {sql_string(rule.pattern)}, 0), "
            f"found -> named_struct('rule_no', {rule_no}, 'value', {value}))"
        )
        return f"named_struct('text', {_replace_sql('state.text', rule)}, 'removed', concat(state.removed, {removed}))"

    def in_turn(steps: Sequence[str]) -> str:
        cases = " ".join(
            f"WHEN {number} THEN {step}" for number, step in enumerate(steps, 1)
        )
        return f"(state, step) -> CASE step {cases} END"

    def all_applied(family: Mapping[int, Rule]) -> str:
        steps = [applied(rule_no, rule) for rule_no, rule in family.items()]
        return (
            steps[0]
            if len(steps) == 1
            else f"aggregate(sequence(1, {len(steps)}), state, {in_turn(steps)})"
        )

    nothing = expr("CAST(array() AS ARRAY<STRUCT<rule_no: INT, value: STRING>>)")
    start = struct(text.alias("text"), nothing.alias("removed"))
    steps = [
        _prefilter_sql("state.text", screen, all_applied(family), "state")
        for screen, family in _group_by_prefilter(rules)
    ]
    return when(
        may_match(text, rules), _fold(len(steps), start, in_turn(steps))
    ).otherwise(start)


def match_counts(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """For each rule, how often it matches when applied alone."""

    def counted(screen: Prefilter, family: Mapping[int, Rule]) -> str:
        counts = ", ".join(
            f"regexp_count(text, {sql_string(rule.pattern)})"
            for rule in family.values()
        )
        return _prefilter_sql(
            "text", screen, f"array({counts})", f"array_repeat(0, {len(family)})"
        )

    counts = ", ".join(
        counted(screen, family) for screen, family in _group_by_prefilter(rules)
    )
    return call_function("transform", array(text), expr(f"text -> concat({counts})"))[0]


def extract_matches(text: Column, rule: Rule) -> Column:
    """The texts that one rule, applied alone, would replace; null or empty if there are none."""
    if rule.keeps_lead:
        raise ValueError(
            f"Matches of the {rule.kind} rule include context and cannot be listed"
        )
    return when(
        text.rlike(rule.screen.pattern), regexp_extract_all(text, lit(rule.pattern), 0)
    )


def extract_marker_kinds(redacted: Column) -> Column:
    """The kind of every marker in the text, repeats included."""
    return regexp_extract_all(
        redacted, lit(rf"{re.escape(MARKER_PREFIX)}({'|'.join(KINDS)})\]"), 1
    )


def count_by_kind(kinds: Column) -> Column:
    """A list of kinds as ``array<struct<kind, markers>>`` with one entry per distinct kind."""
    return transform(
        array_distinct(kinds),
        lambda kind: struct(
            kind.alias("kind"),
            (size(kinds) - size(array_remove(kinds, kind))).alias("markers"),
        ),
    )


def is_secret_name(name: Column) -> Column:
    """Whether a name holds one of the secret words."""
    return name.rlike(SECRET_NAME_PATTERN)


def _group_by_prefilter(
    rules: Sequence[Rule],
) -> list[tuple[Prefilter, dict[int, Rule]]]:
    """Runs of rules that share a screen, each rule under its number."""
    return [
        (screen, dict(run))
        for screen, run in groupby(
            enumerate(rules, 1), key=lambda entry: entry[1].screen
        )
    ]


def _replace_sql(text: str, rule: Rule) -> str:
    return f"regexp_replace({text}, {sql_string(rule.pattern)}, {sql_string(rule.replacement)})"


def _prefilter_sql(text: str, screen: Prefilter, passed: str, otherwise: str) -> str:
    test = f"{text} RLIKE {sql_string(screen.pattern)}"
    if screen.needle:
        test = f"contains({text}, {sql_string(screen.needle)}) AND {test}"
    return f"if({test}, {passed}, {otherwise})"


def _fold(steps: int, start: Column, step: str) -> Column:
    return call_function("aggregate", expr(f"sequence(1, {steps})"), start, expr(step))
