"""Parse a query's physical plan into a DataFrame."""

import re

from pyspark.sql import DataFrame

from veilframe.plans.shaping import create_local_df

_SCHEMA = (
    "step int, feeds_step int, operator string, moves_data boolean, details string"
)
_TREE_LINE = re.compile(r"^([ :+*-]*)\w.* \((\d+)\)(?:, .*)?$", re.MULTILINE)
_DETAIL_BLOCK = re.compile(
    r"^\((\d+)\) (.+?)\s*?(?:\[codegen id : \d+\])?\n((?:.+\n)*)", re.MULTILINE
)
_RUN_SPECIFIC = re.compile(r"#\d+L?|, \[(?:plan_)?id=#?\d+\]")


def plan_steps(df: DataFrame) -> DataFrame:
    """Return one row per physical operator with its parent step, whether it is an exchange, and its details.

    Scan details include the columns read and the pushed filters. The query is not executed.
    """
    plan = df.sparkSession.sql("EXPLAIN FORMATTED TABLE {query}", query=df).collect()[
        0
    ][0]
    if not plan.startswith("== Physical Plan =="):
        raise ValueError(
            f"The query cannot be planned: {' '.join(plan.splitlines()[:2])}"
        )
    parents: dict[int, int | None] = {}
    ancestors: list[tuple[int, int]] = []
    for indent, step in _TREE_LINE.findall(_DETAIL_BLOCK.sub("", plan)):
        depth = len(indent.removesuffix("* "))
        ancestors = [ancestor for ancestor in ancestors if ancestor[0] < depth]
        parents[int(step)] = ancestors[-1][1] if ancestors else None
        ancestors.append((depth, int(step)))
    steps = [
        (
            int(step),
            parents.get(int(step)),
            operator,
            "Exchange" in operator,
            _RUN_SPECIFIC.sub("", details).strip(),
        )
        for step, operator, details in _DETAIL_BLOCK.findall(plan)
    ]
    return create_local_df(df.sparkSession, steps, _SCHEMA)
