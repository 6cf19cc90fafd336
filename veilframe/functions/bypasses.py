"""Detect policy bypasses in SQL that passes the keyword check, based on the clause each identifier appears in.

Queries can nest, so tokens are scanned with a stack. The module is pickled by value and runs in Python workers, only
for statements that contain a secret keyword, a closing parenthesis or INTO.
"""

import re
from dataclasses import dataclass

# Comments and type casts yield an empty token. Unterminated comments and quotes extend to the end of the input.
_TOKEN = re.compile(
    r"""--[^\n]*+|(?>/\*.*?(?:\*/|\Z))|::\s*+\w++|('[^']*+'?|"[^"]*+"?|`[^`]*+`?|\w++|\S)""",
    re.DOTALL,
)

# Maps each keyword that starts a clause to the clause type, which determines how identifiers are interpreted.
_CLAUSES = {
    "select": "items",
    **dict.fromkeys("where having qualify on".split(), "condition"),
    **dict.fromkeys(
        "from join into table with group order limit window union intersect except".split(),
        "other",
    ),
}


@dataclass
class _QueryState:
    """Parser state for one query: its nesting depth, current clause and current select item."""

    depth: int
    clause: str = "other"
    item_reads_secret: bool = False
    item_ends_secret: bool = False
    returns_secret: bool = False


def find_bypasses(sql: str, secret_name: re.Pattern) -> list[str]:
    """Return a sorted list of the ways the statement bypasses masking, read-only access or a row limit.

    ``renames_secret``: a select item reads a secret-named column, but does not end in a secret name.
    ``filters_on_secret``: a predicate reads a secret-named column, other than in a null check.
    ``selects_into``: the result is written to a table.
    ``closes_wrapper``: an unmatched closing parenthesis would escape a subquery that wraps the statement.
    """
    tokens = [token for token in _TOKEN.findall(sql.lower()) if token] + [";", ""]
    bypasses, stack, depth = set(), [_QueryState(0)], 0

    def finish_select_item(query: _QueryState) -> None:
        if query.item_reads_secret and not query.item_ends_secret:
            bypasses.add("renames_secret")
        query.returns_secret |= query.item_reads_secret
        query.item_reads_secret = False

    for pos, token in enumerate(tokens[:-1]):
        query, before, after = (
            stack[-1],
            tokens[max(pos - 2, 0) : pos],
            tokens[pos + 1 : pos + 4],
        )
        is_secret = (
            token[0] != "'"
            and after[0] not in (".", "(")
            and secret_name.search(token) is not None
        )
        if token == "select" and depth > query.depth:
            stack.append(_QueryState(depth, "items"))
        elif (
            token in _CLAUSES
            and "distinct" not in before[-1:]
            and (depth == query.depth or query.clause == "other")
        ):
            finish_select_item(query)
            query.clause = _CLAUSES[token]
            bypasses |= {"selects_into"} if token == "into" else set()
        elif token in ",;" and depth == query.depth:
            finish_select_item(query)
        elif token == ")" and depth == query.depth:
            finish_select_item(stack.pop())
            if not stack:
                bypasses.add("closes_wrapper")
                stack.append(_QueryState(depth - 1))
            stack[-1].item_reads_secret |= (
                query.returns_secret and stack[-1].clause == "items"
            )
            bypasses |= (
                {"filters_on_secret"}
                if query.returns_secret and stack[-1].clause == "condition"
                else set()
            )
        elif (
            is_secret
            and before != ["count", "("]
            and not " ".join(after).startswith(("is null", "is not null"))
        ):
            query.item_reads_secret |= query.clause == "items"
            bypasses |= {"filters_on_secret"} if query.clause == "condition" else set()
        stack[-1].item_ends_secret = is_secret
        depth += (token == "(") - (token == ")")
    return sorted(bypasses)
