"""Unoptimized pure-Python reference implementation used to verify the Spark expressions."""

import json
import re
from decimal import Decimal

from veilframe.functions.statements import FORBIDDEN_KEYWORDS, READ_ONLY_LEAD_KEYWORDS

SECRET_NAME_PATTERN = (
    "(?i:password|passwd|pwd|secret|token|credential|(?:api|access|private)[_-]?key)"
)
SECRET_MARKER = "[REDACTED:secret]"

# Regex for each kind of sensitive value, in the order the rules are applied. Not optimized for speed.
RULE_PATTERNS = [
    (
        "private_key",
        r"(?s)-----BEGIN[A-Z0-9 ]*PRIVATE KEY-----.*?-----END[A-Z0-9 ]*PRIVATE KEY-----",
    ),
    ("jwt", r"\b(?:eyJ[A-Za-z0-9_-]+\.){2}[A-Za-z0-9_-]+"),
    ("anthropic_key", r"\bsk-ant-[A-Za-z0-9_-]{20,}"),
    ("openai_key", r"\bsk-(?:proj-)?[A-Za-z0-9]{20,}"),
    ("stripe_key", r"\b[spr]k_(?:live|test)_[A-Za-z0-9]{20,}"),
    ("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    ("slack_token", r"\bxox[bpars]-[A-Za-z0-9-]{20,}"),
    ("aws_access_key", r"\bAKIA[A-Z0-9]{16}\b"),
    ("google_api_key", r"\bAIza[A-Za-z0-9_-]{35}\b"),
    ("google_oauth", r"\bya29\.[A-Za-z0-9._-]{20,}"),
    (
        "secret",
        rf"(?P<name>\b\w*{SECRET_NAME_PATTERN}\w*\s*[:=]\s*['\"]?)[^\s'\",;]{{6,}}",
    ),
    ("bearer_token", r"\b(?i:bearer|token)\s+[A-Za-z0-9._~+/-]{20,}={0,2}"),
    ("credit_card", r"\b\d(?:[ -]*\d){12,18}?\b"),
    ("ssn", r"\b\d{3}-\d{2}-\d{4}\b"),
    (
        "email",
        r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9]+(?:-+[A-Za-z0-9]+)*(?:\.[A-Za-z0-9]+(?:-+[A-Za-z0-9]+)*)+\b",
    ),
    (
        "phone",
        r"(?<![A-Za-z0-9])\+\d{1,3}[\s.-]?\(?\d{2,5}\)?(?:[\s.-]?\d{2,5}){1,3}(?![A-Za-z0-9])",
    ),
    ("phone", r"(?<![A-Za-z0-9])\(?\d{3}\)?[\s.-]\d{3}[\s.-]\d{4}(?![A-Za-z0-9])"),
    ("ipv4", r"\b\d{1,3}(?:\.\d{1,3}){3}\b"),
    (
        "ipv6",
        r"(?<![A-Za-z0-9:])[0-9a-fA-F]{0,4}(?::[0-9a-fA-F]{0,4}){2,}(?![A-Za-z0-9:])",
    ),
]
COMPILED_RULES = [(kind, re.compile(pattern)) for kind, pattern in RULE_PATTERNS]


def redact_with_counts(text, rules=COMPILED_RULES):
    total_matches = 0
    for kind, pattern in rules if text is not None else ():
        text, match_count = pattern.subn(
            (r"\g<name>" if pattern.groups else "") + f"[REDACTED:{kind}]", text
        )
        total_matches += match_count
    return text, total_matches


def redact(text):
    return redact_with_counts(text)[0]


NOT_JSON = object()


def decode(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return NOT_JSON


def redact_document(value, field_name=""):
    match value:
        case dict():
            return {key: redact_document(member, key) for key, member in value.items()}
        case list():
            return [redact_document(element) for element in value]
        case None | "":
            return value
        case _ if re.search(SECRET_NAME_PATTERN, field_name):
            return SECRET_MARKER
    return redact(value) if isinstance(value, str) else value


def walk_json(value, path=()):
    """Yield ``(path, value)`` for every JSON node. Path segments are object keys, or None for array elements."""
    yield path, value
    if isinstance(value, (dict, list)):
        for segment, child in (
            value.items()
            if isinstance(value, dict)
            else ((None, element) for element in value)
        ):
            yield from walk_json(child, (*path, segment))


def normalize(sql):
    stripped, rest = "", sql
    while "*/" in rest.partition("/*")[2]:
        before, _, after = rest.partition("/*")
        stripped, rest = stripped + before + " ", after.partition("*/")[2]
    lines = [line.partition("--")[0] for line in (stripped + rest).split("\n")]
    return " ".join(word for line in lines for word in line.split())


def classify_statement(sql):
    """Check that the SQL is a single read-only statement and return ``(reason, lead_keyword, forbidden)``."""
    text = normalize(sql or "").upper()
    statements = [
        statement.split() for statement in text.split(";") if statement.split()
    ]
    lead_keyword = statements[0][0] if statements else None
    forbidden = [
        keyword
        for keyword in sorted(FORBIDDEN_KEYWORDS)
        if keyword in re.split(r"\W", text)
    ]
    failures = {
        "empty": not statements,
        "multiple_statements": len(statements) > 1,
        "bad_lead": lead_keyword not in READ_ONLY_LEAD_KEYWORDS,
        "forbidden_keyword": forbidden,
    }
    return (
        next((reason for reason, failed in failures.items() if failed), None),
        lead_keyword,
        forbidden,
    )


def mask_quoted_text(sql):
    pattern = r"""'[^']*'|"[^"]*"|/\*.*?\*/|--[^\n]*"""
    return re.sub(
        pattern,
        lambda match: " ? " if match[0][0] in "'\"" else " ",
        sql,
        flags=re.DOTALL,
    )


def validate_call(tool, arguments):
    """Validate a tool call and return ``(outcome, reason, schema_name, table_name, row_limit)``."""
    required_arg = dict(
        list_tables=None,
        describe_schema="table",
        sample_rows="table",
        safe_select="sql",
        explain="sql",
    )
    parsed = decode(arguments)
    if tool not in required_arg:
        return "unknown_tool", None, None, None, None
    if not isinstance(parsed, dict) or (
        required_arg[tool] and not isinstance(parsed.get(required_arg[tool]), str)
    ):
        return "bad_arguments", None, None, None, None
    limit = parsed.get("limit", 10) if tool == "sample_rows" else 0
    if type(limit) is not int or limit < 0:
        return "bad_arguments", None, None, None, None
    if required_arg[tool] == "table":
        name_parts = ("public", *parsed["table"].split(".", 1))[-2:]
        if re.search(r"\W", "".join(name_parts)):
            return "invalid_identifier", None, None, None, None
        return (
            "accepted",
            None,
            *name_parts,
            min(limit, 100) if tool == "sample_rows" else None,
        )
    reason = (
        classify_statement(parsed["sql"])[0] if required_arg[tool] == "sql" else None
    )
    return "rejected" if reason else "accepted", reason, None, None, None
