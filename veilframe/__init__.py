"""Inspect, redact and share tables containing personal data and secrets, at any scale."""

from veilframe.functions.json_documents import redact_json
from veilframe.functions.rules import KINDS, RULES, rules_of
from veilframe.functions.text import redact_text
from veilframe.functions.values import redact_typed_json
from veilframe.inspector import Inspector, Reply, StatementFailed
from veilframe.operators.redaction import mask_secret_columns, redact_if, redact_table
from veilframe.plans.guarded import NotAQuery, UnsafeStatement
from veilframe.session import build_session
from veilframe.sources.databases import ForeignKey, ParquetFolder, SparkCatalog

__all__ = [
    "KINDS",
    "RULES",
    "ForeignKey",
    "Inspector",
    "NotAQuery",
    "ParquetFolder",
    "Reply",
    "SparkCatalog",
    "StatementFailed",
    "UnsafeStatement",
    "build_session",
    "mask_secret_columns",
    "redact_if",
    "redact_json",
    "redact_table",
    "redact_text",
    "redact_typed_json",
    "rules_of",
]
