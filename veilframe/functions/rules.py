"""Definitions of sensitive data: secret keywords and the ordered chain of redaction rules.

The rules favor false positives over false negatives. Each rule runs on the output of the previous one, so order
matters. Every pattern runs in linear time and constant stack space, so that a single malicious value cannot stall or
fail a task.
"""

import re
from dataclasses import dataclass

from veilframe.functions.patterns import (
    ALNUM,
    DIGIT,
    NO_WORD_AFTER,
    NO_WORD_BEFORE,
    SPACE,
    SPACE_CHARS,
    WORD,
    WORD_BOUNDARY,
    word_start,
)

# Keywords that mark a column, JSON key or variable name as secret, matched as case-insensitive substrings.
SECRET_WORDS = (
    "password|passwd|pwd|secret|token|credential|(?:api|access|private)[_-]?key"
)
SECRET_NAME_REGEX = re.compile(SECRET_WORDS, re.IGNORECASE)
SECRET_NAME_PATTERN = f"(?iu:{SECRET_WORDS})"
# Matches from a name's last secret keyword to its end. The first-letter lookahead avoids trying every keyword.
SECRET_NAME_END = (
    f"(?=(?iu:[pstca])){SECRET_NAME_PATTERN}(?:(?!{SECRET_NAME_PATTERN}){WORD})*+"
)

MARKER_PREFIX = "[REDACTED:"


def redaction_marker(kind: str) -> str:
    """Return the placeholder for a redacted value of the given kind."""
    return f"{MARKER_PREFIX}{kind}]"


SECRET_MARKER = redaction_marker("secret")


@dataclass(frozen=True)
class Prefilter:
    """A cheap check with no false negatives: one of the ``first`` characters, followed by ``rest``.

    ``needle`` is a literal substring of every prefilter match, and is even cheaper to search for.
    """

    first: str
    rest: str
    needle: str = ""

    @property
    def pattern(self) -> str:
        return f"[{self.first}]{self.rest}"


@dataclass(frozen=True)
class Rule:
    """A rule that replaces matches of ``pattern`` with the marker for ``kind``.

    If ``keeps_lead`` is set, capture group 1 is leading context and is preserved.
    """

    kind: str
    pattern: str
    screen: Prefilter
    keeps_lead: bool = False

    @property
    def replacement(self) -> str:
        return ("$1" if self.keeps_lead else "") + redaction_marker(self.kind)


_PEM_LABEL = "[A-Z0-9 ]*PRIVATE KEY-----"
_URL_SAFE = "[A-Za-z0-9_-]"
_VALUE_CHAR = f"[^{SPACE_CHARS}\"',;]"
_BEARER_CHAR = "[A-Za-z0-9._~+/-]"
_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN = (
    rf"{ALNUM}[A-Za-z0-9-]*+(?<!-)\.{ALNUM}(?:(?!-\.|\.[.-])[A-Za-z0-9.-])*(?<={ALNUM})"
)
_PHONE_SEPARATOR = f"[{SPACE_CHARS}.-]"
_HEXTET = "[0-9A-Fa-f]{0,4}+"

# Only try the first BEGIN header after the previous match: if it has no END footer, no later header has one.
PRIVATE_KEYS = (
    Rule(
        "private_key",
        rf"(?s)\G(?>(.*?)-----BEGIN{_PEM_LABEL}).*?-----END{_PEM_LABEL}",
        Prefilter(r"\-", "----BEGIN", needle="-----BEGIN"),
        keeps_lead=True,
    ),
)

# Only try the first candidate start in a run of token characters: later ones would have the same outcome.
JWTS = (
    Rule(
        "jwt",
        rf"(?<!{_URL_SAFE})(?>({_URL_SAFE}*?){word_start('eyJ')}){_URL_SAFE}++\.eyJ{_URL_SAFE}++\.{_URL_SAFE}++",
        Prefilter(".", "eyJ", needle=".eyJ"),
        keeps_lead=True,
    ),
)

# Vendor API keys, identified by their documented prefixes and lengths.
_LONG_TOKEN_PREFILTER = Prefilter(r"\-_.A", "[A-Za-z0-9._-]{19}")
VENDOR_KEYS = (
    Rule(
        "anthropic_key",
        word_start("sk-ant-") + _URL_SAFE + "{20,}",
        _LONG_TOKEN_PREFILTER,
    ),
    Rule(
        "openai_key",
        word_start("sk-") + "(?:proj-)?" + ALNUM + "{20,}",
        _LONG_TOKEN_PREFILTER,
    ),
    Rule(
        "stripe_key",
        word_start("[spr]k_(?:live|test)_") + ALNUM + "{20,}",
        _LONG_TOKEN_PREFILTER,
    ),
    Rule(
        "github_token",
        word_start("gh[pousr]_") + ALNUM + "{36,}",
        _LONG_TOKEN_PREFILTER,
    ),
    Rule(
        "slack_token",
        word_start("xox[bpars]-") + "[A-Za-z0-9-]{20,}",
        _LONG_TOKEN_PREFILTER,
    ),
    Rule(
        "aws_access_key",
        word_start("AKIA") + "[A-Z0-9]{16}" + NO_WORD_AFTER,
        _LONG_TOKEN_PREFILTER,
    ),
    Rule(
        "google_api_key",
        word_start("AIza") + _URL_SAFE + "{35}" + WORD_BOUNDARY,
        _LONG_TOKEN_PREFILTER,
    ),
    Rule(
        "google_oauth",
        word_start(r"ya29\.") + "[A-Za-z0-9._-]{20,}",
        _LONG_TOKEN_PREFILTER,
    ),
)

# The variable name is preserved, so the match can start at its last secret keyword.
SECRET_ASSIGNMENTS = (
    Rule(
        "secret",
        f"({SECRET_NAME_END}{SPACE}*+[:=]{SPACE}*+[\"']?){_VALUE_CHAR}{{6,}}+",
        Prefilter(":=", f"{SPACE}*+[\"']?{_VALUE_CHAR}{{6}}"),
        keeps_lead=True,
    ),
)

BEARER_TOKENS = (
    Rule(
        "bearer_token",
        f"(?=[BbTt]){NO_WORD_BEFORE}(?iu:bearer|token){SPACE}++{_BEARER_CHAR}{{20,}}={{0,2}}",
        Prefilter("BbKk\N{KELVIN SIGN}", f"(?i:earer|en){SPACE}++{_BEARER_CHAR}{{20}}"),
    ),
)

CARD_NUMBERS = (
    Rule(
        "credit_card",
        f"{word_start(DIGIT)}(?:[ -]*+{DIGIT}){{12}}{DIGIT}{{0,6}}+{NO_WORD_AFTER}",
        Prefilter(DIGIT, f"(?:[ -]*+{DIGIT}){{12}}"),
    ),
)

SSNS = (
    Rule(
        "ssn",
        f"{word_start(DIGIT)}{DIGIT}{{2}}-{DIGIT}{{2}}-{DIGIT}{{4}}{NO_WORD_AFTER}",
        Prefilter(r"\-", f"{DIGIT}{{2}}-{DIGIT}{{4}}", needle="-"),
    ),
)

# Try each run of local-part characters only once, from its first word boundary.
EMAILS = (
    Rule(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR}))(?={_LOCAL_PART_CHAR}++@)(?>({_LOCAL_PART_CHAR}*?){WORD_BOUNDARY})"
        f"{_LOCAL_PART_CHAR}++@{_DOMAIN}{NO_WORD_AFTER}",
        Prefilter("@", ALNUM, needle="@"),
        keeps_lead=True,
    ),
)

# International numbers, then US numbers.
PHONES = (
    Rule(
        "phone",
        rf"\+(?<!{ALNUM}\+){DIGIT}{{1,3}}{_PHONE_SEPARATOR}?\(?{DIGIT}{{2,5}}\)?(?:{_PHONE_SEPARATOR}?{DIGIT}{{2,5}}){{1,3}}(?!{ALNUM})",
        Prefilter("+", DIGIT, needle="+"),
    ),
    Rule(
        "phone",
        rf"(?=[({DIGIT}])(?<!{ALNUM})\(?{DIGIT}{{3}}\)?{_PHONE_SEPARATOR}{DIGIT}{{3}}{_PHONE_SEPARATOR}{DIGIT}{{4}}(?!{ALNUM})",
        Prefilter(DIGIT, f"{DIGIT}{{2}}{_PHONE_SEPARATOR}{DIGIT}{{4}}"),
    ),
)

IP_ADDRESSES = (
    Rule(
        "ipv4",
        rf"{word_start(DIGIT)}{DIGIT}{{0,2}}+(?:\.{DIGIT}{{1,3}}+){{3}}{NO_WORD_AFTER}",
        Prefilter(".", rf"{DIGIT}{{1,3}}\.{DIGIT}", needle="."),
    ),
    Rule(
        "ipv6",
        f"(?<![A-Za-z0-9:])(?:{_HEXTET}:){{2,}}+{_HEXTET}(?![A-Za-z0-9:])",
        Prefilter(":", f"{_HEXTET}:", needle=":"),
    ),
)

RULES = (
    *PRIVATE_KEYS,
    *JWTS,
    *VENDOR_KEYS,
    *SECRET_ASSIGNMENTS,
    *BEARER_TOKENS,
    *CARD_NUMBERS,
    *SSNS,
    *EMAILS,
    *PHONES,
    *IP_ADDRESSES,
)
KINDS = tuple(dict.fromkeys(rule.kind for rule in RULES))


def rules_of(*kinds: str) -> tuple[Rule, ...]:
    """Return the rules for the given kinds, in the order they are applied."""
    if unknown := sorted(set(kinds) - set(KINDS)):
        raise ValueError(f"Unknown kinds {unknown}; choose from {list(KINDS)}")
    return tuple(rule for rule in RULES if rule.kind in kinds)
