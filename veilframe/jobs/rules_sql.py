"""DuckDB SQL for the redaction rules and the read-only check, implemented independently of the Spark expressions.

DuckDB regexes do not support lookarounds. Rules that only need a lookbehind capture the prefix and restore it in the
replacement. Rules that also need a lookahead first insert sentinel control characters at every possible match boundary.
"""

from typing import NamedTuple

WORD_CHARS = r"\pL\pN_"
SPACE_CHARS = r"\t-\r\x1c-\x20\x85\pZ"
SECRET_NAME_PATTERN = (
    "(?:password|passwd|pwd|secret|token|credential|(?:api|access|private)[_-]?key)"
)

_NO_WORD = f"^|[^{WORD_CHARS}]"
_OPENS = "chr(1)"
_HIT = "chr(2)"
_CLOSES = "chr(3)"
_PHONE_SEPARATOR = f"~[{SPACE_CHARS}.-]"
_DIGIT = r"(?:~\p{Nd})"
_DOMAIN_LABEL = "~[[:alnum:]]+(?:~-+~[[:alnum:]]+)*"


class SqlRule(NamedTuple):
    """A redaction rule that matches the ``body`` pattern after the ``before`` prefix pattern.

    If ``edges`` is set, the match must instead be bounded on both sides by characters outside that character class
    or by the ends of the string, and ``~`` in ``body`` skips any boundary sentinels.
    """

    kind: str
    body: str
    before: str = ""
    edges: str = ""

    def flagged(self, expr: str) -> str:
        """Build a SQL expression that replaces each match with a sentinel control character."""
        expr = rf"regexp_replace({self._signed(expr)}, '{self._pattern}', '\1' || {_HIT}, 'g')"
        return self._unsigned(expr)

    def applied(self, expr: str) -> str:
        return f"replace({self.flagged(expr)}, {_HIT}, '[REDACTED:{self.kind}]')"

    def found(self, expr: str) -> str:
        return f"[{self._unsigned('hit')} FOR hit IN regexp_extract_all({self._signed(expr)}, '{self._pattern}', 2)]"

    def counted(self, expr: str) -> str:
        return f"coalesce(len({self.found(expr)}), 0)"

    @property
    def _pattern(self) -> str:
        if not self.edges:
            return f"({self.before})({self.body})"
        return r"()\x01(~{})\x01?\x03".format(self.body).replace("~", r"[\x01\x03]*")

    def _signed(self, expr: str) -> str:
        if self.edges == WORD_CHARS:
            boundary = f"{_CLOSES} || {_OPENS}"
            return rf"regexp_replace({expr}, '[{WORD_CHARS}]+', {boundary} || '\0' || {boundary}, 'g')"
        if self.edges:
            delimited_expr = rf"regexp_replace({expr}, '[^{self.edges}]', {_CLOSES} || '\0' || {_OPENS}, 'g')"
            return f"({_OPENS} || {delimited_expr} || {_CLOSES})"
        return expr

    def _unsigned(self, expr: str) -> str:
        return f"translate({expr}, {_OPENS} || {_CLOSES}, '')" if self.edges else expr


SQL_RULES = (
    SqlRule(
        "private_key",
        "-----BEGIN[A-Z0-9 ]*PRIVATE KEY-----(?s:.*?)-----END[A-Z0-9 ]*PRIVATE KEY-----",
    ),
    SqlRule("jwt", r"(?:eyJ[\w-]+\.){2}[\w-]+", _NO_WORD),
    SqlRule("anthropic_key", r"sk-ant-[\w-]{20,}", _NO_WORD),
    SqlRule("openai_key", "sk-(?:proj-)?[[:alnum:]]{20,}", _NO_WORD),
    SqlRule("stripe_key", "[spr]k_(?:live|test)_[[:alnum:]]{20,}", _NO_WORD),
    SqlRule("github_token", "gh[pousr]_[[:alnum:]]{36,}", _NO_WORD),
    SqlRule("slack_token", "xox[bpars]-[[:alnum:]-]{20,}", _NO_WORD),
    SqlRule("aws_access_key", "AKIA[A-Z0-9]{16}", edges=WORD_CHARS),
    SqlRule("google_api_key", r"AIza(?:~[\w-]){35}", edges=WORD_CHARS),
    SqlRule("google_oauth", r"ya29\.[\w.-]{20,}", _NO_WORD),
    SqlRule(
        "secret",
        f"[^{SPACE_CHARS}\"'',;]{{6,}}",
        f"(?i:{SECRET_NAME_PATTERN})[{WORD_CHARS}]*[{SPACE_CHARS}]*[:=][{SPACE_CHARS}]*[\"'']?",
    ),
    SqlRule(
        "bearer_token",
        rf"(?i:bearer|token)[{SPACE_CHARS}]+[\w.~+/-]{{20,}}={{0,2}}",
        _NO_WORD,
    ),
    SqlRule(
        "credit_card", rf"(?:{_DIGIT}~[ -]*){{12}}{_DIGIT}{{1,7}}", edges=WORD_CHARS
    ),
    SqlRule("ssn", f"{_DIGIT}{{3}}~-{_DIGIT}{{2}}~-{_DIGIT}{{4}}", edges=WORD_CHARS),
    SqlRule(
        "email",
        rf"(?:[\w.%+-]~)+@{_DOMAIN_LABEL}(?:~\.{_DOMAIN_LABEL})+",
        edges=WORD_CHARS,
    ),
    SqlRule(
        "phone",
        rf"\+{_DIGIT}{{1,3}}{_PHONE_SEPARATOR}?~\(?{_DIGIT}{{2,5}}~\)?(?:{_PHONE_SEPARATOR}?{_DIGIT}{{2,5}}){{1,3}}",
        edges="[:alnum:]",
    ),
    SqlRule(
        "phone",
        rf"\(?{_DIGIT}{{3}}~\)?{_PHONE_SEPARATOR}{_DIGIT}{{3}}{_PHONE_SEPARATOR}{_DIGIT}{{4}}",
        edges="[:alnum:]",
    ),
    SqlRule("ipv4", rf"{_DIGIT}{{1,3}}(?:~\.{_DIGIT}{{1,3}}){{3}}", edges=WORD_CHARS),
    SqlRule("ipv6", "[[:xdigit:]]{0,4}(?::[[:xdigit:]]{0,4}){2,}", edges="[:alnum:]:"),
)
KINDS = list(dict.fromkeys(rule.kind for rule in SQL_RULES))
VENDOR_RULES = SQL_RULES[2:10]

_FORBIDDEN_KEYWORDS = (
    "ALTER ANALYZE BEGIN CALL CLUSTER COMMENT COMMIT COPY CREATE DEALLOCATE DELETE DISCARD DO DROP EXECUTE GRANT "
    "INSERT LISTEN LOCK MERGE NOTIFY PREPARE REFRESH REINDEX RELEASE RENAME REPLACE RESET REVOKE ROLLBACK SAVEPOINT "
    "SET START TRUNCATE UNLISTEN UPDATE VACUUM"
)


def rules_of(*kinds: str) -> tuple[SqlRule, ...]:
    return tuple(rule for rule in SQL_RULES if rule.kind in kinds)


def redacted(expr: str, rules: tuple[SqlRule, ...] = SQL_RULES) -> str:
    for rule in rules:
        expr = rule.applied(expr)
    return expr


def redacted_columns(*column_names: str) -> str:
    return ", ".join(f"{redacted(name)} AS {name}" for name in column_names)


def masked_text(expr: str) -> str:
    return f"if({expr} <> '', '[REDACTED:secret]', {expr})"


def masked_value(expr: str) -> str:
    return f"if({expr} IS NULL, NULL, '[REDACTED:secret]')"


def markers(expr: str) -> str:
    return rf"regexp_extract_all({expr}, '\[REDACTED:({'|'.join(KINDS)})\]', 1)"


def is_secret_name_sql(name_expr: str) -> str:
    return f"regexp_matches({name_expr}, '{SECRET_NAME_PATTERN}', 'i')"


def normalized(expr: str) -> str:
    without_comments = rf"regexp_replace(regexp_replace({expr}, '/\*.*?\*/', ' ', 'gs'), '--[^\n]*', ' ', 'g')"
    return (
        f"trim(regexp_replace({without_comments}, '[{SPACE_CHARS}]+', ' ', 'g'), ' ')"
    )


def classify_statements_sql(source: str, statement_expr: str = "sql_text") -> str:
    """Build a subquery that adds ``normalized``, ``lead_keyword``, ``forbidden`` and ``reason`` to the source rows."""
    return f"""(
    SELECT *, CASE
        WHEN len(pieces) = 0 THEN 'empty'
        WHEN len(pieces) > 1 THEN 'multiple_statements'
        WHEN lead_keyword NOT IN ('SELECT', 'WITH', 'EXPLAIN', 'SHOW', 'TABLE', 'VALUES') THEN 'bad_lead'
        WHEN len(forbidden) > 0 THEN 'forbidden_keyword'
    END AS reason
    FROM (
        SELECT *,
            [trim(piece) FOR piece IN string_split(coalesce(normalized, ''), ';') IF trim(piece) <> ''] AS pieces,
            upper(split_part(pieces[1], ' ', 1)) AS lead_keyword,
            list_sort(list_intersect(
                regexp_extract_all(upper(coalesce(normalized, '')), '[{WORD_CHARS}]+'), string_split('{_FORBIDDEN_KEYWORDS}', ' ')
            )) AS forbidden
        FROM (SELECT *, {normalized(statement_expr)} AS normalized FROM {source})
    )
)"""
