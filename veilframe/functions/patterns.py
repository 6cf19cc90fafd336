"""Unicode-aware Java regex fragments for word characters, digits and whitespace."""

# U+10000 is already in the class, but including it literally makes Java's lookbehind work on code points instead of
# UTF-16 code units, so letters and digits outside the Basic Multilingual Plane also count as word characters.
WORD = "[\\p{L}\\p{N}_\U00010000]"
DIGIT = r"\p{Nd}"
ALNUM = "[A-Za-z0-9]"
SPACE_CHARS = r"\t-\r\x1c-\x20\x85\p{Z}"
SPACE = f"[{SPACE_CHARS}]"

NO_WORD_BEFORE = f"(?<!{WORD})"
NO_WORD_AFTER = f"(?!{WORD})"
WORD_BOUNDARY = f"(?:(?<={WORD})(?!{WORD})|(?<!{WORD})(?={WORD}))"


def word_start(prefix: str) -> str:
    """Build a regex that matches ``prefix`` when it is not preceded by a word character.

    The prefix comes before the lookbehind so the regex engine can skip ahead to it.
    """
    return f"{prefix}(?<!{WORD}{prefix})"
