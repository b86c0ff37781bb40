"""Text features of source code as native column expressions.

The features follow Python's string semantics, because the scores they feed were
defined with Python: lines split like ``str.splitlines``, whitespace is what
``str.strip`` removes, and word characters are Unicode letters, digits and ``_``.
All of it runs inside whole-stage code generation; no Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line boundaries of str.splitlines: \r\n, then \n \r \v \f \x1c \x1d \x1e \x85 U+2028 U+2029.
LINE_BREAK = r"\r\n|[\n\r\x{0B}\x{0C}\x{1C}-\x{1E}\x{85}\x{2028}\x{2029}]"
# Characters str.strip removes: Unicode White_Space plus the separators \x1c-\x1f.
WHITESPACE = r"[\s\x{1C}-\x{1F}]"
NOT_WHITESPACE = r"[^\s\x{1C}-\x{1F}]"
# Characters that Python's \w matches in a str pattern.
WORD = r"[\p{L}\p{N}_]"
NOT_LINE_BREAK = r"[^\n\r\x{0B}\x{0C}\x{1C}-\x{1E}\x{85}\x{2028}\x{2029}]"

# What counts as a utility keyword: these terms, where no word goes on to their left.
# Their first letters are looked for first, which takes less time than looking to the left of every character.
KEYWORD_PATTERN = (r"(?iU)(?=[fghijlpstu])(?<![\p{L}\p{N}_])(?:get|set|to_|from_|format|util|helper|json|str|parse"
                   r"|is_[\p{L}\p{N}_]+|has_[\p{L}\p{N}_]+|len\(|join\(|split\()")


def _text(code: Column | str) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return F.coalesce(c, F.lit(""))


def loc(code: Column | str) -> Column:
    """Number of lines that are not blank after stripping; null code counts as empty."""
    # One match per line that holds a non-whitespace character, from the first such
    # character to the end of the line; line breaks are whitespace. Most text is ASCII, which
    # the range passes over several times faster.
    pattern = "(?U)" + NOT_WHITESPACE + r"[\t\x{20}-\x{7E}]*+" + NOT_LINE_BREAK + "*+"
    return F.regexp_count(_text(code), F.lit(pattern)).cast("long")


def keyword_matches(code: Column | str) -> Column:
    """Non-overlapping, case-insensitive hits of the utility keyword prefixes."""
    return F.regexp_count(_text(code), F.lit(KEYWORD_PATTERN)).cast("long")


def py_strip(text: Column) -> Column:
    """``str.strip()``: removes leading and trailing whitespace."""
    return F.regexp_replace(text, "(?U)\\A" + WHITESPACE + "+|" + WHITESPACE + "+\\z", "")


def py_line_count(text: Column) -> Column:
    """``len(text.splitlines())``."""
    breaks = F.regexp_count(text, F.lit(LINE_BREAK))
    ends_with_break = text.rlike("(?:" + LINE_BREAK + ")\\z")
    return (F.when(text == "", F.lit(0))
            .otherwise(breaks + F.when(ends_with_break, F.lit(0)).otherwise(F.lit(1)))).cast("long")


def one_liner(code: Column | str, loc_col: Column | None = None) -> Column:
    """1 if at most 3 non-blank lines and the stripped text spans at most 3 lines."""
    text = _text(code)
    n = loc(code) if loc_col is None else loc_col
    return F.when((n <= 3) & (py_line_count(py_strip(text)) <= 3), F.lit(1)).otherwise(F.lit(0)).cast("int")


def has_type_annotations(code: Column | str) -> Column:
    """1 if the text has a colon and '->', or a colon, optional whitespace and a word character."""
    text = _text(code)
    colon = text.contains(":")
    arrow = text.contains("->")
    annotated = text.rlike("(?U):" + WHITESPACE + "*" + WORD)
    return F.when(colon & (arrow | annotated), F.lit(1)).otherwise(F.lit(0)).cast("int")


SNIPPET_LIMIT = 1000


def code_snippet(code: Column | str, limit: int = SNIPPET_LIMIT) -> Column:
    """The first ``limit`` characters, followed by '...' only when text was cut."""
    text = _text(code)
    return F.when(F.length(text) > limit, F.concat(F.substring(text, 1, limit), F.lit("..."))).otherwise(text)


def text_features(code: Column | str) -> dict[str, Column]:
    """The four text features by output name."""
    n = loc(code)
    return {
        "loc": n,
        "keyword_matches": keyword_matches(code),
        "one_liner": one_liner(code, n),
        "has_type_annotations": has_type_annotations(code),
    }
