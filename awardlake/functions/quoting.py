"""Quoting and escaping for Spark SQL identifiers and string literals."""

import re

# Control characters, quotes and backslashes, and the dollar sign that starts a SQL variable.
_NEEDS_ESCAPE = re.compile(r"[\x00-\x1f'\\$]")


def literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def identifier(*parts: str) -> str:
    """Return a quoted SQL identifier, such as a column name or a database-qualified table name."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
