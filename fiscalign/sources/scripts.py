"""List SQL scripts and split them on semicolons, since Spark executes one statement at a time."""

from __future__ import annotations

import re
from collections.abc import Collection

from fiscalign.sources.files import SharedPath

_SQL_TOKEN = re.compile(
    r"""
      (?P<blank> \s+ | --[^\r\n]* )
    | (?P<comment> /\* )
    | (?P<end> ; )
    | [rR]'[^']*' | [rR]"[^"]*"
    | '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*`
    | \w+ | .
    """,
    re.VERBOSE | re.DOTALL,
)
_BLOCK_COMMENT_DELIMITER = re.compile(r"/\*|\*/")


def list_scripts(folder: SharedPath, exclude: Collection[str] = ()) -> list[SharedPath]:
    """List the ``.sql`` files directly in ``folder``, sorted by name, skipping those named in ``exclude``."""
    if not folder.exists():
        raise FileNotFoundError(f"no script folder at {folder}")
    scripts = (
        folder / name
        for name in folder.children()
        if name.endswith(".sql") and name not in exclude
    )
    return [script for script in scripts if script.is_file()]


def split_statements(sql: str) -> list[str]:
    """Split a SQL script into non-empty statements, ignoring semicolons inside comments or quotes."""
    statements = []
    start, position, has_code = 0, 0, False
    while token := _SQL_TOKEN.match(sql, position):
        position = (
            _find_comment_end(sql, position)
            if token.lastgroup == "comment"
            else token.end()
        )
        has_code = has_code or token.lastgroup is None
        if token.lastgroup == "end":
            if has_code:
                statements.append(sql[start : token.start()].strip())
            start, has_code = position, False
    return [*statements, sql[start:].strip()] if has_code else statements


def _find_comment_end(sql: str, position: int) -> int:
    """Return the end offset of the block comment at ``position``. Spark SQL allows nested block comments."""
    depth = 0
    for delimiter in _BLOCK_COMMENT_DELIMITER.finditer(sql, position):
        depth += 1 if delimiter.group() == "/*" else -1
        if depth == 0:
            return delimiter.end()
    raise ValueError("a block comment is never closed")
