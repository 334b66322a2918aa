"""Run a user-supplied SQL script in a single Spark session."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

# String literals, quoted identifiers, line comments, block comment openers, words and symbols.
_TOKEN = re.compile(
    r"""[rR]'[^']*'|[rR]"[^"]*"|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
    r"""|--(?:\\\n|[^\r\n])*|/\*|\w+|\S""",
    re.DOTALL,
)
_COMMENT_DELIMITER = re.compile(r"/\*|\*/")


@dataclass(frozen=True)
class Statement:
    """A SQL statement and its starting line number in the script."""

    line: int
    text: str


class ScriptError(RuntimeError):
    """Raised when a script is empty or a statement fails. Subsequent statements are not run."""


def _tokenize(script: str) -> Iterator[re.Match]:
    """Yield non-comment tokens. An unterminated block comment is kept for Spark to reject."""
    position = 0
    while token := _TOKEN.search(script, position):
        position = token.end()
        depth = int(token[0] == "/*")
        while depth and (delimiter := _COMMENT_DELIMITER.search(script, position)):
            position = delimiter.end()
            depth = depth + (1 if delimiter[0] == "/*" else -1)
        if depth:
            position = len(script)
        if depth or not token[0].startswith(("--", "/*")):
            yield token


def split_statements(script: str) -> list[Statement]:
    """Split a script on semicolons outside quotes and comments, skipping empty statements."""
    spans, start = [], None
    for token in _tokenize(script):
        if token[0] != ";" and start is None:
            start = token.start()
        elif token[0] == ";" and start is not None:
            spans.append((start, token.start()))
            start = None
    if start is not None:
        spans.append((start, len(script)))
    return [
        Statement(script.count("\n", 0, lo) + 1, script[lo:hi].rstrip())
        for lo, hi in spans
    ]


def run_script(
    spark: SparkSession, script: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run the statements sequentially in one session and return the last result.

    ``:name`` markers are bound from ``parameters``. A final query is analyzed and returned without
    being executed. Earlier queries are fully executed, so they can be used as assertions.
    """
    statements = split_statements(script)
    if not statements:
        raise ScriptError("the script holds no statement")
    for number, statement in enumerate(statements, 1):
        try:
            result = spark.sql(statement.text, dict(parameters or {}))
            if number < len(statements) and not result.isLocal():
                result.write.format("noop").mode("overwrite").save()
        except (PySparkException, Py4JJavaError) as error:
            location = f"statement {number} on line {statement.line}"
            raise ScriptError(
                f"{location} failed:\n{statement.text}\n{error}"
            ) from error
    return result
