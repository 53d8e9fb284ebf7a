"""Column expressions for JSON-lines text.

All of these are built-in Spark expressions, so they stay inside whole-stage code
generation and run on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType


def strip_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return (files written with CRLF endings)."""
    return F.regexp_replace(line, r"\r\z", "")


def is_blank(line: Column) -> Column:
    """True for an empty line or one holding only white space."""
    return line.rlike(r"\A\s*\z")


def is_json_object(line: Column) -> Column:
    """True when the line, trimmed, is one complete JSON object.

    In brackets, the line is an array of one element only if nothing follows the object; a
    parser that reads the line itself stops behind the first value. A line with a bracket of its own
    could close that array early: then a further element behind the line doesn't count.
    """
    def elements(end: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), line, F.lit(end)))

    alone = (elements("]") == 1) & (~F.contains(line, F.lit("]")) | (elements(",0]") == 2))
    return F.coalesce(line.rlike(r"\A\s*\{") & alone, F.lit(False))


def _names_within(kind: DataType) -> set[str]:
    if isinstance(kind, ArrayType):
        return _names_within(kind.elementType)
    return {n for f in kind for n in (f.name, *_names_within(f.dataType))} if isinstance(kind, StructType) else set()


def quote_numbers(line: Column, schema: StructType) -> Column:
    """Put numbers of string fields in quotes, so that parsing keeps them as written.

    Only numbers that a parser would write differently are touched: with an exponent, a
    fraction that ends in 0, or many digits. In valid JSON a quoted name before a colon is a key.
    """
    nested = {n for f in schema for n in _names_within(f.dataType)}
    names = [re.escape(f.name) for f in schema if isinstance(f.dataType, StringType) and f.name not in nested]
    if not names:
        return line
    number = r"(-?[0-9]+(?:\.[0-9]+)?[eE][+-]?[0-9]+|-?[0-9]+\.[0-9]*0|-?[0-9.]{16,})"
    pattern = rf'("(?:{"|".join(names)})"\s*:\s*){number}(?=\s*[,}}])'
    return F.when(line.rlike(rf":\s*{number}\s*[,}}]"), F.regexp_replace(line, pattern, r'$1"$2"')).otherwise(line)


def parse_object(line: Column, schema: StructType | str) -> Column:
    """Parse a line into a struct; lines that are not JSON objects give null.

    String fields receive the JSON text of non-string values as written (numbers stay
    ``1.10`` or ``1e3``), which keeps dirty values recoverable downstream.
    """
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return F.when(is_json_object(line), F.from_json(quote_numbers(line, schema), schema))
