"""Strict validation and parsing of individual CSV lines.

Spark's CSV parser tolerates stray quotes, missing fields and extra decimal places. Landed files are
validated more strictly, so that a malformed line is quarantined instead of silently coerced.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from cohortlab.functions.text import null_if_empty

# A field either contains no quotes or is fully quoted with inner quotes doubled. The quantifiers are
# possessive, so matching takes linear time and cannot overflow the stack on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Accepted formats for each type.
INTEGER_PATTERN = r"-?[0-9]+"
ID_PATTERN = r"[0-9]{1,18}"
MONEY_PATTERN = r"-?[0-9]+(?:\.[0-9]{1,2})?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def header_line(schema: StructType) -> str:
    return ",".join(schema.names)


def is_valid_record(line: Column, n_fields: int) -> Column:
    """Check that the line is one correctly quoted record with exactly ``n_fields`` fields. False for null."""
    return F.coalesce(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{n_fields - 1}}}\z"),
        F.lit(False),
    )


def split_record(line: Column) -> Column:
    """Split a valid record into fields, preserving their quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape inner ones. Return null for an empty field."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return null_if_empty(F.when(field.startswith('"'), unescaped).otherwise(field))


def parse_value(
    text: Column, data_type: DataType, integer_pattern: str = INTEGER_PATTERN
) -> Column:
    """Cast a field's text to ``data_type``. Return null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return text
    pattern = {"date": DATE_PATTERN, "decimal": MONEY_PATTERN}.get(
        data_type.typeName(), integer_pattern
    )
    return F.when(
        text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type.simpleString())
    )
