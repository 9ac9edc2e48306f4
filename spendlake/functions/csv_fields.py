"""Strict CSV parsing. Malformed input returns null instead of raising an error.

Spark's CSV reader repairs stray quotes and its casts accept `2024-1-5` or ` 1e3`. In billing data
these indicate corruption, so the format is validated before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlake.schemas import AMOUNT, DATE

# Quotes must enclose the whole field, and embedded quotes are escaped by doubling. Possessive
# quantifiers keep matching linear-time on long or malformed lines.
_QUOTED_FIELD = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"(?![^,])'
_VALID_QUOTING = rf'\A[^"]*+(?:{_QUOTED_FIELD}[^"]*+)*+\z'

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_PLAIN_NUMBER = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def remove_suffix(text: Column, suffix: str) -> Column:
    return F.when(
        text.endswith(suffix), F.left(text, F.length(text) - len(suffix))
    ).otherwise(text)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, dropping embedded commas; null if quoting is invalid."""
    unquoted = F.when(~line.contains('"'), line).when(
        line.rlike(_VALID_QUOTING), _unquote_line(line)
    )
    return F.split(unquoted, ",")


def split_quoted_fields(line: Column) -> Column:
    """Split a line into unquoted fields, preserving their content; null if quoting is invalid."""

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.regexp_replace(inner, '""', '"')
        ).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f'({_QUOTED_FIELD}|[^",]*+),')
    )
    return F.when(line.rlike(_VALID_QUOTING), F.transform(fields, unquote))


def _unquote_line(line: Column) -> Column:
    """Unquote a well-formed line and drop embedded commas, so all remaining commas are delimiters.

    After splitting on quotes, odd-indexed tokens are inside a quoted field, and an empty token
    between two of them represents an escaped quote.
    """

    def decode_token(token: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.replace(token, F.lit(",")))
            .when((index > 0) & (token == ""), '"')
            .otherwise(token)
        )

    return F.array_join(
        F.transform(F.split(remove_suffix(line, '"'), '"'), decode_token), ""
    )


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null if it is invalid."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast(DATE))


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal, rounded half away from zero to cents; null if invalid or too large."""
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast(AMOUNT))
