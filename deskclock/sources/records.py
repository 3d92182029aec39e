"""Parse individual CSV or JSON records into named string fields using built-in expressions.

Spark's file readers require a single delimiter and schema for all files, pad short records with
nulls and normalize JSON numbers. The landing zone needs to parse each file using its own header
and preserve the raw values.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Listed in priority order, which breaks ties between equally frequent delimiters in a header.
DELIMITERS = [",", ";", "\t", "|"]

JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

_CSV_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_ENVELOPE_SCHEMA = (
    "records array<map<string, string>>, complete boolean, _corrupt_record string"
)
_REWRITTEN_NUMBER_PATTERN = r'(?:"\s*+:|[\[,])\s*+(?:-0|-?\d++[.eE])'
# Tags numbers passed through the parser as strings. Random, to avoid collisions with record data.
_NUMBER_SENTINEL = uuid.uuid4().hex
_NEXT_NUMBER_PATTERN = rf'\G((?:{JSON_STRING_PATTERN}|[^"\d-]++)*+)([\d-][\d.eE+-]*+)'
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:{JSON_STRING_PATTERN}\s*+:|[^"]++)*+){JSON_STRING_PATTERN}'
)


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so Spark does not inline it into downstream filters."""
    return F.explode(F.array(value))


def detect_delimiter(header: Column) -> Column:
    """Return the most frequent delimiter in a header line."""
    candidates = [
        F.struct(
            F.length(F.replace(header, F.lit(delimiter))).alias("other_characters"),
            F.lit(priority).alias("preference"),
            F.lit(delimiter).alias("delimiter"),
        )
        for priority, delimiter in enumerate(DELIMITERS)
    ]
    return F.least(*candidates)["delimiter"]


def ends_inside_quotes(line: Column, delimiter: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & _branch_on_delimiter(
        delimiter, lambda d: line.rlike(_unclosed_quote_pattern(d))
    )


def may_end_inside_quotes(line: Column) -> Column:
    """Check whether :func:`ends_inside_quotes` holds for any of the :data:`DELIMITERS`."""
    return line.contains('"') & line.rlike(
        "|".join(map(_unclosed_quote_pattern, DELIMITERS))
    )


def may_close_quoted_field(line: Column) -> Column:
    """Check whether a continuation line's closing quote precedes one of the :data:`DELIMITERS`."""
    return line.rlike(f'^{_CSV_QUOTED_TEXT_PATTERN}"[{"".join(DELIMITERS)}]')


def is_csv_record(text: Column, delimiter: Column) -> Column:
    """Check whether every quoted field in the text is properly terminated."""

    def matches_record_pattern(d: str) -> Column:
        return text.rlike(
            rf"^{_csv_field_pattern(d)}(?:[{d}]{_csv_field_pattern(d)})*+\z"
        )

    return _branch_on_delimiter(delimiter, matches_record_pattern)


def is_well_quoted(line: Column, delimiter: str) -> Column:
    """Check whether quotes in a record's first line only enclose fields or are doubled inside them.

    The last field may be unterminated.
    """
    field_pattern = f'(?:"{_CSV_QUOTED_TEXT_PATTERN}"|[^"{delimiter}]*+)'
    return line.rlike(
        rf'^(?:{field_pattern}[{delimiter}])*+(?:{field_pattern}|"{_CSV_QUOTED_TEXT_PATTERN})\z'
    )


def parse_csv_fields(record: Column, delimiter: Column) -> Column:
    """Split a record into unquoted fields; return null if a quoted field is badly terminated."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    def split_quoted_record(d: str) -> Column:
        field_pattern = F.lit(rf"\G({_csv_field_pattern(d)})[{d}]")
        return F.regexp_extract_all(F.concat(record, F.lit(d)), field_pattern)

    plain_fields = _branch_on_delimiter(delimiter, lambda d: F.split(record, f"\\{d}"))
    unquoted_fields = F.transform(
        _branch_on_delimiter(delimiter, split_quoted_record), unquote
    )
    return F.when(~record.contains('"'), plain_fields).when(
        is_csv_record(record, delimiter), unquoted_fields
    )


def parse_json_envelope(record: Column) -> Column:
    """Parse a record inside an envelope, since ``from_json`` ignores text after the first value."""
    wrapped = F.concat(F.lit('{"records":['), record, F.lit('],"complete":true}'))
    return F.from_json(wrapped, _JSON_ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)


def extract_json_object(envelope: Column) -> Column:
    """Return the fields of the single valid object from :func:`parse_json_envelope`, or null."""
    records = envelope["records"]
    is_valid = (
        envelope["complete"]
        & envelope["_corrupt_record"].isNull()
        & (F.size(records) == 1)
    )
    return F.when(is_valid, records[0])


def extract_raw_json_values(record: Column, fields: Column) -> Column:
    """Return raw field values, reparsing where Spark normalizes numbers (``1e2`` to ``100.0``)."""
    tagged_values = _parse_json_values(
        F.regexp_replace(record, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_SENTINEL}$2"')
    )
    sentinel_pattern = f'^{_NUMBER_SENTINEL}|"{_NUMBER_SENTINEL}([^"]*+)"'
    raw_values = F.transform(
        tagged_values, lambda value: F.regexp_replace(value, sentinel_pattern, "$1")
    )
    return F.when(record.rlike(_REWRITTEN_NUMBER_PATTERN), raw_values).otherwise(
        F.map_values(fields)
    )


def flag_nested_json_values(record: Column, fields: Column) -> Column:
    """Flag each field that is an object or array, excluding strings that only look like one.

    Returns null in the common case where no value looks nested.
    """
    masked_values = _parse_json_values(
        F.regexp_replace(record, _NEXT_STRING_VALUE_PATTERN, '$1""')
    )
    has_candidates = F.exists(F.map_values(fields), _looks_nested)
    return F.when(has_candidates, F.transform(masked_values, _looks_nested))


def build_field_map(names: Column, values: Column) -> Column:
    """Build a map from field names to values, keeping the last value for duplicate names."""

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice(names, index + 2, F.size(names)), entry["name"]
        )

    entries = F.zip_with(
        names, values, lambda name, value: F.struct(name.alias("name"), value)
    )
    has_unique_names = F.size(F.array_distinct(names)) == F.size(names)
    return F.when(has_unique_names, F.map_from_arrays(names, values)).otherwise(
        F.map_from_entries(F.filter(entries, is_last_occurrence))
    )


def _csv_field_pattern(d: str) -> str:
    return f'(?:"{_CSV_QUOTED_TEXT_PATTERN}"|(?!")[^{d}]*+)'


def _unclosed_quote_pattern(d: str) -> str:
    return rf'^(?:(?:"{_CSV_QUOTED_TEXT_PATTERN}"|(?!"))[^{d}]*+[{d}])*+"{_CSV_QUOTED_TEXT_PATTERN}\z'


def _branch_on_delimiter(
    delimiter: Column, build_expr: Callable[[str], Column]
) -> Column:
    """Build one branch per delimiter so that each regex is a literal and is compiled only once."""
    return F.coalesce(*[F.when(delimiter == d, build_expr(d)) for d in DELIMITERS])


def _parse_json_values(record: Column) -> Column:
    return F.map_values(F.from_json(record, "map<string, string>"))


def _looks_nested(value: Column) -> Column:
    return value.startswith("{") | value.startswith("[")
