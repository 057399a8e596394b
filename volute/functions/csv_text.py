"""SQL expressions for splitting CSV lines, parsing fields and inferring their types."""

from volute.functions.sql import text
from volute.functions.values import finite_or_null

# Tokens that represent a missing value in logger exports.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null")

# Possessive quantifiers keep matching linear-time and avoid stack overflows on malformed lines of any length.
_FIELD = r'((?:[^,"]++|"[^"]*+")*+),'
_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_TIME = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]"


def _matches(field: str, pattern: str) -> str:
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({field} RLIKE {text(anchored_pattern)})"


def split_fields(line: str) -> str:
    """Split a line into fields and strip their enclosing quotes. Return null if a quote is unclosed."""
    unquoted = """if(startswith(field, '"') AND endswith(field, '"'),
                     replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
        WHEN (octet_length({line}) - octet_length(replace({line}, '"', ''))) % 2 = 0
        THEN transform(regexp_extract_all({line} || ',', {text(_FIELD)}), field -> {unquoted})
    END"""


def is_missing(field: str) -> str:
    """Check whether the field is a missing-value token."""
    return f"({field} IN ({', '.join(map(text, MISSING_TOKENS))}))"


def as_text(field: str) -> str:
    """Return the field unchanged, or null if it is a missing-value token."""
    return f"if({is_missing(field)}, NULL, {field})"


def as_number(field: str) -> str:
    """Parse the field as a finite double, or return null. A plain cast also accepts ``1f``, ``0x1p3`` and ``inf``."""
    return f"if({_matches(field, f' *+{_DECIMAL} *+')}, {finite_or_null(f'try_cast({field} AS double)')}, NULL)"


def parse_timestamp(field: str) -> str:
    """Parse the field as a ``yyyy-MM-dd HH:mm:ss`` timestamp, or return null if it is invalid."""
    return f"if({_matches(field, _TIME)}, try_cast({field} AS timestamp_ntz), NULL)"


def as_exact_time(field: str) -> str:
    """Parse like ``parse_timestamp``, but also accept a ``T`` separator, fractional seconds and surrounding spaces."""
    pattern = rf" *+{_TIME.replace(' ', '[ T]')}(?:\.[0-9]{{1,6}}0*+)? *+"
    return f"if({_matches(field, pattern)}, try_cast({field} AS timestamp_ntz), NULL)"


def infer_sql_type(field: str) -> str:
    """Infer the narrowest SQL type for the field's value, ignoring surrounding spaces."""
    return f"""CASE
        WHEN {_matches(field, " *+[+-]?[0-9]{1,38}+ *+")}
        THEN if(try_cast({field} AS bigint) IS NULL, 'decimal(38,0)', 'bigint')
        WHEN {_matches(field, f" *+(?:{_DECIMAL}|[+-]?(?i:inf(?:inity)?|nan)) *+")} THEN 'double'
        WHEN {as_exact_time(field)} IS NOT NULL THEN 'timestamp_ntz'
        ELSE 'string'
    END"""


def infer_field_type(field: str) -> str:
    """Infer the field's type, trying ``integer``, ``double``, ``timestamp`` and ``string`` in that order."""
    return f"""CASE
        WHEN {_matches(field, _INTEGER)} THEN 'integer'
        WHEN {_matches(field, f"{_DECIMAL}|-?inf")} THEN 'double'
        WHEN {parse_timestamp(field)} IS NOT NULL THEN 'timestamp'
        ELSE 'string'
    END"""


def common_type(field_type: str) -> str:
    """Aggregate ``infer_field_type`` results into the narrowest type that fits all the fields."""
    return f"""CASE
        WHEN every({field_type} = 'integer') THEN 'integer'
        WHEN every({field_type} IN ('integer', 'double')) THEN 'double'
        WHEN every({field_type} = 'timestamp') THEN 'timestamp'
        ELSE 'string'
    END"""
