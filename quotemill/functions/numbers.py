"""SQL expressions that parse and validate numeric strings."""

# Spark's built-in cast also accepts `5D`, `0x1p3`, `inf` and `NaN`, none of which is a valid price.
_DECIMAL_NUMBER = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def parse_number(text: str) -> str:
    """Parse a decimal with optional sign, exponent and surrounding whitespace as a double; null if invalid."""
    return f"try_cast(IF({text} RLIKE r'{_DECIMAL_NUMBER}', {text}, NULL) AS DOUBLE)"


def is_finite(number: str) -> str:
    return f"coalesce(abs({number}) < double('inf'), false)"


def truncate_to_bigint(text: str, number: str) -> str:
    """Return a parsed number's integer part, or null on overflow. Uses the original string to avoid rounding."""
    int_part = f"concat(IF({number} < 0, '-0', '0'), rpad({_digits(text)}, {_decimal_point_position(text)}, '0'))"
    return f"""try_cast(CASE
        WHEN abs({number}) < 0.5 THEN '0'
        WHEN abs({number}) < 1e19 THEN IF({text} RLIKE '[.eE]', {int_part}, {text}) END AS BIGINT)"""


def is_whole(text: str, number: str) -> str:
    """Check whether a parsed number is an integer, based on the fractional digits of its original string."""
    fraction = f"substr({_digits(text)}, 1 + IF(abs({number}) BETWEEN 0.5 AND 1e19, {_decimal_point_position(text)}, 0))"
    return f"({number} IS NOT NULL AND (NOT {text} RLIKE '[.eE]' OR {fraction} RLIKE r'^0*\\z'))"


def _digits(text: str) -> str:
    return rf"regexp_replace({text}, r'[eE].*|\D', '')"


def _decimal_point_position(text: str) -> str:
    """Return the number of digits before the decimal point after applying the exponent."""
    exponent = rf"coalesce(try_cast(nullif(regexp_extract({text}, r'[eE]([+-]?\d+)'), '') AS INT), 0)"
    return rf"length(regexp_extract({text}, r'^[\s+-]*(\d*)')) + {exponent}"
