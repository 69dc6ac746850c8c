"""SQL expressions that parse JSON strings with explicit schemas."""

from collections.abc import Iterable

# Matches everything up to the next NaN outside a string literal.
_BARE_NAN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'

_BRACED = r"(?s)^\s*+\{.*\}\s*+\z"
_JSON_NUMBER = r"^-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"


def parse_json(text: str, schema: str, non_finite: bool = False) -> str:
    """Parse standard JSON; `non_finite` also allows unquoted NaN and Infinity."""
    options = f"map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', '{str(non_finite).lower()}')"
    return f"from_json({text}, '{schema}', {options})"


def parse_object_array(
    text: str, schema: str, path: str, element_type: str, non_finite: bool = False
) -> str:
    """Parse the array at `path` as structs of `element_type`, which fills the `{element}` placeholder in `schema`.

    A non-object element would make the whole array null. Only in that case are the elements parsed individually,
    with each non-object element becoming a struct of null fields.
    """

    def parse_as(data_type: str) -> str:
        return (
            f"{parse_json(text, schema.format(element=data_type), non_finite)}.{path}"
        )

    # VARIANT preserves the quotes around string elements but rejects objects with duplicate keys.
    raw_items = f"coalesce(transform({parse_as('VARIANT')}, item -> to_json(item)), {parse_as('STRING')})"
    return f"coalesce({parse_as(element_type)}, transform({raw_items}, item -> {parse_json('item', element_type, non_finite)}))"


def is_json_object(text: str, non_finite: bool = False) -> str:
    """Check whether the text is exactly one complete JSON object.

    `from_json` stops reading after the first value, so the text is parsed as the sole element of an array.
    """
    values = parse_json(f"concat('[', {text}, ']')", "ARRAY<STRUCT<>>", non_finite)
    return f"coalesce({text} RLIKE r'{_BRACED}' AND size({values}) = 1, false)"


def nan_as_null(text: str) -> str:
    """Replace each unquoted NaN with null. Once parsed, it would be indistinguishable from the string `NaN`."""
    return f"IF(contains({text}, 'NaN'), regexp_replace({text}, r'{_BARE_NAN}', '$1null'), {text})"


def quote_high_precision_numbers(text: str, fields: Iterable[str]) -> str:
    """Quote numbers in `fields` that exceed double precision, since `from_json` would round them to doubles."""
    pattern = (
        rf'("(?:{"|".join(fields)})"\s*+:\s*+)(-?+[\d.]{{16,}}+(?:[eE][+-]?\d++)?)'
    )
    return f"regexp_replace({text}, r'{pattern}', '$1\"$2\"')"


def to_json_value(text: str) -> str:
    """Serialize a value read as a string back to JSON: numbers unquoted at full precision, anything else quoted."""
    quoted = f"regexp_extract(to_json(array({text})), r'(?s).(.*).')"
    return f"IF({text} RLIKE r'{_JSON_NUMBER}', {text}, {quoted})"
