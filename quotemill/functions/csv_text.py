"""SQL expressions that split CSV text into lines and fields.

Spark's CSV reader binds columns by position, doesn't distinguish too few fields from too many, and doesn't expose
line numbers. All three matter for market quote files, so they are parsed with string functions instead.
"""

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'


def split_lines(content: str) -> str:
    """Split file content into non-blank lines, stripping the byte-order mark and line endings."""
    text = f"IF(startswith({content}, '\ufeff'), substr({content}, 2), {content})"
    return rf"filter(split(replace({text}, '\r\n', '\n'), '\n'), line -> line RLIKE '[^ \t\r]')"


def fields(line: str) -> str:
    """Split a line into unquoted fields, or return null if it has an unclosed quote."""
    unquoted = f"""replace(regexp_extract(field, r'^"({_QUOTED_TEXT})"'), '""', '"')"""
    suffix = f"""regexp_replace(field, r'^"{_QUOTED_TEXT}"', '')"""
    return rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'^{_FIELD}(?:,{_FIELD})*+\z' THEN transform(
            regexp_extract_all({line} || ',', r'({_FIELD}),'),
            field -> IF(startswith(field, '"'), {unquoted} || {suffix}, field))
        END"""
