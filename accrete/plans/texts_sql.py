"""DuckDB SQL equivalents of the text jobs, run against views named after the raw inputs."""

# DuckDB's upper() maps characters one-to-one, so multi-character uppercase forms need a lookup.
_EXPANDING_CHARS = [char for char in map(chr, range(0x10000)) if len(char.upper()) > 1]
_UPPERCASE_EXPANSIONS = (
    "MAP {"
    + ", ".join(f"'{char}': '{char.upper()}'" for char in _EXPANDING_CHARS)
    + "}"
)
_WHITESPACE_PATTERN = r"[\pZ\t-\r\x1c-\x1f\x85]+"


def _normalize_sql(text: str) -> str:
    upper_chars = f"[coalesce({_UPPERCASE_EXPANSIONS}[c], upper(c)) FOR c IN regexp_extract_all({text}, '(?s).')]"
    upper_text = f"coalesce(array_to_string({upper_chars}, ''), '')"
    return f"regexp_replace({upper_text}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


TEXT_LINES_NORMALIZE = f"""
SELECT file_name, line_no, {_normalize_sql("line_text")} AS line FROM text_lines
"""

TEXT_FIRST_MATCH = r"""
SELECT file_name, line_no,
       [word FOR word IN regexp_extract_all(line_text, '[\pL\pN_]+') IF word LIKE 'S_%'][1]
           AS first_match
FROM text_lines
"""

TEXT_FILE_SEARCH = rf"""
SELECT {_normalize_sql("piece")} AS line
FROM (SELECT unnest(regexp_split_to_array(line_text, '\r\n|\r|\n')) AS piece FROM text_lines)
WHERE contains(line, 'SHERLOCK')
"""
