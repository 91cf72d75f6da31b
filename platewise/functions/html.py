"""SQL expressions for extracting data embedded in the script tags of stored HTML pages."""

import re

from platewise.functions.literals import literal

_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""

# Match comments and scripts as single tokens so that a div inside one is not mistaken for a tag.
_COMMENT_SCRIPT_OR_DIV = rf"(?is)<!--.*?(?:-->|\z)|<script(?=[\s>]){_ATTRIBUTES}>.*?(?=</script[\s>]|\z)|</?div(?=[\s>]){_ATTRIBUTES}>"


def _build_div_pattern(css_class: str) -> str:
    name = re.escape(css_class)
    class_list_pattern = "|".join(
        rf"{q}(?:[^{q}]*\s)?{name}(?:\s[^{q}]*)?{q}" for q in "\"'"
    )
    return rf"""\A(?i:<div)(?:[^>"']|"[^"]*+"|'[^']*+')*?\s(?i:class)\s*=\s*(?:{class_list_pattern}|{name}[\s>])"""


def extract_first_script_in_div(html: str, css_class: str) -> str:
    """Extract the first script in the first div with the given class, or null if that div has no script."""
    return f"""
        aggregate(
            regexp_extract_all({html}, {literal(_COMMENT_SCRIPT_OR_DIV)}, 0),
            named_struct('depth', cast(NULL AS int), 'script', cast(NULL AS string)),
            (seen, tag) -> CASE
                WHEN seen.depth IS NULL AND tag RLIKE {literal(_build_div_pattern(css_class))}
                    THEN named_struct('depth', 1, 'script', seen.script)
                WHEN seen.depth IS NULL OR seen.depth = 0 THEN seen
                WHEN tag ILIKE '<script%' THEN named_struct('depth', 0, 'script', tag)
                WHEN tag ILIKE '<div%' THEN named_struct('depth', seen.depth + 1, 'script', seen.script)
                WHEN tag ILIKE '</div%' THEN named_struct('depth', seen.depth - 1, 'script', seen.script)
                ELSE seen
            END,
            seen -> seen.script
        )
    """


def extract_assigned_array(script: str, variable: str) -> str:
    """Extract the single-line array of objects assigned to ``variable``, or an empty string if there is none."""
    pattern = rf"var {re.escape(variable)} = (\[[^\n]*\}}\])"
    return f"regexp_extract({script}, {literal(pattern)}, 1)"
