"""Reference implementations of the queries in DuckDB SQL, used to validate the Spark jobs.

Each definition is a `.sql` file next to its query. It can select from the input tables and from other
definitions, and can apply one of the `PARSER_MACROS` to a column, as in `$number(amount)`.
"""

import re
from functools import cache
from pathlib import Path

_WHITE_SPACE = r"[\t-\r\x{85}\pZ]"
_NUMBER = r"([+-]?)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?"
_TIME = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?)?"

# `@` is the column placeholder. A macro can only reference macros listed after it.
PARSER_MACROS = {
    "money": "coalesce($number(@), 0)",
    "number": (
        f"CASE WHEN regexp_full_match($strip(@), '{_NUMBER}') AND isfinite(try_cast($strip(@) AS DOUBLE)) "
        "THEN try_cast($strip(@) AS DOUBLE) END"
    ),
    "strict": r"CASE WHEN regexp_full_match($strip(@), '[+-]?\d+') THEN try_cast($strip(@) AS BIGINT) END",
    # Shift the decimal point by the exponent and take the integer part. The fractional part must be zero.
    "lenient": (
        "[CASE WHEN n.digits = '' THEN NULL WHEN trim(n.digits, '0') = '' THEN 0 "
        "WHEN n.point BETWEEN length(rtrim(n.digits, '0')) AND length(n.digits) + 19 "
        "THEN try_cast(n.sign || rpad(n.digits, n.point::INTEGER, '0') AS BIGINT) END "
        "FOR n IN [{sign: p.sign, digits: p.whole || p.fraction, "
        "point: length(p.whole) + try_cast(coalesce(nullif(p.exponent, ''), '0') AS INTEGER)} "
        f"FOR p IN [regexp_extract($strip(@), '^{_NUMBER}$', ['sign', 'whole', 'fraction', 'exponent'])]]][1]"
    ),
    "time": (
        f"CASE WHEN regexp_full_match($strip(@), '{_TIME}') AND $strip(@) NOT LIKE '0000%' "
        r"THEN try_cast(regexp_extract($strip(@), '^.{10}(.\d\d:\d\d(:\d\d(\.\d{1,6})?)?)?') AS TIMESTAMP) END"
    ),
    "strip": f"regexp_replace(@, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')",
}


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_sql_files())


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for `name` over the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return expand_parser_macros(f"WITH {ctes}\nSELECT * FROM {name}")


def expand_parser_macros(sql: str) -> str:
    """Expand every `$macro(column)` call into its SQL expression."""
    for macro, body in PARSER_MACROS.items():
        sql = re.sub(
            rf"\${macro}\(([\w.]+)\)",
            lambda match, body=body: f"({body.replace('@', match[1])})",
            sql,
        )
    return sql


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, followed by `name` itself."""
    sources = [
        source
        for source in re.findall(r"(?:FROM|JOIN) (\w+)", _load_sql_files()[name])
        if source in _load_sql_files()
    ]
    return list(
        dict.fromkeys(
            [
                *(dep for source in sources for dep in _resolve_dependencies(source)),
                name,
            ]
        )
    )
