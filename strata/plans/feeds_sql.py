"""Reference SQL (DuckDB) for the reports over all raw feeds."""

from ..schemas import TABLE_SCHEMAS

_RANGES = {"double": "number", "bigint": "number", "int": "number", "timestamp": "time", "string": "text"}


def _column_profile(table: str, column: str, kind: str) -> str:
    only = {k: f'"{column}"' if k == kind else "NULL" for k in ("number", "time", "text")}
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
       count(*) - count("{column}") AS null_rows,
       {f'''count(*) FILTER (WHERE trim("{column}") = '')''' if kind == 'text' else 'NULL::BIGINT'} AS blank_rows,
       count(DISTINCT "{column}") AS distinct_values, min({only['number']})::DOUBLE AS least_number,
       max({only['number']})::DOUBLE AS greatest_number, min({only['time']})::TIMESTAMPTZ AS first_time,
       max({only['time']})::TIMESTAMPTZ AS last_time, max(length({only['text']}))::BIGINT AS longest_text
FROM {table}"""


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _column_profile(table, field.name, _RANGES[field.dataType.simpleString()])
    for table, schema in TABLE_SCHEMAS.items() for field in schema)
