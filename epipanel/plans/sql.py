"""Shared pieces of the DuckDB SQL that states query results for the tests.

Each analysis module keeps the SQL for its own queries next to the
code; these fragments read the report day the same way ``parse_day`` does.
"""

# DuckDB expression: month/day/four-digit-year text as a date, else NULL.
DAY_SQL = (
    "CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN try_strptime(date, '%m/%d/%Y')::DATE END"
)

# The landed rows with their parsed day, as a common table expression.
LANDED_CTE = f"WITH p AS (SELECT *, {DAY_SQL} AS day FROM daily_reports)"
