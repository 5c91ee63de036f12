"""DuckDB reference implementations of the CSV file queries."""

from tabmine.queries.fragments_sql import format_each
from tabmine.queries.tables import EXAM_LAYOUT, FLIGHT_CATEGORIES

_DECIMAL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_CELL = "cells[list_position(names, lower('{0}'))]"
_VALUE = f"TRY_CAST({_CELL} AS DOUBLE)"
_NUMBER = (
    f"IF(regexp_full_match({_CELL}, {_DECIMAL}) AND isfinite({_VALUE}), {_VALUE}, NULL)"
)
_HEADERS = list(EXAM_LAYOUT.columns)
_LINES = r"""(
    SELECT file_id, delivered_at, line_no, line,
           [trim(cell, ' ') FOR cell IN string_split(line, ',')] AS cells,
           [trim(name, ' ') FOR name IN string_split(header_line, ',')] AS header,
           [lower(name) FOR name IN header] AS names,
           header_line, line_no > 1 AND line != '' AS is_data, len(cells) = len(header) AS is_formed
    FROM (SELECT file_id, delivered_at, lines[1] AS header_line, unnest(lines) AS line,
                 generate_subscripts(lines, 1) AS line_no
          FROM (SELECT *, string_split_regex(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines FROM exam_files))
)"""

FILE_PROBLEMS = f"""
    SELECT file_id,
           [name FOR name IN {_HEADERS} IF NOT list_contains(names, lower(name))] AS missing_columns,
           list_has_all(names, ['patient_no', 'outcome']) AS is_accepted,
           count(*) FILTER (is_data) AS data_lines,
           count(*) FILTER (is_data AND NOT is_formed) AS malformed_lines,
           coalesce(sum({format_each(f"coalesce({_CELL} != '' AND {_NUMBER} IS NULL, FALSE)::INT", _HEADERS, " + ")})
                    FILTER (is_data AND is_formed), 0)::BIGINT AS non_numeric_cells
    FROM {_LINES} GROUP BY file_id, names
"""

COLUMN_TYPES = f"""
    SELECT file_id, column_no::INT AS column_no, column_name,
           count(*) FILTER (is_data AND cell != '') AS filled_cells,
           count(*) FILTER (is_data AND cell = '') AS empty_cells,
           CASE WHEN filled_cells = 0 THEN 'empty'
                WHEN filled_cells = count(*) FILTER (is_data AND regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'integer'
                WHEN filled_cells = count(*) FILTER (is_data AND regexp_full_match(cell, {_DECIMAL})) THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM (SELECT file_id, is_data, unnest(header) AS column_name, unnest(cells) AS cell,
                 generate_subscripts(cells, 1) AS column_no
          FROM {_LINES} WHERE is_formed AND header_line != '')
    GROUP BY file_id, column_no, column_name
"""

ACCEPTED_EXAM_LINES = f"""
    SELECT file_id, delivered_at, line_no, TRY_CAST({_CELL.format("patient_no")} AS BIGINT) AS patient_no,
           {", ".join(f"{_NUMBER.format(header)} AS {EXAM_LAYOUT.columns[header]}" for header in _HEADERS[1:-1])},
           CASE {_CELL.format("outcome")} WHEN '0' THEN 0 WHEN '1' THEN 1 END AS outcome
    FROM {_LINES}
    WHERE is_data AND is_formed AND list_contains(names, 'outcome')
      AND regexp_full_match({_CELL.format("patient_no")}, '[0-9]{{1,18}}')
"""

EXPORTED_SURVEYS = f"""
    SELECT * REPLACE ({format_each("nullif({0}, '') AS {0}", [*FLIGHT_CATEGORIES, "remark"])}) FROM flight_surveys
"""
