"""DuckDB SQL equivalents of the CSV jobs. DuckDB cannot read CSV from a column, so files are parsed with regexes."""

from tillwork.shop import LISTING_MEASURES, LISTING_SCHEMA

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^,\\n]*)'
_NUMERIC_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
}
_TYPES = {field.name: field.dataType.simpleString() for field in LISTING_SCHEMA}


def _parse_field_sql(expr: str, data_type: str) -> str:
    if data_type == "string":
        return expr
    return f"CASE WHEN regexp_full_match({expr}, '{_NUMERIC_PATTERNS[data_type]}') THEN TRY_CAST({expr} AS {data_type}) END"


_RECORDS = rf"""
WITH files AS (
    SELECT file_id, regexp_extract_all(content || chr(10), '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*\r?\n') lines FROM listing_files
), records AS (
    SELECT file_id, unnest(lines) line, generate_subscripts(lines, 1) number FROM files
), split AS (
    SELECT file_id, number, regexp_extract_all(regexp_replace(line, '\r?\n$', ','), '({_FIELD_PATTERN}),', 1) fields
    FROM records WHERE NOT regexp_full_match(line, '\r?\n')
), unquoted AS (
    SELECT file_id, number, [if(field[1] = '"', replace(field[2:-2], '""', '"'), field) FOR field IN fields] texts
    FROM split
)
SELECT file_id, first(texts) OVER in_file AS names,
       [if(field IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, field) FOR field IN texts]
           AS fields
FROM unquoted WINDOW in_file AS (PARTITION BY file_id ORDER BY number) QUALIFY row_number() OVER in_file > 1
"""

_DELIVERED_FIELDS = f"FROM ({_RECORDS}) WHERE len(fields) <= 13"

_TYPED_FIELDS = ", ".join(
    f"{_parse_field_sql(f'fields[{position}]', data_type)} AS {name}"
    for position, (name, data_type) in enumerate(_TYPES.items(), 1)
)

CSV_SCAN = f"SELECT file_id, {_TYPED_FIELDS} FROM ({_DELIVERED_FIELDS})"

_NAMED_FIELDS = ", ".join(
    f"{_parse_field_sql(f'fields[list_position(names, {name!r})]', data_type)} AS {name}"
    for name, data_type in _TYPES.items()
)

RECORDS_BY_NAME = f"SELECT file_id, {_NAMED_FIELDS}, names, fields FROM ({_RECORDS}) WHERE len(fields) <= len(names)"


def _column_drift_sql(name: str) -> str:
    value_expr = f"nullif({name}, 'NaN'::DOUBLE)" if _TYPES[name] == "double" else name
    freq_diff_sql = f"""
SELECT {value_expr} AS value, count_if(loaded) / nullif(sum(count_if(loaded)) OVER (), 0)
                         - count_if(NOT loaded) / nullif(sum(count_if(NOT loaded)) OVER (), 0) AS gap
FROM sides WHERE {value_expr} IS NOT NULL GROUP BY 1"""
    distance_expr = "NULL"
    if name in LISTING_MEASURES:
        distance_expr = f"(SELECT max(abs(running)) FROM (SELECT sum(gap) OVER (ORDER BY value) running FROM ({freq_diff_sql})))"
    elif name in ("category", "seller_name"):
        distance_expr = f"(SELECT sum(abs(gap)) / 2 FROM ({freq_diff_sql}))"
    return f"""
SELECT '{name}' column_name, avg(({value_expr} IS NULL)::INT) FILTER (loaded) loaded_missing,
       avg(({value_expr} IS NULL)::INT) FILTER (NOT loaded) delivered_missing, {distance_expr}::DOUBLE distance
FROM sides"""


LISTING_DELIVERY_DRIFT = f"""
WITH sides AS MATERIALIZED (
    SELECT true loaded, * FROM listings UNION ALL SELECT false, * EXCLUDE (file_id) FROM ({CSV_SCAN})
) {" UNION ALL ".join(map(_column_drift_sql, _TYPES))}
"""

CSV_INFER_TYPES = f"""
WITH cells AS (SELECT generate_subscripts(fields, 1) AS position, unnest(fields) cell FROM ({_DELIVERED_FIELDS}))
SELECT position::INT AS position, column_name,
       CASE WHEN count(cell) > 0 AND count(cell) = count({_parse_field_sql("cell", "bigint")}) THEN 'bigint'
            WHEN count(cell) = count({_parse_field_sql("cell", "double")}) THEN 'double'
            ELSE 'string' END data_type,
       count(cell) non_null_count
FROM (SELECT unnest(range(1, 14)) AS position, unnest({list(_TYPES)}) column_name) LEFT JOIN cells USING (position)
GROUP BY position, column_name
"""

_WRITTEN_AS_EMPTY = {"bigint": "NULL", "double": "'NaN'::DOUBLE", "string": "''"}

CSV_EXPORT = "SELECT {} FROM listings".format(
    ", ".join(
        f"nullif({name}, {_WRITTEN_AS_EMPTY[data_type]}) AS {name}"
        for name, data_type in _TYPES.items()
    )
)
