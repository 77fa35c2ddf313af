"""Common table expressions shared by the DuckDB reference SQL of the queries.

DuckDB has no regex look-ahead, so the quote-aware split is stated differently from the Spark code:
split on the literal delimiter, then keep a delimiter as a separator when the parts after it hold an
even number of double quotes, and re-join the parts between separators.
"""

# Characters U+0000..U+0020 stripped from both ends (Java trimming), as a DuckDB regex.
JTRIM_REGEX = "'^[\\x00-\\x20]+|[\\x00-\\x20]+$'"


def jtrim(expr: str) -> str:
    return f"regexp_replace({expr}, {JTRIM_REGEX}, '', 'g')"


# Feeds with exactly one distinct mapping: delimiter, width, threshold, file mode, labels, columns.
MAPPED_FEEDS_CTE = """
mapped AS (
  SELECT object_name, any_value(tag_mapping) AS tag_mapping
  FROM source_mappings GROUP BY object_name HAVING count(DISTINCT tag_mapping) = 1
),
feeds AS (
  SELECT c.object_name, c.delimiter, c.threshold_limit, upper(c.file_mode) AS file_mode,
         list_transform(string_split(m.tag_mapping, ','), lambda e: split_part(e, '|', 1)) AS labels,
         list_transform(string_split(m.tag_mapping, ','), lambda e: split_part(e, '|', 2)) AS columns,
         len(string_split(m.tag_mapping, ',')) AS width
  FROM feed_config c JOIN mapped m USING (object_name)
)"""


def split_ctes(source: str) -> str:
    """CTEs s_parts .. structured over ``source`` (needs value and delimiter columns)."""
    return f"""
s_parts AS (SELECT *, string_split(value, delimiter) AS parts FROM {source}),
s_quotes AS (SELECT *, list_transform(parts, lambda p: length(p) - length(replace(p, '"', ''))) AS qc FROM s_parts),
s_seps AS (
  SELECT *, list_filter(range(1, len(parts)), lambda i: list_sum(list_slice(qc, i + 1, len(parts))) % 2 = 0) AS seps
  FROM s_quotes
),
s_bounds AS (
  SELECT *, list_concat([1], list_transform(seps, lambda s: s + 1)) AS starts, list_concat(seps, [len(parts)]) AS ends
  FROM s_seps
),
s_fields AS (
  SELECT *, list_transform(range(1, len(starts) + 1),
           lambda k: list_reduce(list_slice(parts, starts[k], ends[k]), lambda a, b: a || delimiter || b)) AS fields
  FROM s_bounds
)"""


# structured: every line of a mapped feed with fields, field_count and valid.
STRUCTURED_CTES = (
    MAPPED_FEEDS_CTE
    + ",\nlf AS (SELECT l.*, f.delimiter, f.width, f.threshold_limit, f.file_mode, f.labels, f.columns "
    + "FROM landing_lines l JOIN feeds f USING (object_name)),"
    + split_ctes("lf")
    + """,
structured AS (
  SELECT *, len(fields) AS field_count, (len(fields) = width AND regexp_matches(value, '[0-9]')) AS valid
  FROM s_fields
)"""
)

# raw_cols: one row per valid line and mapped column.
RAW_COLUMNS_CTE = """
raw_cols AS (
  SELECT object_name, file_path, line_no, columns[k] AS column_name, CAST(k AS INTEGER) AS position, fields[k] AS value
  FROM (SELECT *, unnest(range(1, width + 1)) AS k FROM structured WHERE valid)
)"""

# master_recs: raw records of master feeds with their business key and attributes.
MASTER_RECORDS_CTE = f"""
master_recs AS (
  SELECT object_name, file_path, line_no, fields, {jtrim('fields[1]')} AS business_key,
         list_slice(fields, 2, len(fields)) AS attributes
  FROM structured
  WHERE valid AND object_name IN ('acct_master', 'members', 'hr_roster')
    AND regexp_full_match({jtrim('fields[1]')}, '[0-9]+')
)"""


def business_date(path: str = "file_path", obj: str = "object_name") -> str:
    """DuckDB expression: the real date in 8 digits after '<object>_' in the base name, else NULL."""
    base = f"regexp_extract({path}, '[^/]*$')"
    at = f"instr({base}, {obj} || '_')"
    digits = f"substr({base}, {at} + length({obj}) + 1, 8)"
    return (
        f"(CASE WHEN {at} > 0 AND regexp_full_match({digits}, '[0-9]{{8}}') "
        f"THEN CAST(try_strptime({digits}, '%Y%m%d') AS DATE) END)"
    )
