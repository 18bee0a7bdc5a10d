"""DuckDB SQL reference implementations of the preparation queries, used as test oracles."""

from __future__ import annotations

from flowsift.schema import CAPTURE_FEATURES

FEATURE_COLUMNS_SQL = ", ".join(CAPTURE_FEATURES)
WHITESPACE_CHARS_SQL = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
CORRUPT_CHARS_PATTERN = "'[ï¿½�]+'"
REPAIRED_LABEL_EXPR = rf"trim(regexp_replace(regexp_replace(label, {CORRUPT_CHARS_PATTERN}, '-', 'g'), '[ \t\n\v\f\r]+', ' ', 'g'), ' ')"


def percent(numerator: str, denominator: str, decimals: int = 4) -> str:
    """Build a SQL expression for a percentage, rounded half to even."""
    return f"coalesce(round_even(({numerator}) * {100 * 10**decimals} / nullif({denominator}, 0), 0) / {10**decimals}, 0)"


def float32_cast_expr(expr: str) -> str:
    return f"coalesce(try_cast({expr} AS float)::double, {expr} * 'inf'::double)"


_FLOAT32_FEATURES_SQL = ", ".join(
    f"{float32_cast_expr(c)} AS {c}" if dtype == "double" else c
    for c, dtype in CAPTURE_FEATURES.items()
)
_FEATURE_ARRAY_EXPR = f"[{FEATURE_COLUMNS_SQL}]::double[]"

# CTEs that normalize, filter and deduplicate the raw flows to produce ``clean``.
CLEANING_CTES = f"""
rounded AS (SELECT flow_id, source_file, label AS raw_label, {REPAIRED_LABEL_EXPR} AS label, {_FLOAT32_FEATURES_SQL} FROM flows),
normalized AS (
    SELECT *,
           len(list_filter({_FEATURE_ARRAY_EXPR}, lambda x: isinf(x))) AS infinite,
           len(list_filter({_FEATURE_ARRAY_EXPR}, lambda x: x IS NULL OR isnan(x))) AS missing
    FROM rounded
),
finite AS (
    SELECT *, count(*) OVER same AS copies, flow_id = min(flow_id) OVER same AS is_first
    FROM normalized WHERE infinite + missing = 0
    WINDOW same AS (PARTITION BY {FEATURE_COLUMNS_SQL}, label)
),
clean AS (SELECT finite.*, label_grouped FROM finite JOIN label_groups USING (label) WHERE is_first)
"""

_FEATURE_LIST_CTE = (
    f"feature_list AS (SELECT unnest({list(CAPTURE_FEATURES)}) AS feature, "
    f"unnest({list(CAPTURE_FEATURES.values())}) AS kind, unnest(range(1, {len(CAPTURE_FEATURES) + 1})) AS feature_no)"
)


def _cells(table: str) -> str:
    return f"(SELECT flow_id, unnest({list(CAPTURE_FEATURES)}) AS feature, unnest({_FEATURE_ARRAY_EXPR}) AS x FROM {table})"


# CTEs that split capture lines into fields, map them to column names and parse their values.
CAPTURE_CELLS_CTES = rf"""
header AS (
    SELECT source_file, unnest(names) AS raw_name, generate_subscripts(names, 1)::int AS cell_no
    FROM (SELECT source_file, string_split(line_text, ',') AS names FROM capture_lines WHERE line_no = 0)
),
named AS (
    SELECT *, regexp_replace(lower(trim(
        raw_name || if(cell_no > min(cell_no) OVER (PARTITION BY source_file, raw_name), '.1', ''), {WHITESPACE_CHARS_SQL}
    )), '[^a-z0-9]+', '_', 'g') AS column_name
    FROM header
),
first_cells AS (SELECT source_file, column_name, min(cell_no) AS cell_no FROM named GROUP BY ALL),
data_lines AS (
    SELECT source_file, line_no, string_split(line_text, ',') AS cells, len(cells) > width AS overlong
    FROM capture_lines JOIN (SELECT source_file, count(*) AS width FROM header GROUP BY ALL) USING (source_file)
    WHERE line_no > 0 AND line_text != ''
),
parsed AS (
    SELECT source_file, line_no, column_name, cells[cell_no] AS cell, lower(trim(cell, {WHITESPACE_CHARS_SQL})) AS tidy,
           CASE WHEN regexp_full_match(tidy, '[+-]?inf(inity)?') THEN if(tidy LIKE '-%', '-inf', 'inf')::double
                WHEN regexp_full_match(tidy, '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?') THEN tidy::double END AS x
    FROM data_lines JOIN first_cells USING (source_file)
)
"""

CAPTURE_HEADERS = f"""
WITH {CAPTURE_CELLS_CTES},
expected AS (SELECT DISTINCT source_file, unnest({[*CAPTURE_FEATURES, "label"]}) AS column_name FROM header),
audit AS (
    SELECT source_file, cell_no, column_name, raw_name,
           CASE WHEN cell_no > min(cell_no) OVER (PARTITION BY source_file, column_name) THEN 'shadowed'
                WHEN column_name IN (SELECT column_name FROM expected) THEN 'used' ELSE 'unknown' END AS status
    FROM named
    UNION ALL
    SELECT source_file, 0, column_name, NULL, 'absent' FROM expected ANTI JOIN named USING (source_file, column_name)
)
SELECT *, (SELECT count(*) FROM data_lines d WHERE d.source_file = audit.source_file) AS data_lines FROM audit
"""

INGESTED_FLOWS = f"""
WITH {CAPTURE_CELLS_CTES}
SELECT source_file, line_no, any_value(cell) FILTER (column_name = 'label') AS label,
       [{", ".join(f"any_value(x) FILTER (column_name = '{name}')" for name in CAPTURE_FEATURES)}] AS features
FROM parsed JOIN data_lines USING (source_file, line_no) WHERE NOT overlong GROUP BY source_file, line_no
"""

RAW_PROFILE = f"""
WITH tidy AS (SELECT source_file, coalesce(trim(label, {WHITESPACE_CHARS_SQL}), 'nan') AS label, {_FLOAT32_FEATURES_SQL} FROM flows),
counts AS (
    SELECT 'shape' AS section, 'rows' AS item, count(*) AS n FROM flows
    UNION ALL SELECT 'file', source_file, count(*) FROM flows GROUP BY source_file
    UNION ALL SELECT 'missing', feature, count(*) FROM {_cells("flows")} WHERE x IS NULL OR isnan(x) GROUP BY feature
    UNION ALL SELECT 'missing', 'label', count(*) FROM flows WHERE label IS NULL HAVING count(*) > 0
    UNION ALL SELECT 'infinite', feature, count(*) FROM {_cells("flows")} WHERE isinf(x) GROUP BY feature
    UNION ALL SELECT 'label', label, count(*) FROM tidy GROUP BY label
    UNION ALL SELECT 'verdict', 'BENIGN', count(*) FROM tidy WHERE upper(label) = 'BENIGN'
    UNION ALL SELECT 'verdict', 'ATTACK', count(*) FROM tidy WHERE upper(label) != 'BENIGN'
    UNION ALL SELECT 'duplicates', 'surplus', count(*) - count(DISTINCT (
        source_file, label, {", ".join(f"if(isnan({name}), NULL, {name})" for name in CAPTURE_FEATURES)}
    )) FROM tidy
)
SELECT *, {percent("n", "(SELECT count(*) FROM flows)")} AS percent FROM counts
"""

NARROW_TYPES = f"""
WITH {_FEATURE_LIST_CTE},
ranges AS (
    SELECT feature, min(x) AS lowest, max(x) AS highest, count(*) FILTER ({float32_cast_expr("x")} != x) AS changed
    FROM {_cells("flows")} WHERE isfinite(x) GROUP BY feature
)
SELECT feature,
       CASE WHEN kind = 'double' THEN 'float'
            WHEN lowest IS NULL OR (lowest >= -128 AND highest <= 127) THEN 'tinyint'
            WHEN lowest >= -32768 AND highest <= 32767 THEN 'smallint'
            WHEN lowest >= -2147483648 AND highest <= 2147483647 THEN 'int' ELSE 'bigint' END AS narrow_type,
       lowest, highest, if(kind = 'double', coalesce(changed, 0), 0) AS changed_cells
FROM feature_list LEFT JOIN ranges USING (feature)
"""

LABEL_REPAIRS = f"""
SELECT label AS raw_label, {REPAIRED_LABEL_EXPR} AS repaired_label, regexp_matches(label, {CORRUPT_CHARS_PATTERN}) AS corrupt, count(*) AS n_rows
FROM flows WHERE label != {REPAIRED_LABEL_EXPR} GROUP BY label
"""

UNKNOWN_LABELS = f"""
SELECT label, count(*) AS n_rows, count(DISTINCT source_file) AS n_files, min(flow_id) AS first_flow_id
FROM (SELECT flow_id, source_file, coalesce({REPAIRED_LABEL_EXPR}, '') AS label FROM flows) ANTI JOIN label_groups USING (label)
GROUP BY label
"""

NONFINITE_BY_LABEL = f"""
WITH {CLEANING_CTES}
SELECT coalesce(label, '') AS label, count(*) AS n_rows, count(*) FILTER (infinite + missing > 0) AS lost_rows,
       sum(infinite)::bigint AS infinite_cells, sum(missing)::bigint AS missing_cells, lost_rows / n_rows AS lost_share
FROM normalized GROUP BY 1 HAVING lost_rows > 0
"""

DUPLICATES_BY_LABEL = f"""
WITH {CLEANING_CTES},
sets AS (
    SELECT coalesce(label, '') AS label, count(*) AS size, count(DISTINCT source_file) AS files
    FROM finite GROUP BY 1, {FEATURE_COLUMNS_SQL}
)
SELECT label, sum(size)::bigint AS n_rows, count(*) AS distinct_rows, sum(size - files)::bigint AS within_file,
       n_rows - distinct_rows - within_file AS across_files, max(size) AS largest_set
FROM sets GROUP BY label
"""

CONSTANT_COLUMNS = f"""
WITH {CLEANING_CTES}, {_FEATURE_LIST_CTE},
stored AS (SELECT feature, count(DISTINCT x) AS raw_values FROM {_cells("flows")} WHERE NOT isnan(x) GROUP BY ALL),
kept AS (SELECT feature, count(DISTINCT x) AS clean_values, min(x) AS lowest FROM {_cells("clean")} GROUP BY ALL)
SELECT feature, coalesce(raw_values, 0) <= 1 AS constant_raw, coalesce(clean_values, 0) <= 1 AS constant_clean,
       if(clean_values = 1, lowest, NULL) AS only_value,
       if(clean_values > 1, count(*) FILTER (clean_values > 1) OVER (ORDER BY feature_no), NULL)::int AS input_no
FROM feature_list LEFT JOIN stored USING (feature) LEFT JOIN kept USING (feature)
"""

CLEANING_LOG = f"""
WITH {CLEANING_CTES},
sizes AS (
    SELECT (SELECT count(*) FROM flows) AS raw, count(*) AS complete, count(*) FILTER (is_first) AS different,
           (SELECT count(*) FROM clean) AS kept
    FROM finite
),
varied AS (SELECT feature FROM {_cells("clean")} GROUP BY feature HAVING count(DISTINCT x) > 1),
steps (step_no, step, touched, rows_before, rows_after) AS (
    SELECT 1, 'fix_labels', (SELECT count(*) FROM flows WHERE regexp_matches(label, {CORRUPT_CHARS_PATTERN})), raw, raw FROM sizes
    UNION ALL SELECT 2, 'drop_duplicate_columns', 0, raw, raw FROM sizes
    UNION ALL SELECT 3, 'handle_infinities', (SELECT coalesce(sum(infinite), 0)::bigint FROM normalized), raw, complete
              FROM sizes
    UNION ALL SELECT 4, 'drop_duplicate_rows', complete - different, complete, different FROM sizes
    UNION ALL SELECT 5, 'quarantine_labels', different - kept, different, kept FROM sizes
    UNION ALL SELECT 6, 'drop_constant_columns', (SELECT {len(CAPTURE_FEATURES)} - count(*) FROM varied), kept, kept
              FROM sizes
    UNION ALL SELECT 7, 'add_targets', (SELECT count(DISTINCT label_grouped) FROM clean), kept, kept FROM sizes
)
SELECT *, rows_before - rows_after AS rows_removed, {percent("rows_removed", "rows_before")} AS percent_removed
FROM steps
"""

FILE_QUALITY = f"""
WITH {CLEANING_CTES},
fates AS (
    SELECT source_file, label_grouped,
           CASE WHEN infinite + missing > 0 THEN 'nonfinite' WHEN label_grouped IS NULL THEN 'unknown'
                WHEN flow_id NOT IN (SELECT flow_id FROM clean) THEN 'duplicate'
                WHEN label = 'BENIGN' THEN 'benign' ELSE 'attack' END AS fate
    FROM normalized LEFT JOIN label_groups USING (label)
)
SELECT source_file, count(*) AS n_rows, count(*) FILTER (fate = 'nonfinite') AS nonfinite_rows,
       count(*) FILTER (fate = 'unknown') AS unknown_label_rows, count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
       count(*) FILTER (fate = 'benign') AS benign_rows, count(*) FILTER (fate = 'attack') AS attack_rows,
       coalesce(list_sort(list(DISTINCT label_grouped) FILTER (fate = 'attack')), []) AS families
FROM fates GROUP BY source_file
"""

LABEL_CONFLICTS = f"""
WITH {CLEANING_CTES}
SELECT min(flow_id) AS first_flow_id, list_sort(list(label)) AS labels,
       list_sort(list(DISTINCT label_grouped)) AS families,
       CASE WHEN bool_or(label = 'BENIGN') THEN 'benign_and_attack'
            WHEN len(families) > 1 THEN 'between_families' ELSE 'within_family' END AS kind
FROM clean GROUP BY {FEATURE_COLUMNS_SQL} HAVING count(*) > 1
"""

CLEAN_FLOWS = f"""
WITH {CLEANING_CTES}, {_FEATURE_LIST_CTE},
varied AS (SELECT feature FROM {_cells("clean")} GROUP BY feature HAVING count(DISTINCT x) > 1),
kept AS (
    SELECT coalesce(list(feature_no ORDER BY feature_no), []) AS places FROM varied JOIN feature_list USING (feature)
)
SELECT flow_id, source_file, label, label_grouped, (label != 'BENIGN')::tinyint AS label_binary,
       list_select({_FEATURE_ARRAY_EXPR}, (SELECT places FROM kept)) AS features
FROM clean
"""

FAMILY_DISTRIBUTION = f"""
WITH {CLEANING_CTES}
SELECT label_grouped, count(*) AS n_flows, count(DISTINCT label) AS n_labels,
       {percent("count(*)", "(SELECT count(*) FROM clean)")} AS percent
FROM clean GROUP BY label_grouped
"""

CLASS_BALANCE = f"""
WITH {CLEANING_CTES}, families AS (SELECT label_grouped, count(*) AS n FROM clean GROUP BY ALL)
SELECT coalesce(sum(n) FILTER (label_grouped = 'BENIGN'), 0)::bigint AS benign_flows,
       coalesce(sum(n) FILTER (label_grouped != 'BENIGN'), 0)::bigint AS attack_flows,
       benign_flows / sum(n) AS benign_share,
       first(label_grouped ORDER BY n DESC, label_grouped) AS largest_family,
       first(label_grouped ORDER BY n, label_grouped) AS smallest_family,
       max(n) / min(n) AS imbalance_ratio
FROM families
"""
