"""DuckDB SQL reference implementations of the exploration queries, used as test oracles."""

from __future__ import annotations

from flowsift.plans.preparation import HISTOGRAM_FEATURES
from flowsift.queries.preparation_sql import percent
from flowsift.schema import CAPTURE_FEATURES

# The study table excludes features that are constant in flow meter output.
STUDY_FEATURES = [
    c
    for c in CAPTURE_FEATURES
    if "bulk" not in c and c not in ("bwd_psh_flags", "bwd_urg_flags")
]

# One row per study flow and task, with the flow's class label for that task.
TASK_CLASSES_CTE = """
classed AS (
    SELECT 'binary' AS task, if(label_binary = 1, 'ATTACK', 'BENIGN') AS class_name, * FROM study_flows
    UNION ALL SELECT 'multi', label_grouped, * FROM study_flows
)
"""

_FEATURE_VALUES_CTE = f"""
cells AS (
    SELECT flow_id, side, label_binary, unnest({STUDY_FEATURES}) AS feature,
           unnest(range({len(STUDY_FEATURES)})) AS feature_no,
           unnest([{", ".join(f"{c}::double" for c in STUDY_FEATURES)}]) AS x
    FROM study_flows
)
"""

_TARGET_CORRELATION_CTES = f"""
{_FEATURE_VALUES_CTE},
links AS (
    SELECT feature, abs(corr(x, label_binary)) AS abs_correlation,
           row_number() OVER (ORDER BY round(abs_correlation, 9) DESC, feature_no)::int AS place
    FROM cells GROUP BY feature, feature_no HAVING min(x) < max(x)
)
"""

TARGET_CORRELATIONS = f"""
WITH {_TARGET_CORRELATION_CTES}
SELECT *, place <= 25 AS in_matrix,
       row_number() OVER (ORDER BY feature NOT IN {HISTOGRAM_FEATURES}, place) <= 6 AS in_histograms
FROM links
"""

CORRELATION_MATRIX = f"""
WITH {_TARGET_CORRELATION_CTES}, strongest AS (SELECT flow_id, feature, x FROM cells JOIN links USING (feature) WHERE place <= 25)
SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.x, b.x) AS r
FROM strongest a JOIN strongest b USING (flow_id) GROUP BY ALL
"""

CLASS_HISTOGRAMS = f"""
WITH {_FEATURE_VALUES_CTE},
logs AS (SELECT feature, label_binary, ln(1 + greatest(x, 0)) AS v FROM cells WHERE feature IN {HISTOGRAM_FEATURES}),
widths AS (
    SELECT DISTINCT feature, label_binary, greatest(max(v) OVER (PARTITION BY feature), 1) / 59 AS width FROM logs
),
bins AS (SELECT *, unnest(range(1, 60))::int AS bin_no FROM widths),
filled AS (
    SELECT feature, label_binary, bin_no, width, (bin_no - 1) * width AS lower_edge, bin_no * width AS upper_edge,
           count(*) FILTER (v >= (bin_no - 1) * width AND (v < bin_no * width OR bin_no = 59)) AS n_flows,
           count(*) AS class_flows
    FROM bins JOIN logs USING (feature, label_binary) GROUP BY feature, label_binary, bin_no, width
)
SELECT * EXCLUDE (width, class_flows), n_flows / class_flows / width AS density FROM filled
"""

CLASS_MEDIANS = f"""
WITH {_FEATURE_VALUES_CTE}, {TASK_CLASSES_CTE}
SELECT task, class_name, feature, count(*) AS n_flows, median(x) AS median_value
FROM cells JOIN classed USING (flow_id) GROUP BY ALL
"""

REDUNDANT_FEATURES = f"""
WITH RECURSIVE {_FEATURE_VALUES_CTE},
train AS (
    SELECT * FROM cells WHERE side = 'train'
    WINDOW same AS (PARTITION BY feature) QUALIFY min(x) OVER same < max(x) OVER same
),
strong AS MATERIALIZED (
    SELECT a.feature AS dropped, a.feature_no, b.feature AS partner, b.feature_no AS partner_no,
           abs(corr(a.x, b.x)) AS r
    FROM train a JOIN train b ON a.flow_id = b.flow_id AND b.feature_no < a.feature_no GROUP BY ALL HAVING r > 0.95
),
partners AS MATERIALIZED (SELECT feature_no, list(partner_no) AS earlier FROM strong GROUP BY ALL),
walk (feature_no, kept) AS (
    SELECT 0, []::bigint[]
    UNION ALL
    SELECT feature_no + 1, if(list_has_any(kept, earlier), kept, list_append(kept, feature_no))
    FROM walk LEFT JOIN partners USING (feature_no) WHERE feature_no < {len(STUDY_FEATURES)}
)
SELECT dropped, arg_min(partner, partner_no) AS duplicate_of, round(arg_min(r, partner_no), 4) AS correlation
FROM strong WHERE partner_no IN (SELECT unnest(kept) FROM walk) GROUP BY dropped
"""

SHARED_VECTORS = f"""
WITH sides AS (
    SELECT side, ({", ".join(STUDY_FEATURES)}) AS vector, min(flow_id) AS first_id, count(*) AS n,
           list(label_grouped) AS families
    FROM study_flows GROUP BY ALL
)
SELECT a.first_id AS train_flow_id, b.first_id AS test_flow_id, a.n AS train_rows, b.n AS test_rows,
       if(list_has_any(a.families, b.families), 'leaked', 'conflicting') AS kind
FROM sides a JOIN sides b USING (vector) WHERE a.side = 'train' AND b.side = 'test'
"""

LEAKAGE_COUNTS = f"""
SELECT count(*) FILTER (kind = 'leaked') AS leaked, count(*) FILTER (kind = 'conflicting') AS conflicting
FROM ({SHARED_VECTORS})
"""

SPLIT_BALANCE = f"""
WITH families AS (
    SELECT label_grouped, count(*) FILTER (side = 'train') AS train_rows, count(*) FILTER (side = 'test') AS test_rows
    FROM study_flows GROUP BY ALL
)
SELECT *, {percent("train_rows", "(SELECT sum(train_rows) FROM families)", 3)} AS train_percent,
       {percent("test_rows", "(SELECT sum(test_rows) FROM families)", 3)} AS test_percent,
       row_number() OVER (ORDER BY train_rows DESC, label_grouped)::int AS place
FROM families
"""
