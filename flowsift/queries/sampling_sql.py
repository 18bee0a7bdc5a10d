"""DuckDB SQL reference implementations of the non-random sampling queries, used by the tests."""

from __future__ import annotations

from flowsift.queries.exploration_sql import TASK_CLASSES_CTE
from flowsift.queries.preparation_sql import CLEANING_CTES, percent

SAMPLING_REPORT = f"""
WITH {CLEANING_CTES},
families AS (SELECT label_grouped, count(*) AS rows_full, sum(count(*)) OVER () AS n FROM clean GROUP BY label_grouped),
quotas AS (SELECT *, round_even(rows_full * least(400000, 16 * n // 100) / n, 0)::bigint AS quota FROM families),
sampled AS (
    SELECT label_grouped, rows_full, if(quota < 50, rows_full, quota) AS rows_sampled,
           if(quota < 50, 'kept in full', 'proportional') AS rule
    FROM quotas
)
SELECT *, {percent("rows_full", "(SELECT sum(rows_full) FROM sampled)")} AS percent_full,
       {percent("rows_sampled", "(SELECT sum(rows_sampled) FROM sampled)")} AS percent_sampled
FROM sampled
"""

CLASS_WEIGHTS = f"""
WITH {TASK_CLASSES_CTE}
SELECT task, flow_id, class_name,
       if(task = 'binary', label_binary, dense_rank() OVER (PARTITION BY task ORDER BY class_name) - 1)::int
           AS class_no,
       count(*) OVER in_task / (count(DISTINCT class_name) OVER in_task * count(*) OVER in_class) AS weight
FROM classed WHERE side = 'train'
WINDOW in_task AS (PARTITION BY task), in_class AS (PARTITION BY task, class_name)
"""
