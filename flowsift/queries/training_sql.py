"""DuckDB SQL reference implementations of feature standardization and k-NN voting, used by the tests."""

from __future__ import annotations

from flowsift.queries.detection_sql import MODEL_FEATURES_CTE, build_input_ctes
from flowsift.queries.exploration_sql import TASK_CLASSES_CTE

_STANDARDIZATION_CTES = f"""
WITH {build_input_ctes("(SELECT * FROM study_flows)")}, {MODEL_FEATURES_CTE}, {TASK_CLASSES_CTE},
cells AS (
    SELECT flow_id, side, feature_no, x
    FROM inputs JOIN model_features USING (feature) JOIN subjects USING (flow_id) WHERE task = 'binary'
),
scales AS (
    SELECT feature_no, avg(x) AS centre, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM cells WHERE side = 'train' GROUP BY feature_no
),
vectors AS MATERIALIZED (
    SELECT flow_id, side, list((x - centre) / deviation ORDER BY feature_no) AS vector
    FROM cells JOIN scales USING (feature_no) GROUP BY flow_id, side
)
"""

STANDARDIZED_FEATURES = (
    f"{_STANDARDIZATION_CTES} SELECT flow_id, side, vector AS features FROM vectors"
)

NEIGHBOUR_VOTES = f"""
{_STANDARDIZATION_CTES},
nearest AS (
    SELECT a.flow_id, b.flow_id AS neighbour_id FROM vectors a JOIN vectors b ON a.side = 'test' AND b.side = 'train'
    QUALIFY row_number() OVER (
        PARTITION BY a.flow_id ORDER BY round(list_distance(a.vector, b.vector), 9), b.flow_id
    ) <= 5
),
votes AS (
    SELECT task, nearest.flow_id, class_name AS candidate, count(*) AS n
    FROM nearest JOIN classed ON classed.flow_id = neighbour_id GROUP BY ALL
)
SELECT task, flow_id, class_name AS actual,
       first(candidate ORDER BY n DESC, task = 'binary' AND candidate = 'ATTACK', candidate) AS predicted,
       max(n) / sum(n) AS confidence
FROM votes JOIN classed USING (task, flow_id) GROUP BY ALL
"""
