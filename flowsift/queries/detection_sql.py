"""DuckDB SQL reference implementations of the scoring and explanation queries, used as test oracles.

Trees are traversed with a recursive CTE over the node table, and Shapley values are computed by
enumerating coalitions, so both are independent of the algorithms the operators use.
"""

from __future__ import annotations

from flowsift.queries.evaluation_sql import build_ranking_ctes, build_metric_ctes
from flowsift.queries.preparation_sql import CLEANING_CTES
from flowsift.schema import CAPTURE_FEATURES

TEST_FLOWS = "(SELECT * FROM study_flows WHERE side = 'test')"
LIVE_FLOWS = "(SELECT DISTINCT * FROM live_flows)"

MODEL_FEATURES_CTE = """
model_features AS (
    SELECT task, unnest(features) AS feature, generate_subscripts(features, 1) - 1 AS feature_no FROM model_bundles
)
"""


def build_input_ctes(flows_subquery: str) -> str:
    """Build the CTEs ``subjects`` (the input flows) and ``inputs`` (unpivoted to flow_id, feature, x)."""
    return f"""
subjects AS {flows_subquery},
inputs AS (
    SELECT flow_id, feature, if(isnan(x), NULL, x) AS x
    FROM (SELECT flow_id, COLUMNS('^({"|".join(CAPTURE_FEATURES)})$')::double FROM subjects)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE flow_id)))
)
"""


# CTEs that score ``inputs`` to produce ``verdicts`` (one row per flow) and ``families`` (one per flow and family).
SCORING_CTES = f"""
{MODEL_FEATURES_CTE},
model_inputs AS MATERIALIZED (SELECT * FROM inputs JOIN model_features USING (feature)),
walk (flow_id, task, tree_no, node_no) AS (
    SELECT flow_id, task, tree_no, 0
    FROM (SELECT DISTINCT flow_id, task FROM model_inputs) JOIN tree_nodes USING (task) WHERE node_no = 0
    UNION ALL
    SELECT flow_id, task, tree_no, if(coalesce(x < threshold, missing_left), left_no, right_no)
    FROM walk JOIN tree_nodes USING (task, tree_no, node_no) JOIN model_inputs USING (flow_id, task, feature_no)
),
margins AS MATERIALIZED (
    SELECT flow_id, task, class_name, list_position(any_value(classes), class_name) AS class_no,
           list_reduce(list(leaf_value ORDER BY tree_no), lambda a, b: a + b, any_value(base_margin)) AS margin
    FROM walk JOIN tree_nodes USING (task, tree_no, node_no) JOIN model_bundles USING (task)
    WHERE feature_no = -1 GROUP BY flow_id, task, class_name
),
verdicts AS (
    SELECT flow_id, margin, 1 / (1 + exp(-margin)) AS attack_probability,
           if(attack_probability >= 0.5, 'ATTACK', 'BENIGN') AS verdict,
           greatest(attack_probability, 1 - attack_probability) AS confidence
    FROM margins WHERE task = 'binary'
),
odds AS (
    SELECT flow_id, list_reduce(list(exp(margin) ORDER BY class_no), lambda a, b: a + b) AS all_odds
    FROM margins WHERE task = 'multi' GROUP BY flow_id
),
families AS (
    SELECT flow_id, row_number() OVER (PARTITION BY flow_id ORDER BY margin DESC, class_no)::int AS place,
           class_name, exp(margin) / all_odds AS probability
    FROM margins JOIN odds USING (flow_id) WHERE task = 'multi'
)
"""


def build_shap_ctes(task: str) -> str:
    """Extend SCORING_CTES with ``shapley``: one row per flow, margin class and feature, ranked by magnitude."""
    return f"""
nodes AS (SELECT * FROM tree_nodes WHERE task = '{task}'),
edges AS (
    SELECT c.node_id AS child, p.node_id AS parent, p.feature_no, p.threshold, p.missing_left,
           c.node_no = p.left_no AS is_left, c.cover / p.cover AS share
    FROM nodes p JOIN nodes c ON p.tree_no = c.tree_no AND c.node_no IN (p.left_no, p.right_no)
),
ancestry (leaf, child) AS (
    SELECT node_id, node_id FROM nodes WHERE feature_no = -1
    UNION ALL SELECT leaf, parent FROM ancestry JOIN edges USING (child)
),
players AS MATERIALIZED (
    SELECT leaf, feature_no, product(share) AS z, count(*) OVER (PARTITION BY leaf)::int AS d,
           1 << (row_number() OVER (PARTITION BY leaf ORDER BY feature_no) - 1) AS flag
    FROM ancestry JOIN edges USING (child) GROUP BY leaf, feature_no
),
coalitions AS MATERIALIZED (
    SELECT leaf, members, product(if(members & flag = 0, z, 1)) AS outsiders
    FROM (SELECT *, unnest(range(1 << d)) AS members FROM players) GROUP BY leaf, members
),
followed AS MATERIALIZED (
    SELECT flow_id, leaf, bit_or(flag) - bit_or(if(coalesce(x < threshold, missing_left) = is_left, 0, flag)) AS pattern
    FROM ancestry JOIN edges USING (child) JOIN players USING (leaf, feature_no) JOIN model_inputs USING (feature_no)
    WHERE task = '{task}' GROUP BY flow_id, leaf
),
payoffs AS (
    SELECT leaf, pattern, feature_no, sum(
        factorial(bit_count(members)) * factorial(d - bit_count(members) - 1) / factorial(d)
        * outsiders * (if(pattern & flag = 0, 0, 1 / z) - 1)
    ) AS payoff
    FROM (SELECT DISTINCT leaf, pattern FROM followed) JOIN coalitions USING (leaf) JOIN players USING (leaf)
    WHERE members & pattern = members AND members & flag = 0 GROUP BY ALL
),
earned AS (
    SELECT flow_id, class_name, payoffs.feature_no, fsum(leaf_value * payoff) AS amount
    FROM followed JOIN payoffs USING (leaf, pattern) JOIN nodes ON node_id = leaf GROUP BY ALL
),
shapley AS (
    SELECT flow_id, class_name, feature, feature_no, x AS feature_value, coalesce(amount, 0) AS contribution,
           row_number() OVER (
               PARTITION BY flow_id, class_name ORDER BY round(abs(coalesce(amount, 0)), 12) DESC, feature_no
           )::int AS place
    FROM margins JOIN model_inputs USING (flow_id, task) LEFT JOIN earned USING (flow_id, class_name, feature_no)
    WHERE task = '{task}'
)
"""


SCORED_LIVE_CTES = f"WITH RECURSIVE {build_input_ctes(LIVE_FLOWS)}, {SCORING_CTES}"
EXPLAINED_LIVE_CTES = f"{SCORED_LIVE_CTES}, {build_shap_ctes('binary')}"
_SCORED_TEST_CTES = f"WITH RECURSIVE {build_input_ctes(TEST_FLOWS)}, {SCORING_CTES}"
_EXPLAINED_TEST_CTES = f"{_SCORED_TEST_CTES}, {build_shap_ctes('binary')}"

RAW_FLOW_VERDICTS = f"""
WITH RECURSIVE {build_input_ctes("(SELECT * FROM flows)")}, {SCORING_CTES}
SELECT flow_id, attack_probability, verdict, confidence FROM verdicts
"""

ATTACK_TYPES = f"""
{SCORED_LIVE_CTES} SELECT families.* FROM families JOIN verdicts USING (flow_id) WHERE verdict = 'ATTACK' AND place <= 3
"""

_SCORED_WITH_DEFAULTS_CTES = f"""
WITH RECURSIVE
defaults AS (WITH {build_input_ctes(TEST_FLOWS)} SELECT feature, median(x) AS typical FROM inputs GROUP BY feature),
stored AS (WITH {build_input_ctes(LIVE_FLOWS)} SELECT * FROM inputs),
inputs AS (SELECT flow_id, feature, coalesce(x, typical, 0) AS x FROM stored LEFT JOIN defaults USING (feature)),
{SCORING_CTES}
"""

DEFAULTED_VERDICTS = f"""
{_SCORED_WITH_DEFAULTS_CTES}
SELECT flow_id, n_defaults, attack_probability, verdict, verdict != stored_verdict AS verdict_changed
FROM verdicts
JOIN (SELECT flow_id, count(*) FILTER (x IS NULL)::int AS n_defaults FROM stored GROUP BY flow_id) USING (flow_id)
JOIN ({SCORED_LIVE_CTES} SELECT flow_id, verdict AS stored_verdict FROM verdicts) USING (flow_id)
"""

TRIAGE = f"""
{EXPLAINED_LIVE_CTES}
SELECT flow_id, verdict, confidence, (verdict = 'BENIGN') = (label_grouped = 'BENIGN') AS correct,
       if(verdict = 'ATTACK', likeliest[:3], []) AS attack_types, strongest[:9] AS reasons
FROM subjects JOIN verdicts USING (flow_id)
JOIN (SELECT flow_id, list(class_name ORDER BY place) AS likeliest FROM families GROUP BY flow_id) USING (flow_id)
JOIN (SELECT flow_id, list(feature ORDER BY place) AS strongest FROM shapley GROUP BY flow_id) USING (flow_id)
"""

FULL_VERDICTS = f"""
{_SCORED_WITH_DEFAULTS_CTES}, {build_shap_ctes("binary")},
gaps AS (
    SELECT flow_id, list(feature ORDER BY feature_no) AS names FROM stored JOIN model_features USING (feature)
    WHERE task = 'binary' AND x IS NULL GROUP BY flow_id
),
likeliest AS (
    SELECT flow_id, list(class_name ORDER BY place) AS types, list(probability ORDER BY place) AS chances
    FROM families JOIN verdicts USING (flow_id) WHERE verdict = 'ATTACK' AND place <= 3 GROUP BY flow_id
),
strongest AS (
    SELECT flow_id, list(feature ORDER BY place) AS reasons, list(feature_value ORDER BY place) AS reason_values,
           list(contribution ORDER BY place) AS contributions
    FROM shapley WHERE place <= 9 GROUP BY flow_id
)
SELECT flow_id, coalesce(names, []) AS defaulted, verdict, confidence, coalesce(types, []) AS attack_types,
       coalesce(chances, []) AS type_probabilities, reasons, reason_values, contributions
FROM verdicts JOIN strongest USING (flow_id) LEFT JOIN gaps USING (flow_id) LEFT JOIN likeliest USING (flow_id)
"""

_FLOAT32_CAST_EXPR = (
    "coalesce(try_cast(x AS float)::double, x * 'inf'::double) + 0 AS x"
)

DAILY_DRIFT = f"""
WITH trained AS (
    WITH {build_input_ctes("(SELECT * FROM study_flows WHERE side = 'train')")} SELECT feature, {_FLOAT32_CAST_EXPR} FROM inputs
),
arrived AS (
    WITH {build_input_ctes(LIVE_FLOWS)}
    SELECT make_timestamp(epoch_us(coalesce(ended_at, received_at)))::date AS flow_date, feature, {_FLOAT32_CAST_EXPR}
    FROM inputs JOIN subjects USING (flow_id)
),
days AS (
    SELECT flow_date, feature, count(*) AS n_flows, count(*) - count(x) AS n_missing,
           count(*) FILTER (isinf(x)) AS n_infinite
    FROM arrived GROUP BY ALL
),
pooled AS (
    SELECT *, 1 AS is_live FROM arrived UNION ALL SELECT flow_date, feature, x, 0 FROM days JOIN trained USING (feature)
),
gaps AS (
    SELECT flow_date, feature, sum(is_live) OVER so_far / nullif(sum(is_live) OVER everything, 0)
           - sum(1 - is_live) OVER so_far / nullif(sum(1 - is_live) OVER everything, 0) AS gap
    FROM pooled WHERE isfinite(x)
    WINDOW everything AS (PARTITION BY flow_date, feature), so_far AS (PARTITION BY flow_date, feature ORDER BY x)
)
SELECT days.*, max(abs(gap)) AS distance FROM days LEFT JOIN gaps USING (flow_date, feature) GROUP BY ALL
"""

CLASS_EXAMPLES = f"""
{_SCORED_TEST_CTES},
examples AS (SELECT * FROM subjects QUALIFY row_number() OVER (PARTITION BY label_grouped ORDER BY flow_id) <= 3)
SELECT row_number() OVER (ORDER BY label_grouped, flow_id)::int - 1 AS example_no, flow_id, label_grouped,
       attack_probability, (verdict = 'BENIGN') = (label_grouped = 'BENIGN') AS correct
FROM examples JOIN verdicts USING (flow_id)
"""

SCORECARD = f"""
{_SCORED_TEST_CTES},
judged AS (
    SELECT 'binary' AS task, if(label_binary = 1, 'ATTACK', 'BENIGN') AS actual, verdict AS predicted,
           [{{'class_name': 'ATTACK', 'probability': attack_probability}}] AS scores
    FROM subjects JOIN verdicts USING (flow_id)
    UNION ALL
    SELECT 'multi', label_grouped, arg_min(class_name, place),
           list({{'class_name': class_name, 'probability': probability}})
    FROM subjects JOIN families USING (flow_id) GROUP BY flow_id, label_grouped
),
{build_metric_ctes("judged", "task")}, {build_ranking_ctes("judged", "task")}
SELECT task, n_rows AS test_rows, accuracy, precision, recall, f1,
       if(count(auc) = count(*), avg(auc), NULL) AS roc_auc,
       if(count(average_precision) = count(*), avg(average_precision), NULL) AS pr_auc
FROM overall JOIN areas USING (task) GROUP BY ALL
"""

DETECTION_BY_LABEL = f"""
WITH RECURSIVE {CLEANING_CTES}, {build_input_ctes("(SELECT * FROM clean)")}, {SCORING_CTES}
SELECT label, label_grouped, count(*) AS n_flows, count(*) FILTER (verdict = 'ATTACK') AS alerts,
       alerts / n_flows AS alert_rate,
       count(*) FILTER (verdict = 'ATTACK' AND class_name = label_grouped) AS named_right
FROM subjects JOIN verdicts USING (flow_id) JOIN families USING (flow_id) WHERE place = 1 GROUP BY label, label_grouped
"""

CONTRIBUTIONS = f"""
{_EXPLAINED_TEST_CTES},
base AS (
    SELECT any_value(base_margin) + sum(leaf_value * coalesce(outsiders, 1)) AS base_value
    FROM nodes JOIN model_bundles USING (task) LEFT JOIN coalitions ON leaf = node_id AND members = 0
)
SELECT flow_id, feature, feature_value, contribution, (SELECT base_value FROM base) AS base_value, margin
FROM shapley JOIN verdicts USING (flow_id)
"""

CONTRIBUTION_SUMMARY = f"""
{_EXPLAINED_TEST_CTES},
summary AS (
    SELECT feature_no, feature, avg(abs(contribution)) AS mean_abs, avg(contribution) AS mean_contribution,
           min(contribution) AS lowest, max(contribution) AS highest,
           if(min(feature_value) = max(feature_value) OR highest - lowest < 1e-9, NULL,
              corr(feature_value, contribution)) AS value_correlation
    FROM shapley GROUP BY feature_no, feature
)
SELECT row_number() OVER (ORDER BY mean_abs DESC, feature_no)::int AS place, * EXCLUDE (feature_no)
FROM summary QUALIFY place <= 15
"""

TOP_ALERT = f"""
{_EXPLAINED_TEST_CTES},
surest AS (
    SELECT * FROM verdicts JOIN subjects USING (flow_id) WHERE label_binary = 1 ORDER BY margin DESC, flow_id LIMIT 1
)
SELECT place, flow_id, attack_probability, feature, feature_value, contribution,
       if(contribution > 0, 'toward ATTACK', 'toward BENIGN') AS direction
FROM surest JOIN shapley USING (flow_id) WHERE place <= 6
"""

REASON_CODES = f"""
{EXPLAINED_LIVE_CTES}
SELECT flow_id, place, feature, feature_value, contribution, contribution > 0 AS toward_attack,
       abs(contribution) / coalesce(nullif(max(abs(contribution)) OVER (PARTITION BY flow_id), 0), 1) AS relative_size
FROM shapley WHERE place <= 9
"""

FAMILY_ATTRIBUTION = f"""
{_SCORED_TEST_CTES}, {build_shap_ctes("multi")}
SELECT flow_id, feature, sum(abs(contribution)) AS attribution, predicted,
       sum(contribution) FILTER (class_name = predicted) AS predicted_contribution
FROM shapley JOIN (SELECT flow_id, class_name AS predicted FROM families WHERE place = 1) USING (flow_id) GROUP BY ALL
"""

DECISIVE_FEATURES = f"""
{_EXPLAINED_TEST_CTES},
means AS (
    SELECT label_grouped, verdict, feature_no, feature, count(*) AS n_flows, avg(contribution) AS mean_contribution
    FROM shapley JOIN verdicts USING (flow_id) JOIN subjects USING (flow_id) GROUP BY ALL
)
SELECT label_grouped, verdict,
       row_number() OVER (
           PARTITION BY label_grouped, verdict ORDER BY abs(mean_contribution) DESC, feature_no
       )::int AS place,
       feature, n_flows, mean_contribution
FROM means QUALIFY place <= 5
"""
