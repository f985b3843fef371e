"""Expected-result SQL (DuckDB dialect) stating what several queries return, used as test oracles.

Each entry is a complete query over the source tables registered as views
under their own names.  The shared per-stay blocks live in ``sql/_rollups.sql``
and ``sql/_features.sql``; queries on feature rows also need a view ``labs`` with
the lab columns of every stay (``WITH_LABS`` names these queries).  Term-by-term SQL (unpivoting features for the coefficient table) is generated
from the clinical preset so it names every feature explicitly.
"""

from __future__ import annotations

import re
from pathlib import Path

from acuity.functions import presets as P



def _blocks(name: str) -> str:
    text = (Path(__file__).parent / "sql" / name).read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


_ROLLUPS, _FEATURES = _blocks("_rollups.sql"), _blocks("_features.sql")


def _with(select: str) -> str:
    # RECURSIVE lets the forest walk refer to itself; the other blocks are ordinary CTEs.
    features = f",\n{_FEATURES}" if re.search(r"\b(raw|clean|fills|features)\b", select) else ""
    return f"WITH RECURSIVE {_ROLLUPS}{features}\n{select}"


def _term_values(source: str, key: str = "patientunitstayid") -> str:
    """One row per row of ``source`` and encoded term, with the term's value."""
    parts = [f"SELECT {key}, 'gender_' || gender AS term, 1.0 AS value FROM {source}",
             f"SELECT {key}, 'ethnicity_' || ethnicity AS term, 1.0 AS value FROM {source}"]
    parts += [f"SELECT {key}, '{c}' AS term, CAST({c} AS DOUBLE) AS value FROM {source}"
              for c in P.NUMERIC_FEATURES]
    return "\nUNION ALL\n".join(parts)


def _forest_walk(source: str, key: str, prefix: str) -> str:
    """CTEs ``<prefix>forest`` (probability, spread, tree probabilities per row of ``source``) and
    ``<prefix>logit`` (logistic probability), by walking every tree from its root."""
    return f"""
, {prefix}values AS (
{_term_values(source, key)}
),
{prefix}starts AS (SELECT s.{key}, t.tree_id FROM {source} s
                   CROSS JOIN (SELECT DISTINCT tree_id FROM forest_nodes) t),
{prefix}walk AS (
  SELECT {key}, tree_id, 0 AS node_id FROM {prefix}starts
  UNION ALL
  SELECT w.{key}, w.tree_id,
         CASE WHEN coalesce(v.value, CASE WHEN n.feature LIKE 'gender\\_%' ESCAPE '\\'
                                           OR n.feature LIKE 'ethnicity\\_%' ESCAPE '\\' THEN 0.0 END)
                   <= n.threshold
              THEN n.left_child ELSE n.right_child END
  FROM {prefix}walk w
  JOIN forest_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  LEFT JOIN {prefix}values v ON v.{key} = w.{key} AND v.term = n.feature
  WHERE n.feature IS NOT NULL AND n.left_child IS NOT NULL AND n.right_child IS NOT NULL
),
{prefix}forest AS (
  SELECT w.{key}, avg(n.value) AS probability, stddev_pop(n.value) AS spread
  FROM {prefix}walk w JOIN forest_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.feature IS NULL OR n.left_child IS NULL OR n.right_child IS NULL
  GROUP BY w.{key}
),
{prefix}logit AS (
  SELECT s.{key},
         1.0 / (1.0 + exp(-((SELECT coefficient FROM logit_coefficients WHERE term = '(intercept)')
                             + coalesce(c.total, 0.0)))) AS probability
  FROM {source} s
  LEFT JOIN (SELECT v.{key}, sum(t.coefficient * v.value) AS total
             FROM {prefix}values v JOIN logit_coefficients t ON t.term = v.term
             GROUP BY v.{key}) c ON c.{key} = s.{key}
)"""


_LINEAR = f"""
, onehot_and_numeric AS (
{_term_values('features')}
),
terms AS (SELECT term, position, coefficient FROM logit_coefficients WHERE term <> '(intercept)'),
stays AS (SELECT patientunitstayid FROM features),
contributions AS (
  SELECT s.patientunitstayid, t.term AS feature, t.position,
         coalesce(v.value, 0.0) AS value, t.coefficient * coalesce(v.value, 0.0) AS contribution
  FROM stays s
  JOIN terms t ON t.position > 0
  LEFT JOIN onehot_and_numeric v ON v.patientunitstayid = s.patientunitstayid AND v.term = t.term
)"""

# Forest scoring: every stay walks every tree from its root; a split goes left when the
# encoded value is <= the threshold (a missing value or threshold goes right).
_FOREST = f"""
, onehot_and_numeric AS (
{_term_values('features')}
),
trees AS (SELECT DISTINCT tree_id FROM forest_nodes),
starts AS (SELECT f.patientunitstayid, t.tree_id FROM features f CROSS JOIN trees t),
walk AS (
  SELECT patientunitstayid, tree_id, 0 AS node_id FROM starts
  UNION ALL
  SELECT w.patientunitstayid, w.tree_id,
         CASE WHEN coalesce(v.value, CASE WHEN n.feature LIKE 'gender\\_%' ESCAPE '\\'
                                           OR n.feature LIKE 'ethnicity\\_%' ESCAPE '\\' THEN 0.0 END)
                   <= n.threshold
              THEN n.left_child ELSE n.right_child END
  FROM walk w
  JOIN forest_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  LEFT JOIN onehot_and_numeric v ON v.patientunitstayid = w.patientunitstayid AND v.term = n.feature
  WHERE n.feature IS NOT NULL AND n.left_child IS NOT NULL AND n.right_child IS NOT NULL
),
leaves AS (
  SELECT w.patientunitstayid, w.tree_id, n.value
  FROM walk w JOIN forest_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.feature IS NULL OR n.left_child IS NULL OR n.right_child IS NULL
),
forest AS (
  SELECT patientunitstayid, avg(value) AS probability, stddev_pop(value) AS spread,
         list(value ORDER BY tree_id) AS tree_probabilities
  FROM leaves GROUP BY patientunitstayid
),
logit AS (
  SELECT s.patientunitstayid,
         1.0 / (1.0 + exp(-((SELECT coefficient FROM logit_coefficients WHERE term = '(intercept)')
                             + coalesce(c.total, 0.0)))) AS probability
  FROM features s
  LEFT JOIN (SELECT v.patientunitstayid, sum(t.coefficient * v.value) AS total
             FROM onehot_and_numeric v JOIN logit_coefficients t ON t.term = v.term
             GROUP BY v.patientunitstayid) c USING (patientunitstayid)
),
cohort AS (
  SELECT f.patientunitstayid, 'Random Forest' AS model, f.probability, f.probability * 100 AS risk_percent,
         greatest(0.0, f.probability - least(1.0, 1.96 * f.spread)) * 100 AS low_percent,
         least(1.0, f.probability + least(1.0, 1.96 * f.spread)) * 100 AS high_percent
  FROM forest f
  UNION ALL
  SELECT patientunitstayid, 'Logistic Regression', probability, probability * 100, NULL, NULL FROM logit
),
scored AS (
  SELECT c.*, CASE WHEN c.risk_percent < 5 THEN 'Low' WHEN c.risk_percent < 20 THEN 'Moderate'
                   ELSE 'High' END AS tier,
         x.target_mortality, x.age, x.gender, x.ethnicity, x.predictedicumortality
  FROM cohort c JOIN features x USING (patientunitstayid)
)"""


def _auc(source: str, keys: str) -> str:
    """Exact ROC-AUC per group of ``keys`` over ``source`` (scores rounded to 12 decimals)."""
    return f"""
, counts AS (
  SELECT {keys}, round(probability, 12) AS s, sum(target_mortality) AS pos,
         sum(1 - target_mortality) AS neg
  FROM {source} GROUP BY {keys}, round(probability, 12)
),
ranked AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY {keys} ORDER BY s
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM counts
),
auc AS (
  SELECT {keys}, CAST(sum(pos) + sum(neg) AS BIGINT) AS n, CAST(sum(pos) AS BIGINT) AS n_positive,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
  FROM ranked GROUP BY {keys}
)"""


_SUBGROUPS = """
, members AS (
  SELECT model, target_mortality, probability, subgroup FROM (
    SELECT *, unnest([
      CASE WHEN age >= 0 AND age < 50 THEN 'Age <50' WHEN age >= 50 AND age < 65 THEN 'Age 50-64'
           WHEN age >= 65 AND age < 80 THEN 'Age 65-79' WHEN age >= 80 AND age < 200 THEN 'Age 80+' END,
      CASE WHEN trim(gender) = 'Male' THEN 'Gender: Male' WHEN trim(gender) = 'Female' THEN 'Gender: Female' END,
      CASE WHEN trim(ethnicity) NOT IN ('nan', 'unknown', '') THEN 'Ethnicity: ' || trim(ethnicity) END
    ]) AS subgroup FROM scored)
  WHERE subgroup IS NOT NULL
)"""

def _nan(c: str) -> str:
    # NaN tested through its text form: on Parquet columns DuckDB can fold isnan() from statistics.
    return f"(CAST({c} AS VARCHAR) = 'nan')"


def _messages() -> str:
    """The ordered failure messages of one row as a DuckDB list (ranges first, then min/max pairs)."""
    ranges = ",\n    ".join(
        f"CASE WHEN {c} IS NOT NULL AND ({_nan(c)} OR {c} < {lo} OR {c} > {hi}) "
        f"THEN '{c.replace('_', ' ').title()}: ' || CAST({c} AS VARCHAR) || "
        f"' outside plausible range ({lo}–{hi})' END"
        for c, lo, hi in P.INPUT_RANGES)
    pairs = ",\n    ".join(
        f"CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL AND NOT {_nan(a)} AND NOT {_nan(b)} "
        f"AND {a} > {b} THEN '{msg}' END"
        for a, b, msg in P.INPUT_PAIRS)
    return (f"list_concat(list_filter([\n    {ranges}], lambda m: m IS NOT NULL),\n"
            f"  list_filter([\n    {pairs}], lambda m: m IS NOT NULL))")


_LABEL_CASES = "\n       ".join(f"WHEN '{k}' THEN '{v}'" for k, v in P.DISPLAY_LABELS.items())

_FILLED_INPUTS = ",\n         ".join(
    f"coalesce({c}, (SELECT {c} FROM fills)) AS {c}"
    for c in P.NUMERIC_FEATURES if c not in {d for d, _, _ in P.FORM_DEFAULTS})

# What-if sweeps: the base of each sweepable feature, and the inputs with one feature swept.
_SWEEP_BASES = "\n  UNION ALL\n".join(
    f"  SELECT request_id, '{f}' AS feature, {i} AS k, coalesce({f}, ({lo} + {hi}) / 2.0) AS base, "
    f"CAST({lo} AS DOUBLE) AS lo, CAST({hi} AS DOUBLE) AS hi FROM valid"
    for i, (f, lo, hi) in enumerate(P.SWEEP_BOUNDS))
_SWEEPABLE = {f for f, _, _ in P.SWEEP_BOUNDS}
_FORM_NUMERIC = [c for c in P.NUMERIC_FEATURES if c not in {c for c, _, _ in P.FORM_DEFAULTS}]


def _swept(c: str) -> str:
    if c in _SWEEPABLE:
        return f"CASE WHEN pt.feature = '{c}' THEN pt.value ELSE f.{c} END AS {c}"
    if c == "avg_sodium":
        return ("CASE WHEN pt.feature = 'max_sodium' THEN (pt.value + f.min_sodium) / 2 "
                "WHEN pt.feature = 'min_sodium' THEN (f.max_sodium + pt.value) / 2 "
                "ELSE f.avg_sodium END AS avg_sodium")
    return f"f.{c} AS {c}"


_SWEPT_COLUMNS = ",\n         ".join(_swept(c) for c in _FORM_NUMERIC)

NUMERIC_LIST = ", ".join(P.NUMERIC_FEATURES)
FEATURE_LIST = ", ".join(P.FEATURES)
NO_LAB_LIST = ", ".join(c for c in P.FEATURES if c not in P.LAB_COLUMNS)

RAW_COLUMNS = ["patientunitstayid", "age", "gender", "ethnicity", "target_mortality", *P.VITAL_COLUMNS,
               *P.LAB_COLUMNS, *P.DRUG_COLUMNS, *P.SCORE_COLUMNS]
_NULL_COUNTS = ",\n".join(f"  SELECT '{c}' AS column_name, {i} AS position, count(*) - count({c}) AS n_missing FROM raw"
                          for i, c in enumerate(RAW_COLUMNS)).replace(",\n", "\n  UNION ALL\n")
_MEDIANS = "\nUNION ALL\n".join(f"SELECT '{c}' AS feature, median(CAST({c} AS DOUBLE)) AS median FROM features"
                                 for c in P.NUMERIC_FEATURES)
# Seeded order shared with the Spark split: the first 15 hex digits of md5('42:' || key).
_SEED_ORDER = "substr(md5('42:' || CAST(patientunitstayid AS VARCHAR)), 1, 15)"

QUERIES: dict[str, str] = {
    "mortality_label": """
SELECT patientunitstayid,
       CAST(CASE WHEN hospitaldischargestatus = 'Expired' THEN 1 ELSE 0 END AS INTEGER) AS target_mortality
FROM patient""",
    "vitals_rollup": _with("SELECT * FROM vit"),
    "medication_summary": _with("SELECT * FROM meds"),
    "apache_first_score": _with("""
SELECT patientunitstayid, apachepatientresultsid, apacheversion, acutephysiologyscore, apachescore,
       predictedicumortality, predictedhospitalmortality FROM first_score"""),
    "stay_outcome_vitals": _with("""
SELECT p.patientunitstayid, p.age, p.gender, p.ethnicity,
       CAST(CASE WHEN p.hospitaldischargestatus = 'Expired' THEN 1 ELSE 0 END AS INTEGER) AS target_mortality,
       v.max_heart_rate, v.min_systolic_bp, v.avg_diastolic_bp
FROM patient p LEFT JOIN vit v USING (patientunitstayid)"""),
    "assemble_raw_features": _with("SELECT * FROM raw"),
    "build_mortality_features": _with(f"SELECT patientunitstayid, {FEATURE_LIST.replace('ethnicity,', 'ethnicity, target_mortality,', 1)} FROM features"),
    "build_features_no_labs": _with(f"SELECT patientunitstayid, {NO_LAB_LIST.replace('ethnicity,', 'ethnicity, target_mortality,', 1)} FROM features"),
    "clean_age": _with("""
, ages AS (SELECT patientunitstayid, age AS age_raw, age AS parsed FROM clean)
SELECT a.patientunitstayid, p.age AS age_raw,
       coalesce(a.parsed, (SELECT median(parsed) FROM ages)) AS age,
       a.parsed IS NULL AND (SELECT median(parsed) FROM ages) IS NOT NULL AS age_imputed
FROM ages a JOIN patient p USING (patientunitstayid)"""),
    "class_balance": """
WITH l AS (SELECT CASE WHEN hospitaldischargestatus = 'Expired' THEN 1 ELSE 0 END AS target_mortality
           FROM patient)
SELECT CAST(target_mortality AS INTEGER) AS target_mortality, count(*) AS n,
       count(*) / (SELECT count(*) FROM l) AS share
FROM l GROUP BY target_mortality""",
    "valid_baseline_rows": _with("""
SELECT patientunitstayid, target_mortality, predictedicumortality FROM features
WHERE predictedicumortality BETWEEN 0 AND 1"""),
    "score_logistic": _with(_LINEAR + """
SELECT patientunitstayid, margin, 1.0 / (1.0 + exp(-margin)) AS probability FROM (
  SELECT patientunitstayid,
         (SELECT coefficient FROM logit_coefficients WHERE term = '(intercept)') + sum(contribution) AS margin
  FROM contributions GROUP BY patientunitstayid)"""),
    "null_profile": _with(f"""
, counts AS (
{_NULL_COUNTS}
)
SELECT column_name, CAST(n_missing AS BIGINT) AS n_missing, (SELECT count(*) FROM raw) AS n_rows,
       n_missing / (SELECT count(*) FROM raw) AS missing_share,
       CAST(row_number() OVER (ORDER BY n_missing DESC, position) AS INTEGER) AS rank
FROM counts"""),
    "dedupe_vital_readings": """
SELECT * FROM vitalperiodic QUALIFY row_number() OVER (PARTITION BY vitalperiodicid) = 1""",
    "latest_lab_results": """
SELECT labid, patientunitstayid, labresultoffset, labname, labresult, labmeasurenamesystem, recorded_at,
       CAST(count(DISTINCT recorded_at) OVER (PARTITION BY labid) AS INTEGER) AS n_versions
FROM lab QUALIFY row_number() OVER (PARTITION BY labid ORDER BY recorded_at DESC) = 1""",
    "orphan_events": """
SELECT source_table, patientunitstayid, count(*) AS n_rows FROM (
  SELECT 'vitalperiodic' AS source_table, patientunitstayid FROM vitalperiodic
  UNION ALL SELECT 'lab', patientunitstayid FROM lab
  UNION ALL SELECT 'medication', patientunitstayid FROM medication
  UNION ALL SELECT 'apachepatientresult', patientunitstayid FROM apachepatientresult)
WHERE patientunitstayid NOT IN (SELECT patientunitstayid FROM patient)
GROUP BY source_table, patientunitstayid""",
    "training_medians": _with(f"""
SELECT feature, median FROM (
{_MEDIANS}
) WHERE median IS NOT NULL"""),
    "one_hot_vocabulary": _with("""
, cats AS (
  SELECT 'gender' AS column_name, 0 AS ci, gender AS category, count(*) AS n FROM features
  WHERE gender IS NOT NULL GROUP BY gender
  UNION ALL
  SELECT 'ethnicity', 1, ethnicity, count(*) FROM features WHERE ethnicity IS NOT NULL GROUP BY ethnicity)
SELECT column_name, category, column_name || '_' || category AS encoded_name,
       CAST(row_number() OVER (ORDER BY ci, category) - 1 AS INTEGER) AS position, n
FROM cats"""),
    "balanced_weights": _with("""
SELECT patientunitstayid, target_mortality,
       count(*) OVER () / (2.0 * count(*) OVER (PARTITION BY target_mortality)) AS weight
FROM features"""),
    "sample_rows": _with(f"""
SELECT patientunitstayid, target_mortality, age, apachescore, predictedicumortality
FROM features ORDER BY {_SEED_ORDER}, patientunitstayid LIMIT 500"""),
    "split_class_balance": _with("""
, counts AS (SELECT target_mortality, count(*) AS n_c FROM features GROUP BY target_mortality),
total AS (SELECT sum(n_c) AS n, CAST(ceil(0.2 * sum(n_c)) AS BIGINT) AS t FROM counts),
shares AS (SELECT c.target_mortality, c.n_c, (SELECT t FROM total) * c.n_c / (SELECT n FROM total) AS exact
           FROM counts c),
ranked AS (SELECT *, floor(exact) AS base,
                  row_number() OVER (ORDER BY exact - floor(exact) DESC, target_mortality) AS r
           FROM shares),
quota AS (SELECT target_mortality, n_c,
                 CAST(base + CASE WHEN r <= (SELECT t FROM total) - (SELECT sum(base) FROM ranked)
                                  THEN 1 ELSE 0 END AS BIGINT) AS q FROM ranked)
SELECT 'test' AS split, CAST(target_mortality AS INTEGER) AS target_mortality, q AS n FROM quota WHERE q > 0
UNION ALL
SELECT 'train', CAST(target_mortality AS INTEGER), n_c - q FROM quota WHERE n_c - q > 0"""),
    "stratified_split": _with(f"""
, counts AS (SELECT target_mortality, count(*) AS n_c FROM features GROUP BY target_mortality),
total AS (SELECT sum(n_c) AS n, CAST(ceil(0.2 * sum(n_c)) AS BIGINT) AS t FROM counts),
shares AS (SELECT c.target_mortality, c.n_c, (SELECT t FROM total) * c.n_c / (SELECT n FROM total) AS exact
           FROM counts c),
ranked AS (SELECT *, floor(exact) AS base,
                  row_number() OVER (ORDER BY exact - floor(exact) DESC, target_mortality) AS r
           FROM shares),
quota AS (SELECT target_mortality,
                 CAST(base + CASE WHEN r <= (SELECT t FROM total) - (SELECT sum(base) FROM ranked)
                                  THEN 1 ELSE 0 END AS BIGINT) AS q FROM ranked),
ordered AS (SELECT patientunitstayid, target_mortality,
                   row_number() OVER (PARTITION BY target_mortality
                                      ORDER BY {_SEED_ORDER}, patientunitstayid) AS k
            FROM features)
SELECT o.patientunitstayid, o.target_mortality,
       CASE WHEN o.k <= q.q THEN 'test' ELSE 'train' END AS split
FROM ordered o JOIN quota q USING (target_mortality)"""),
    "score_forest": _with(_FOREST + """
SELECT patientunitstayid, probability, tree_probabilities FROM forest"""),
    "forest_spread_interval": _with(_FOREST + """
SELECT patientunitstayid, risk_percent, low_percent, high_percent FROM cohort WHERE model = 'Random Forest'"""),
    "cohort_risk_scores": _with(_FOREST + """
SELECT patientunitstayid, model, probability, risk_percent, tier, low_percent, high_percent FROM scored"""),
    "tier_counts": _with(_FOREST + """
SELECT model, tier, count(*) AS n, CAST(sum(target_mortality) AS BIGINT) AS n_positive,
       avg(target_mortality) AS observed_rate, avg(risk_percent) AS mean_risk_percent
FROM scored GROUP BY model, tier"""),
    "calibration_curve": _with(_FOREST + """
SELECT model, CAST(floor(probability * 10 / (1 + 1e-8)) AS INTEGER) AS bin, count(*) AS n,
       round(avg(probability), 4) AS mean_predicted, round(avg(target_mortality), 4) AS fraction_positive
FROM scored GROUP BY model, CAST(floor(probability * 10 / (1 + 1e-8)) AS INTEGER)"""),
    "roc_auc_by_model": _with(_FOREST + _auc("scored", "model") + """
SELECT model, n, n_positive, roc_auc FROM auc"""),
    "compare_models": _with(_FOREST + _auc("scored", "model") + """
SELECT f.roc_auc AS forest_auc, l.roc_auc AS logistic_auc, f.roc_auc - l.roc_auc AS auc_gap,
       CASE WHEN f.roc_auc > l.roc_auc THEN 'Random Forest' WHEN f.roc_auc < l.roc_auc
            THEN 'Logistic Regression' WHEN f.roc_auc = l.roc_auc THEN 'tie' END AS better_model
FROM auc f JOIN auc l ON f.model = 'Random Forest' AND l.model = 'Logistic Regression'"""),
    "subgroup_auc": _with(_FOREST + _SUBGROUPS + _auc("members", "model, subgroup") + """
SELECT model, subgroup, n, n_positive, round(roc_auc, 4) AS roc_auc FROM auc
WHERE n >= 20 AND n_positive >= 3 AND n > n_positive"""),
    "baseline_agreement": _with(_FOREST + """
SELECT model, count(*) AS n,
       CASE WHEN count(*) = 1 THEN 0.0
            WHEN stddev_pop(probability) = 0 OR stddev_pop(predictedicumortality) = 0 THEN NULL
            ELSE covar_pop(probability, predictedicumortality)
                 / (stddev_pop(probability) * stddev_pop(predictedicumortality)) END AS correlation,
       avg(probability) * 100 AS mean_model_percent, avg(predictedicumortality) * 100 AS mean_baseline_percent
FROM scored WHERE predictedicumortality BETWEEN 0 AND 1 GROUP BY model"""),
    "assign_subgroups": _with("""
SELECT patientunitstayid, subgroup FROM (
  SELECT patientunitstayid, unnest([
    CASE WHEN age >= 0 AND age < 50 THEN 'Age <50' WHEN age >= 50 AND age < 65 THEN 'Age 50-64'
         WHEN age >= 65 AND age < 80 THEN 'Age 65-79' WHEN age >= 80 AND age < 200 THEN 'Age 80+' END,
    CASE WHEN trim(gender) = 'Male' THEN 'Gender: Male' WHEN trim(gender) = 'Female' THEN 'Gender: Female' END,
    CASE WHEN trim(ethnicity) NOT IN ('nan', 'unknown', '') THEN 'Ethnicity: ' || trim(ethnicity) END
  ]) AS subgroup FROM features)
WHERE subgroup IS NOT NULL"""),
}

WITH_LABS = frozenset(name for name, sql in QUERIES.items() if "JOIN labs" in sql)
