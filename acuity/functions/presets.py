"""The clinical preset: column names, rules and bounds of the mortality model.

Every operator takes these as parameters; this module is the one place that
states the values the ICU mortality model was built with.
"""

from __future__ import annotations

KEY = "patientunitstayid"
LABEL = "target_mortality"
POSITIVE_STATUS = "Expired"

CATEGORICAL = ("gender", "ethnicity")

# The 23 model inputs, in model order.
FEATURES = (
    "age", "gender", "ethnicity", "max_heart_rate", "min_systolic_bp", "avg_diastolic_bp",
    "max_wbc", "min_wbc", "avg_wbc", "max_creatinine", "min_creatinine", "avg_creatinine",
    "max_sodium", "min_sodium", "avg_sodium", "num_unique_meds", "vasopressin",
    "norepinephrine", "dopamine", "acutephysiologyscore", "apachescore",
    "predictedicumortality", "predictedhospitalmortality",
)

# The 21 numeric inputs, in feature-table order.
NUMERIC_FEATURES = tuple(c for c in FEATURES if c not in CATEGORICAL)

# Vital-sign rollups: output column, aggregate, source column.
VITAL_ROLLUPS = (
    ("max_heart_rate", "max", "heartrate"),
    ("min_systolic_bp", "min", "systemicsystolic"),
    ("avg_diastolic_bp", "avg", "systemicdiastolic"),
)

# Lab names pivoted to wide columns (exact text match) and their column stem.
LAB_PIVOT = (("WBC", "wbc"), ("Creatinine", "creatinine"), ("Sodium", "sodium"))
LAB_STATS = ("max", "min", "avg")
LAB_COLUMNS = tuple(f"{s}_{stem}" for _, stem in LAB_PIVOT for s in LAB_STATS)

# Drug flags: output column and the word searched for, ignoring ASCII case.
DRUG_FLAGS = (("vasopressin", "vasopressin"), ("norepinephrine", "norepinephrine"),
              ("dopamine", "dopamine"))
DRUG_COLUMNS = ("num_unique_meds",) + tuple(c for c, _ in DRUG_FLAGS)

SCORE_COLUMNS = ("acutephysiologyscore", "apachescore", "predictedicumortality",
                 "predictedhospitalmortality")

VITAL_COLUMNS = tuple(c for c, _, _ in VITAL_ROLLUPS)

# Columns whose gaps take the column median in the feature job.
MEDIAN_FILLED = ("age",) + VITAL_COLUMNS + LAB_COLUMNS + SCORE_COLUMNS

AGE_TOP_CODE = "> 89"
AGE_TOP_VALUE = 90.0

# Plausible input ranges, inclusive, in the order their messages are listed.
INPUT_RANGES = (
    ("age", 18, 120),
    ("max_heart_rate", 20, 250),
    ("min_systolic_bp", 40, 250),
    ("avg_diastolic_bp", 20, 150),
    ("max_wbc", 0.5, 100),
    ("min_wbc", 0.5, 100),
    ("avg_wbc", 0.5, 100),
    ("max_creatinine", 0.2, 25),
    ("min_creatinine", 0.2, 25),
    ("avg_creatinine", 0.2, 25),
    ("max_sodium", 100, 180),
    ("min_sodium", 100, 180),
    ("avg_sodium", 100, 180),
)

# Min/max pairs that must be ordered, with the message shown when they are not.
INPUT_PAIRS = (
    ("min_sodium", "max_sodium", "Min sodium cannot exceed max sodium"),
    ("min_creatinine", "max_creatinine", "Min creatinine cannot exceed max creatinine"),
    ("min_wbc", "max_wbc", "Min WBC cannot exceed max WBC"),
)

# The 14 fields of the scoring form.
FORM_FIELDS = (
    "gender", "ethnicity", "age", "max_heart_rate", "min_systolic_bp", "avg_diastolic_bp",
    "max_wbc", "min_wbc", "avg_wbc", "max_creatinine", "min_creatinine", "avg_creatinine",
    "max_sodium", "min_sodium",
)

# Defaults the scoring form uses for the inputs it does not ask for.
FORM_DEFAULTS = (
    ("num_unique_meds", 0, "bigint"),
    ("vasopressin", 0, "int"),
    ("norepinephrine", 0, "int"),
    ("dopamine", 0, "int"),
    ("acutephysiologyscore", 0.0, "double"),
    ("apachescore", 0.0, "double"),
    ("predictedicumortality", 0.0, "double"),
    ("predictedhospitalmortality", 0.0, "double"),
)

# What-if sweep bounds (lo, hi) per sweepable feature.
SWEEP_BOUNDS = (
    ("age", 18, 100),
    ("max_creatinine", 0.3, 10),
    ("avg_creatinine", 0.3, 10),
    ("max_heart_rate", 40, 200),
    ("min_systolic_bp", 60, 200),
    ("avg_diastolic_bp", 40, 120),
    ("max_wbc", 1, 50),
    ("avg_wbc", 1, 50),
    ("max_sodium", 120, 180),
    ("min_sodium", 120, 180),
)
SWEEP_POINTS = 30

# Risk tiers on the percent scale: below the first cut is Low, below the second Moderate.
TIER_CUTS = (5.0, 20.0)
TIER_NAMES = ("Low", "Moderate", "High")
SPREAD_Z = 1.96

FOREST = "Random Forest"
LOGISTIC = "Logistic Regression"

# Fairness subgroups: half-open age bands on the cleaned age.
AGE_BANDS = (("Age <50", 0, 50), ("Age 50-64", 50, 65), ("Age 65-79", 65, 80),
             ("Age 80+", 80, 200))
GENDER_GROUPS = ("Male", "Female")
ETHNICITY_SKIP = ("nan", "unknown", "")
SUBGROUP_MIN_N = 20
SUBGROUP_MIN_POS = 3

CALIBRATION_BINS = 10
TOP_FACTORS = 15
SEED = 42
TEST_SHARE = 0.2
N_FOLDS = 5

# Display labels for encoded feature names.
DISPLAY_LABELS = {
    "gender_Male": "Gender: Male",
    "gender_Female": "Gender: Female",
    "gender_nan": "Gender (unknown)",
    "ethnicity_Caucasian": "Ethnicity: Caucasian",
    "ethnicity_African American": "Ethnicity: African American",
    "ethnicity_Hispanic": "Ethnicity: Hispanic",
    "ethnicity_Asian": "Ethnicity: Asian",
    "ethnicity_Other": "Ethnicity: Other",
    "ethnicity_Other/Unknown": "Ethnicity: Other/Unknown",
    "ethnicity_Native American": "Ethnicity: Native American",
    "ethnicity_nan": "Ethnicity (unknown)",
    "age": "Age (years)",
    "max_heart_rate": "Max Heart Rate (bpm)",
    "min_systolic_bp": "Min Systolic BP (mmHg)",
    "avg_diastolic_bp": "Avg Diastolic BP (mmHg)",
    "max_wbc": "Max WBC (K/uL)",
    "min_wbc": "Min WBC (K/uL)",
    "avg_wbc": "Avg WBC (K/uL)",
    "max_creatinine": "Max Creatinine (mg/dL)",
    "min_creatinine": "Min Creatinine (mg/dL)",
    "avg_creatinine": "Avg Creatinine (mg/dL)",
    "max_sodium": "Max Sodium (mEq/L)",
    "min_sodium": "Min Sodium (mEq/L)",
    "avg_sodium": "Avg Sodium (mEq/L)",
    "num_unique_meds": "Number of Unique Meds",
    "vasopressin": "Vasopressin",
    "norepinephrine": "Norepinephrine",
    "dopamine": "Dopamine",
    "acutephysiologyscore": "Acute Physiology Score",
    "apachescore": "APACHE Score",
    "predictedicumortality": "Predicted ICU Mortality",
    "predictedhospitalmortality": "Predicted Hospital Mortality",
}

# Random-search grid for the forest.
FOREST_GRID = {
    "n_estimators": (100, 200, 300),
    "max_depth": (8, 12, 16, None),
    "min_samples_split": (2, 5, 10),
    "min_samples_leaf": (1, 2, 4),
    "max_features": ("sqrt", "log2"),
}
SEARCH_DRAWS = 24

# The published best forest setting.
BEST_FOREST = {"n_estimators": 200, "max_depth": None, "min_samples_split": 2,
               "min_samples_leaf": 1, "max_features": "log2"}
