-- Shared blocks: one row per stay from each event table (used by the feature SQL files).
vit AS (
  SELECT patientunitstayid,
         max(CASE WHEN isnan(heartrate) THEN NULL ELSE heartrate END) AS max_heart_rate,
         min(CASE WHEN isnan(systemicsystolic) THEN NULL ELSE systemicsystolic END) AS min_systolic_bp,
         avg(CASE WHEN isnan(systemicdiastolic) THEN NULL ELSE systemicdiastolic END) AS avg_diastolic_bp,
         count(*) AS n_readings
  FROM (SELECT * FROM vitalperiodic QUALIFY row_number() OVER (PARTITION BY vitalperiodicid) = 1)
  GROUP BY patientunitstayid
),
meds AS (
  SELECT patientunitstayid,
         count(DISTINCT drugname) AS num_unique_meds,
         max(CASE WHEN contains(translate(drugname, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'vasopressin') THEN 1 ELSE 0 END) AS vasopressin,
         max(CASE WHEN contains(translate(drugname, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'norepinephrine') THEN 1 ELSE 0 END) AS norepinephrine,
         max(CASE WHEN contains(translate(drugname, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'dopamine') THEN 1 ELSE 0 END) AS dopamine
  FROM medication GROUP BY patientunitstayid
),
first_score AS (
  SELECT * FROM apachepatientresult
  QUALIFY row_number() OVER (PARTITION BY patientunitstayid ORDER BY apachepatientresultsid) = 1
)
