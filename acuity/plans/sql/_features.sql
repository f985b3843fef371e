-- Feature rows, raw to filled; the lab columns come from a view named labs, one row per stay.
raw AS (
  SELECT p.patientunitstayid, p.age, p.gender, p.ethnicity,
         CASE WHEN p.hospitaldischargestatus = 'Expired' THEN 1 ELSE 0 END AS target_mortality,
         v.max_heart_rate, v.min_systolic_bp, v.avg_diastolic_bp,
         l.max_wbc, l.min_wbc, l.avg_wbc, l.max_creatinine, l.min_creatinine, l.avg_creatinine,
         l.max_sodium, l.min_sodium, l.avg_sodium,
         m.num_unique_meds, m.vasopressin, m.norepinephrine, m.dopamine,
         s.acutephysiologyscore, s.apachescore,
         CASE WHEN isnan(s.predictedicumortality) THEN NULL ELSE s.predictedicumortality END AS predictedicumortality,
         CASE WHEN isnan(s.predictedhospitalmortality) THEN NULL ELSE s.predictedhospitalmortality END AS predictedhospitalmortality
  FROM patient p
  LEFT JOIN vit v USING (patientunitstayid)
  LEFT JOIN labs l USING (patientunitstayid)
  LEFT JOIN meds m USING (patientunitstayid)
  LEFT JOIN first_score s USING (patientunitstayid)
),
clean AS (
  SELECT * REPLACE (
           CASE WHEN age = '> 89' THEN 90.0
                WHEN regexp_matches(age, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                THEN TRY_CAST(trim(age) AS DOUBLE) END AS age,
           nullif(gender, '') AS gender, nullif(ethnicity, '') AS ethnicity,
           CAST(acutephysiologyscore AS DOUBLE) AS acutephysiologyscore,
           CAST(apachescore AS DOUBLE) AS apachescore)
  FROM raw
),
fills AS (
  SELECT median(age) AS age, median(max_heart_rate) AS max_heart_rate,
         median(min_systolic_bp) AS min_systolic_bp, median(avg_diastolic_bp) AS avg_diastolic_bp,
         median(max_wbc) AS max_wbc, median(min_wbc) AS min_wbc, median(avg_wbc) AS avg_wbc,
         median(max_creatinine) AS max_creatinine, median(min_creatinine) AS min_creatinine,
         median(avg_creatinine) AS avg_creatinine, median(max_sodium) AS max_sodium,
         median(min_sodium) AS min_sodium, median(avg_sodium) AS avg_sodium,
         median(acutephysiologyscore) AS acutephysiologyscore, median(apachescore) AS apachescore,
         median(predictedicumortality) AS predictedicumortality,
         median(predictedhospitalmortality) AS predictedhospitalmortality,
         (SELECT gender FROM clean WHERE gender IS NOT NULL GROUP BY gender
          ORDER BY count(*) DESC, gender LIMIT 1) AS gender
  FROM clean
),
features AS (
  SELECT patientunitstayid,
         coalesce(age, (SELECT age FROM fills)) AS age,
         coalesce(gender, (SELECT gender FROM fills)) AS gender,
         coalesce(ethnicity, 'Unknown') AS ethnicity, target_mortality,
         coalesce(max_heart_rate, (SELECT max_heart_rate FROM fills)) AS max_heart_rate,
         coalesce(min_systolic_bp, (SELECT min_systolic_bp FROM fills)) AS min_systolic_bp,
         coalesce(avg_diastolic_bp, (SELECT avg_diastolic_bp FROM fills)) AS avg_diastolic_bp,
         coalesce(max_wbc, (SELECT max_wbc FROM fills)) AS max_wbc,
         coalesce(min_wbc, (SELECT min_wbc FROM fills)) AS min_wbc,
         coalesce(avg_wbc, (SELECT avg_wbc FROM fills)) AS avg_wbc,
         coalesce(max_creatinine, (SELECT max_creatinine FROM fills)) AS max_creatinine,
         coalesce(min_creatinine, (SELECT min_creatinine FROM fills)) AS min_creatinine,
         coalesce(avg_creatinine, (SELECT avg_creatinine FROM fills)) AS avg_creatinine,
         coalesce(max_sodium, (SELECT max_sodium FROM fills)) AS max_sodium,
         coalesce(min_sodium, (SELECT min_sodium FROM fills)) AS min_sodium,
         coalesce(avg_sodium, (SELECT avg_sodium FROM fills)) AS avg_sodium,
         coalesce(num_unique_meds, 0) AS num_unique_meds, coalesce(vasopressin, 0) AS vasopressin,
         coalesce(norepinephrine, 0) AS norepinephrine, coalesce(dopamine, 0) AS dopamine,
         coalesce(acutephysiologyscore, (SELECT acutephysiologyscore FROM fills)) AS acutephysiologyscore,
         coalesce(apachescore, (SELECT apachescore FROM fills)) AS apachescore,
         coalesce(predictedicumortality, (SELECT predictedicumortality FROM fills)) AS predictedicumortality,
         coalesce(predictedhospitalmortality, (SELECT predictedhospitalmortality FROM fills))
           AS predictedhospitalmortality
  FROM clean
)
