"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a complete query over the survey tables registered as
views under their own names (``person_records``, ``employment_records``,
``deliveries``, ``departments``). The test suite runs them in DuckDB and
compares the results with the Spark jobs. The shared building blocks are
written once as common table expressions and reused below.
"""

# Current records of one module: distinct rows, the person key, and the
# single distinct row at the latest load time (ties make a key ambiguous).
_CURRENT_TEMPLATE = """
{p}_d AS (SELECT DISTINCT * FROM {table}),
{p}_k AS (
  SELECT *, coalesce(secuencia_p, secuencia_encuesta) AS person_seq FROM {p}_d
  WHERE directorio IS NOT NULL AND coalesce(secuencia_p, secuencia_encuesta) IS NOT NULL),
{p}_m AS (
  SELECT *, max(loaded_at) OVER (PARTITION BY directorio, person_seq, hogar, orden, survey_month) AS mx
  FROM {p}_k),
{p}_t AS (
  SELECT directorio, person_seq, hogar, orden, survey_month, count(*) AS ties
  FROM {p}_m WHERE loaded_at = mx GROUP BY ALL),
{p}_cur AS (
  SELECT m.* EXCLUDE (mx) FROM {p}_m m
  JOIN {p}_t t USING (directorio, person_seq, hogar, orden, survey_month)
  WHERE m.loaded_at = m.mx AND t.ties = 1),
{p}_q AS (
  SELECT '{module}' AS module, 'missing_key' AS reason, directorio,
         coalesce(secuencia_p, secuencia_encuesta) AS person_seq, hogar, orden, survey_month,
         delivery_id, loaded_at
  FROM {p}_d WHERE directorio IS NULL OR (secuencia_p IS NULL AND secuencia_encuesta IS NULL)
  UNION ALL
  SELECT '{module}', 'ambiguous', m.directorio, m.person_seq, m.hogar, m.orden, m.survey_month,
         m.delivery_id, m.loaded_at
  FROM {p}_m m JOIN {p}_t t USING (directorio, person_seq, hogar, orden, survey_month)
  WHERE t.ties > 1)"""

CURRENT_RECORDS_CTES = (
    _CURRENT_TEMPLATE.format(p="p", table="person_records", module="person") + ","
    + _CURRENT_TEMPLATE.format(p="e", table="employment_records", module="employment"))

PERSON_OUT = ("directorio, person_seq, hogar, orden, survey_month, secuencia_p, "
              "secuencia_encuesta, dpto, clase, p6040, p3271, p3042, p6050, fex_c, "
              "delivery_id, loaded_at")
EMPLOYMENT_OUT = ("directorio, person_seq, hogar, orden, survey_month, secuencia_p, "
                  "secuencia_encuesta, dpto, clase, p6500, inglabo, p6800, informal, p6430, "
                  "rama2d, fex_c, obs, delivery_id, loaded_at")

CURRENT_PERSON_RECORDS = f"WITH {CURRENT_RECORDS_CTES}\nSELECT {PERSON_OUT} FROM p_cur"
CURRENT_EMPLOYMENT_RECORDS = f"WITH {CURRENT_RECORDS_CTES}\nSELECT {EMPLOYMENT_OUT} FROM e_cur"
QUARANTINE_SURVEY_ROWS = (f"WITH {CURRENT_RECORDS_CTES}\n"
                          "SELECT * FROM p_q UNION ALL SELECT * FROM e_q")

_LOAD_TEMPLATE = """
SELECT '{module}' AS module, r.survey_month, r.rows_read,
       r.rows_read - d.distinct_rows AS repeated_rows,
       coalesce(q.quarantined, 0)::BIGINT AS quarantined_rows,
       (d.distinct_rows - coalesce(q.quarantined, 0) - coalesce(c.current_rows, 0))::BIGINT
         AS superseded_rows,
       coalesce(c.current_rows, 0)::BIGINT AS current_rows
FROM (SELECT survey_month, count(*) AS rows_read FROM {table} GROUP BY 1) r
JOIN (SELECT survey_month, count(*) AS distinct_rows FROM {p}_d GROUP BY 1) d USING (survey_month)
LEFT JOIN (SELECT survey_month, count(*) AS quarantined FROM {p}_q GROUP BY 1) q USING (survey_month)
LEFT JOIN (SELECT survey_month, count(*) AS current_rows FROM {p}_cur GROUP BY 1) c
  USING (survey_month)"""

LOAD_SURVEY_DELIVERIES = (
    f"WITH {CURRENT_RECORDS_CTES}\n"
    + _LOAD_TEMPLATE.format(module="person", table="person_records", p="p")
    + "\nUNION ALL\n"
    + _LOAD_TEMPLATE.format(module="employment", table="employment_records", p="e"))

RECONCILE_DELIVERIES = """
WITH r AS (
  SELECT 'person' AS module, delivery_id, count(*) AS received_rows, sum(c - 1) AS repeated_rows
  FROM (SELECT *, count(*) AS c FROM person_records GROUP BY ALL) GROUP BY delivery_id
  UNION ALL
  SELECT 'employment', delivery_id, count(*), sum(c - 1)
  FROM (SELECT *, count(*) AS c FROM employment_records GROUP BY ALL) GROUP BY delivery_id)
SELECT d.delivery_id, d.module, d.survey_month, d.revision, d.declared_rows,
       coalesce(r.received_rows, 0)::BIGINT AS received_rows,
       coalesce(r.repeated_rows, 0)::BIGINT AS repeated_rows,
       coalesce(r.received_rows, 0) - d.declared_rows AS difference,
       CASE WHEN d.declared_rows IS NULL THEN 'undeclared'
            WHEN d.declared_rows = coalesce(r.received_rows, 0) THEN 'ok'
            ELSE 'mismatch' END AS status
FROM deliveries d LEFT JOIN r ON d.delivery_id = r.delivery_id AND d.module = r.module"""

MISFILED_LATE_ROWS = """
WITH rows AS (
  SELECT 'person' AS module, delivery_id, survey_month, directorio, loaded_at
  FROM (SELECT DISTINCT * FROM person_records)
  UNION ALL
  SELECT 'employment', delivery_id, survey_month, directorio, loaded_at
  FROM (SELECT DISTINCT * FROM employment_records))
SELECT r.module, d.survey_month AS batch_month, r.survey_month, count(*) AS rows,
       count(DISTINCT r.directorio) AS persons,
       max(floor((epoch_us(r.loaded_at)
                  - epoch_us(CAST(r.survey_month || '-01' AS DATE) + INTERVAL 1 MONTH))
                 / 86400000000.0))::INTEGER AS max_days_late
FROM rows r JOIN deliveries d ON r.delivery_id = d.delivery_id
WHERE d.survey_month <> r.survey_month
GROUP BY ALL"""

_KEY_VARIANTS_TEMPLATE = """
SELECT '{module}' AS module, survey_month, count(*) AS rows,
       count(*) FILTER (secuencia_p IS NOT NULL AND secuencia_encuesta IS NULL) AS only_secuencia_p,
       count(*) FILTER (secuencia_p IS NULL AND secuencia_encuesta IS NOT NULL)
         AS only_secuencia_encuesta,
       count(*) FILTER (secuencia_p IS NOT NULL AND secuencia_encuesta IS NOT NULL) AS both,
       count(*) FILTER (secuencia_p IS NULL AND secuencia_encuesta IS NULL) AS neither
FROM {table} GROUP BY survey_month"""

PERSON_KEY_VARIANTS = (
    "SELECT *, CASE WHEN only_secuencia_p > only_secuencia_encuesta THEN 'secuencia_p' "
    "WHEN only_secuencia_p < only_secuencia_encuesta THEN 'secuencia_encuesta' END AS key_column "
    "FROM (" + _KEY_VARIANTS_TEMPLATE.format(module="person", table="person_records")
    + " UNION ALL " + _KEY_VARIANTS_TEMPLATE.format(module="employment",
                                                     table="employment_records") + ")")

_RAW_KEYS_MATCH = " AND ".join(
    f"l.{k} IS NOT DISTINCT FROM r.{k}"
    for k in ["directorio", "secuencia_p", "secuencia_encuesta", "hogar", "orden"])

MERGE_MODULES = f"""
SELECT l.directorio, l.secuencia_p, l.secuencia_encuesta, l.hogar, l.orden,
       l.p6500, l.inglabo, l.p6800, l.informal, l.p6430, l.rama2d, l.obs,
       r.p6040, r.p3271, r.p3042, r.p6050,
       l.survey_month AS survey_month_ocup, r.survey_month AS survey_month_carac,
       l.dpto AS dpto_ocup, r.dpto AS dpto_carac, l.clase AS clase_ocup, r.clase AS clase_carac,
       l.fex_c AS fex_c_ocup, r.fex_c AS fex_c_carac,
       l.delivery_id AS delivery_id_ocup, r.delivery_id AS delivery_id_carac,
       l.loaded_at AS loaded_at_ocup, r.loaded_at AS loaded_at_carac
FROM employment_records l LEFT JOIN person_records r ON {_RAW_KEYS_MATCH}"""

_MATCH_COUNTS = f"""
l AS (SELECT directorio, secuencia_p, secuencia_encuesta, hogar, orden, survey_month,
             count(*) AS c FROM employment_records GROUP BY ALL),
r AS (SELECT directorio, secuencia_p, secuencia_encuesta, hogar, orden, count(*) AS m
      FROM person_records GROUP BY ALL),
j AS (SELECT l.*, coalesce(r.m, 0) AS m FROM l LEFT JOIN r ON {_RAW_KEYS_MATCH})"""

MERGE_SUMMARY = f"""
WITH {_MATCH_COUNTS}
SELECT 'directorio,secuencia_p,secuencia_encuesta,hogar,orden' AS keys,
       sum(c)::BIGINT AS left_rows, sum(c * greatest(m, 1))::BIGINT AS rows,
       28 AS columns, sum(CASE WHEN m = 0 THEN c ELSE 0 END)::BIGINT AS unmatched_rows,
       (sum(c * greatest(m, 1)) - sum(c))::BIGINT AS fanout_rows
FROM j"""

JOIN_KEY_COVERAGE = f"""
WITH {_MATCH_COUNTS}
SELECT survey_month, sum(c)::BIGINT AS employment_rows,
       sum(CASE WHEN m = 0 THEN c ELSE 0 END)::BIGINT AS no_match,
       sum(CASE WHEN m = 1 THEN c ELSE 0 END)::BIGINT AS one_match,
       sum(CASE WHEN m > 1 THEN c ELSE 0 END)::BIGINT AS multi_match,
       sum(c * greatest(m, 1))::BIGINT AS merged_rows,
       sum(CASE WHEN directorio IS NULL OR secuencia_p IS NULL OR secuencia_encuesta IS NULL
                 OR hogar IS NULL OR orden IS NULL THEN c ELSE 0 END)::BIGINT AS null_key_rows
FROM j GROUP BY survey_month"""

_CURRENT_KEYS = "directorio, person_seq, hogar, orden, survey_month"

# Income text: edge white space (Unicode included) removed, then a plain
# decimal number or nothing.
_EDGE_SPACE = r"^[\s\x0b\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\x0b\p{Z}\x{85}\x{1c}-\x{1f}]+$"
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INCOME = (f"(CASE WHEN regexp_full_match(regexp_replace(p6500, '{_EDGE_SPACE}', '', 'g'), "
           f"'{_DECIMAL}') THEN TRY_CAST(regexp_replace(p6500, '{_EDGE_SPACE}', '', 'g') "
           f"AS DOUBLE) END)")

PARSE_INCOME_CELLS = f"""
SELECT p6500, CASE WHEN isfinite({_INCOME}) THEN {_INCOME} END AS income
FROM (SELECT DISTINCT p6500 FROM employment_records WHERE p6500 IS NOT NULL)"""

ANALYSIS_CTES = f"""{CURRENT_RECORDS_CTES},
merged AS (
  SELECT e.directorio, e.person_seq, e.hogar, e.orden, e.survey_month, e.dpto, e.p6500,
         e.p6800, e.informal, p.p6040, p.p3271, p.p3042, p.directorio IS NOT NULL AS matched
  FROM e_cur e LEFT JOIN p_cur p USING ({_CURRENT_KEYS})),
inc AS (SELECT *, CASE WHEN isfinite({_INCOME}) THEN {_INCOME} END AS income,
               p6800 * 4.33e0 AS monthly_hours FROM merged),
wage AS (SELECT *, CASE WHEN monthly_hours <> 0 THEN income / monthly_hours END AS hourly_wage,
                CAST(p3042 AS DOUBLE) AS education, CAST(p6040 AS DOUBLE) AS age FROM inc),
derived AS (
  SELECT {_CURRENT_KEYS}, dpto, income, monthly_hours, hourly_wage,
         CASE WHEN hourly_wage > 0 THEN ln(hourly_wage) END AS log_wage, education, age,
         CASE WHEN age IS NOT NULL AND education IS NOT NULL
              THEN greatest(0.0, age - education - 6) END AS experience,
         CASE WHEN age IS NOT NULL AND education IS NOT NULL
              THEN greatest(0.0, age - education - 6) * greatest(0.0, age - education - 6)
              END AS experience_sq,
         CASE WHEN p3271 = 2 THEN 1 ELSE 0 END AS female,
         CAST(informal AS DOUBLE) AS informal
  FROM wage),
valid AS (
  SELECT * FROM derived
  WHERE hourly_wage > 0 AND education BETWEEN 0 AND 25 AND age BETWEEN 15 AND 65
    AND experience >= 0 AND log_wage IS NOT NULL AND isfinite(log_wage)),
cut AS (SELECT count(*) AS n, quantile_cont(hourly_wage, 0.01) AS p1,
               quantile_cont(hourly_wage, 0.99) AS p99 FROM valid),
trimmed AS (SELECT valid.* FROM valid, cut WHERE hourly_wage BETWEEN p1 AND p99),
analysis AS (
  SELECT *,
    CASE WHEN education > -1 AND education <= 5 THEN 'primary'
         WHEN education <= 10 THEN 'lower_secondary' WHEN education <= 11 THEN 'high_school'
         WHEN education <= 15 THEN 'technical' WHEN education <= 16 THEN 'university'
         WHEN education <= 25 THEN 'postgraduate' END AS education_band,
    CASE WHEN education > -1 AND education <= 5 THEN 1 WHEN education <= 10 THEN 2
         WHEN education <= 11 THEN 3 WHEN education <= 15 THEN 4 WHEN education <= 16 THEN 5
         WHEN education <= 25 THEN 6 END AS band_order
  FROM trimmed)"""

MERGE_CURRENT_RECORDS = (f"WITH {ANALYSIS_CTES}\n"
                         f"SELECT {_CURRENT_KEYS}, dpto, p6500, p6800, informal, p6040, p3271, "
                         f"p3042, matched FROM merged")
DERIVE_WAGE_VARIABLES = f"WITH {ANALYSIS_CTES}\nSELECT * FROM derived"
FILTER_VALID_ROWS = f"WITH {ANALYSIS_CTES}\nSELECT * FROM valid"
WAGE_TRIM_CUTOFFS = f"WITH {ANALYSIS_CTES}\nSELECT * FROM cut"
TRIM_WAGE_OUTLIERS = f"WITH {ANALYSIS_CTES}\nSELECT * FROM trimmed"
PREPARE_ANALYSIS_TABLE = f"WITH {ANALYSIS_CTES}\nSELECT * FROM analysis"

CLEANING_SUMMARY = f"""WITH {ANALYSIS_CTES}
SELECT m.c AS merged_rows, v.c AS valid_rows, k.c AS kept_rows, m.c - k.c AS dropped_rows,
       v.c - k.c AS trimmed_rows
FROM (SELECT count(*) AS c FROM merged) m, (SELECT count(*) AS c FROM valid) v,
     (SELECT count(*) AS c FROM analysis) k"""

HEADLINE_METRICS = f"""WITH {ANALYSIS_CTES}
SELECT count(*) AS rows, avg(hourly_wage) AS mean_hourly_wage, avg(education) AS mean_education,
       100 * avg(female) AS pct_female FROM analysis"""

_HISTOGRAM_TEMPLATE = """WITH {ctes},
s AS (SELECT min({col}) AS lo, max({col}) AS hi, count(*) AS n, (max({col}) - min({col})) / 60
      AS w FROM analysis),
b AS (SELECT least(floor(({col} - lo) / w) + 1, 60)::INTEGER AS bin, count(*) AS rows
      FROM analysis, s WHERE hi > lo GROUP BY 1),
g AS (SELECT range::INTEGER AS bin FROM range(1, 61))
SELECT g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper,
       coalesce(b.rows, 0)::BIGINT AS rows{density}
FROM g CROSS JOIN s LEFT JOIN b USING (bin) WHERE hi > lo
UNION ALL SELECT 1, lo, lo, n{single} FROM s WHERE hi = lo"""

WAGE_HISTOGRAM = _HISTOGRAM_TEMPLATE.format(ctes=ANALYSIS_CTES, col="hourly_wage", density="",
                                            single="")
LOG_WAGE_DENSITY = _HISTOGRAM_TEMPLATE.format(
    ctes=ANALYSIS_CTES, col="log_wage",
    density=", coalesce(b.rows, 0) / (n * w) AS density", single=", NULL")

NORMAL_OVERLAY = f"""WITH {ANALYSIS_CTES},
s AS (SELECT avg(log_wage) AS mu, stddev_samp(log_wage) AS sd, min(log_wage) AS lo,
             max(log_wage) AS hi FROM analysis),
g AS (SELECT range::INTEGER AS point FROM range(0, 200)),
x AS (SELECT point, lo + (hi - lo) * point / 199 AS x, mu, sd FROM g, s)
SELECT point, x, CASE WHEN sd IS NOT NULL AND sd <> 0
  THEN exp(-((x - mu) / sd) * ((x - mu) / sd) / 2) / (sd * sqrt(2 * pi())) END AS density
FROM x"""

EDUCATION_WAGE_PROFILE = f"""WITH {ANALYSIS_CTES}
SELECT education, count(*) AS rows, avg(log_wage) AS mean_log_wage FROM analysis GROUP BY 1"""

_FENCES = """
q AS (SELECT band_order, education_band, count(*) AS rows,
             quantile_cont(log_wage, 0.25) AS q1, quantile_cont(log_wage, 0.5) AS median,
             quantile_cont(log_wage, 0.75) AS q3
      FROM analysis GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q)"""

BAND_BOX_SUMMARY = f"""WITH {ANALYSIS_CTES},{_FENCES}
SELECT f.band_order, f.education_band, f.rows, f.q1, f.median, f.q3,
       min(a.log_wage) FILTER (a.log_wage >= f.lo_f) AS lower_whisker,
       max(a.log_wage) FILTER (a.log_wage <= f.hi_f) AS upper_whisker,
       count(*) FILTER (a.log_wage < f.lo_f OR a.log_wage > f.hi_f) AS outliers
FROM f JOIN analysis a USING (band_order)
GROUP BY f.band_order, f.education_band, f.rows, f.q1, f.median, f.q3"""

BAND_BOX_OUTLIERS = f"""WITH {ANALYSIS_CTES},{_FENCES}
SELECT a.directorio, a.person_seq, a.hogar, a.orden, a.survey_month, a.band_order, a.log_wage,
       CASE WHEN a.log_wage < f.lo_f THEN 'low' ELSE 'high' END AS side
FROM analysis a JOIN f USING (band_order) WHERE a.log_wage < f.lo_f OR a.log_wage > f.hi_f"""

EXPERIENCE_PROFILE_BY_SEX = f"""WITH {ANALYSIS_CTES}
SELECT female, experience, count(*) AS rows, avg(log_wage) AS mean_log_wage
FROM analysis WHERE experience <= 40 GROUP BY 1, 2"""

GENDER_GAP_BY_BAND = f"""WITH {ANALYSIS_CTES},
g AS (SELECT band_order, education_band, avg(log_wage) FILTER (female = 0) AS men_mean,
             avg(log_wage) FILTER (female = 1) AS women_mean FROM analysis GROUP BY ALL)
SELECT *, men_mean - women_mean AS gap, men_mean - women_mean > 0 AS positive FROM g
WHERE (SELECT count(DISTINCT female) FROM analysis) >= 2"""

GENDER_GAP_BY_DEPARTMENT = f"""WITH {ANALYSIS_CTES},
g AS (SELECT dpto, band_order, count(*) FILTER (female = 0) AS men,
             count(*) FILTER (female = 1) AS women,
             avg(log_wage) FILTER (female = 0) AS men_mean,
             avg(log_wage) FILTER (female = 1) AS women_mean FROM analysis GROUP BY ALL)
SELECT *, men_mean - women_mean AS gap, men_mean - women_mean > 0 AS positive FROM g"""

_DESCRIBE_ONE = """SELECT '{v}' AS variable, {i} AS variable_order, count({c}) AS count,
  avg({c}) AS mean, CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std,
  min({c}) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
  quantile_cont({c}, 0.75) AS p75, max({c}) AS max FROM analysis"""

DESCRIBE_VARIABLES = f"WITH {ANALYSIS_CTES}\n" + "\nUNION ALL\n".join(
    _DESCRIBE_ONE.format(v=v, i=i + 1, c=f"CAST({v} AS DOUBLE)")
    for i, v in enumerate(["log_wage", "hourly_wage", "education", "experience", "age",
                           "female"]))

MEDIAN_EDUCATION = f"""WITH {ANALYSIS_CTES}
SELECT count(*) AS rows, quantile_cont(education, 0.5) AS median_education FROM analysis"""

EDUCATION_BAND_COUNTS = f"""WITH {ANALYSIS_CTES}
SELECT band_order, education_band, count(*) AS rows FROM analysis GROUP BY ALL"""

USABLE_CONTROLS = f"""WITH {ANALYSIS_CTES}
SELECT 'female' AS control, count(female) AS non_null, count(female) > 0 AS usable
FROM analysis
UNION ALL SELECT 'informal', count(informal), count(informal) > 0 FROM analysis"""

INFORMALITY_BY_DEPARTMENT_MONTH = f"""WITH {ANALYSIS_CTES}
SELECT dpto, survey_month, count(*) AS rows, count(informal) AS known,
       count(*) FILTER (informal = 1) AS informal_rows,
       CASE WHEN count(informal) > 0
            THEN 100.0 * count(*) FILTER (informal = 1) / count(informal) END AS pct_informal,
       avg(log_wage) AS mean_log_wage
FROM analysis GROUP BY ALL"""

BAND_QUARTILES_BY_MONTH = f"""WITH {ANALYSIS_CTES}
SELECT survey_month, band_order, count(*) AS rows, quantile_cont(log_wage, 0.25) AS q1,
       quantile_cont(log_wage, 0.5) AS median, quantile_cont(log_wage, 0.75) AS q3
FROM analysis GROUP BY ALL"""

BIND_ROLES = """
SELECT * FROM (VALUES
  ('income', 'employment_records', 'p6500', true),
  ('hours', 'employment_records', 'p6800', true),
  ('informal', 'employment_records', 'informal', true),
  ('education', 'person_records', 'p3042', true),
  ('age', 'person_records', 'p6040', true),
  ('sex', 'person_records', 'p3271', true)) AS t(role, source_table, column_name, present)"""

# Query name -> reference SQL.
WAGE_INEQUALITY_BY_DEPARTMENT = f"""WITH {ANALYSIS_CTES},
g AS (SELECT dpto, hourly_wage AS w FROM analysis UNION ALL SELECT NULL, hourly_wage FROM analysis),
r AS (SELECT *, row_number() OVER (PARTITION BY dpto ORDER BY w) AS i,
             count(*) OVER (PARTITION BY dpto) AS n FROM g)
SELECT dpto, count(*) AS n, quantile_cont(w, 0.1) AS p10, quantile_cont(w, 0.5) AS p50,
       quantile_cont(w, 0.9) AS p90, quantile_cont(w, 0.9) / quantile_cont(w, 0.1) AS p90_p10,
       sum((2 * i - n - 1) * w) / (count(*) * sum(w)) AS gini FROM r GROUP BY dpto"""

MONTHLY_LABOUR_INDICATORS = f"""WITH {ANALYSIS_CTES},
x AS (SELECT p.survey_month, p.dpto, coalesce(p.fex_c, 0) AS w, e.directorio IS NOT NULL AS employed,
             e.informal, a.hourly_wage
      FROM p_cur p LEFT JOIN e_cur e USING ({_CURRENT_KEYS}) LEFT JOIN analysis a USING ({_CURRENT_KEYS})
      WHERE p.p6040 BETWEEN 15 AND 65),
s AS (SELECT survey_month, dpto, sum(w) AS working_age, coalesce(sum(w) FILTER (employed), 0) AS employed,
             sum(w) FILTER (informal = 1) AS inf, sum(w) FILTER (informal IS NOT NULL) AS known,
             sum(w * hourly_wage) AS pay, sum(w) FILTER (hourly_wage IS NOT NULL) AS paid
      FROM x GROUP BY GROUPING SETS ((survey_month, dpto), (survey_month)))
SELECT survey_month, dpto, working_age, employed, 100 * employed / nullif(working_age, 0) AS employment_rate,
       100 * coalesce(inf, 0) / nullif(known, 0) AS informal_rate, pay / nullif(paid, 0) AS mean_hourly_wage FROM s"""

BY_QUERY = {
    "wage_inequality_by_department": WAGE_INEQUALITY_BY_DEPARTMENT,
    "monthly_labour_indicators": MONTHLY_LABOUR_INDICATORS,
    "current_person_records": CURRENT_PERSON_RECORDS,
    "current_employment_records": CURRENT_EMPLOYMENT_RECORDS,
    "quarantine_survey_rows": QUARANTINE_SURVEY_ROWS,
    "load_survey_deliveries": LOAD_SURVEY_DELIVERIES,
    "reconcile_deliveries": RECONCILE_DELIVERIES,
    "misfiled_late_rows": MISFILED_LATE_ROWS,
    "person_key_variants": PERSON_KEY_VARIANTS,
    "merge_modules": MERGE_MODULES,
    "merge_summary": MERGE_SUMMARY,
    "join_key_coverage": JOIN_KEY_COVERAGE,
    "merge_current_records": MERGE_CURRENT_RECORDS,
    "parse_income_cells": PARSE_INCOME_CELLS,
    "bind_roles": BIND_ROLES,
    "derive_wage_variables": DERIVE_WAGE_VARIABLES,
    "filter_valid_rows": FILTER_VALID_ROWS,
    "wage_trim_cutoffs": WAGE_TRIM_CUTOFFS,
    "trim_wage_outliers": TRIM_WAGE_OUTLIERS,
    "prepare_analysis_table": PREPARE_ANALYSIS_TABLE,
    "cleaning_summary": CLEANING_SUMMARY,
    "headline_metrics": HEADLINE_METRICS,
    "wage_histogram": WAGE_HISTOGRAM,
    "log_wage_density": LOG_WAGE_DENSITY,
    "normal_overlay": NORMAL_OVERLAY,
    "education_wage_profile": EDUCATION_WAGE_PROFILE,
    "band_box_summary": BAND_BOX_SUMMARY,
    "band_box_outliers": BAND_BOX_OUTLIERS,
    "experience_profile_by_sex": EXPERIENCE_PROFILE_BY_SEX,
    "gender_gap_by_band": GENDER_GAP_BY_BAND,
    "gender_gap_by_department": GENDER_GAP_BY_DEPARTMENT,
    "describe_variables": DESCRIBE_VARIABLES,
    "median_education": MEDIAN_EDUCATION,
    "education_band_counts": EDUCATION_BAND_COUNTS,
    "usable_controls": USABLE_CONTROLS,
    "informality_by_department_month": INFORMALITY_BY_DEPARTMENT_MONTH,
    "band_quartiles_by_month": BAND_QUARTILES_BY_MONTH,
}

_ARRIVALS_TEMPLATE = """
SELECT '{module}' AS module, survey_month, dpto, sum(c)::BIGINT AS rows,
       count(*) AS distinct_rows,
       count(DISTINCT CASE WHEN directorio IS NOT NULL
                            AND coalesce(secuencia_p, secuencia_encuesta) IS NOT NULL
                           THEN struct_pack(d := directorio,
                                            s := coalesce(secuencia_p, secuencia_encuesta),
                                            h := hogar, o := orden) END) AS persons,
       max(loaded_at) AS last_loaded_at
FROM (SELECT *, count(*) AS c FROM {table} GROUP BY ALL) GROUP BY survey_month, dpto"""

# Final state of the running arrival counts: the same counts over all rows.
STREAM_MONTHLY_ARRIVALS = (
    _ARRIVALS_TEMPLATE.format(module="person", table="person_records") + "\nUNION ALL\n"
    + _ARRIVALS_TEMPLATE.format(module="employment", table="employment_records"))

# Once the whole table has streamed in, the maintained tables equal the batch ones.
STREAMED = {
    "stream_current_person": CURRENT_PERSON_RECORDS,
    "stream_current_employment": CURRENT_EMPLOYMENT_RECORDS,
    "stream_monthly_arrivals": STREAM_MONTHLY_ARRIVALS,
}


# --- the base earnings equation in SQL ---------------------------------------
# Least squares by the sweep operator: sweeping pivots 0..3 of the 5x5
# cross-product matrix of (1, education, experience, experience_sq, log_wage)
# leaves -(X'X)^-1 in the top-left block, the coefficients in the last column
# and the residual sum of squares in the corner. One CTE per pivot.
_K = 4
_M = _K + 1


def _sweep_ctes(source: str) -> str:
    steps = []
    prev = source
    for p in range(_K):
        cols = []
        for i in range(_M):
            for j in range(_M):
                if i == p and j == p:
                    e = f"-1.0 / a{p}{p}"
                elif i == p:
                    e = f"a{p}{j} / a{p}{p}"
                elif j == p:
                    e = f"a{i}{p} / a{p}{p}"
                else:
                    e = f"a{i}{j} - a{i}{p} * a{p}{j} / a{p}{p}"
                cols.append(f"{e} AS a{i}{j}")
        steps.append(f"sweep{p} AS (SELECT n, ybar, {', '.join(cols)} FROM {prev})")
        prev = f"sweep{p}"
    return ",\n".join(steps)


_MOMENTS = ", ".join(f"sum(x{i} * x{j}) AS a{i}{j}" for i in range(_M) for j in range(_M))
_G = ", ".join(f"-a{i}{j} AS g{i}{j}" for i in range(_K) for j in range(_K))
_BETA = ", ".join(f"a{i}{_K} AS b{i}" for i in range(_K))
_FITTED = " + ".join(f"b{i} * x{i}" for i in range(_K))
_LEVERAGE = " + ".join(f"g{i}{j} * x{i} * x{j}" for i in range(_K) for j in range(_K))
_MEAT = ", ".join(f"sum(e * e / ((1 - h) * (1 - h)) * x{i} * x{j}) AS m{i}{j}"
                  for i in range(_K) for j in range(_K))
_COV = ", ".join(
    "(" + " + ".join(f"g{i}{k} * m{k}{l} * g{l}{j}" for k in range(_K) for l in range(_K))
    + f") AS v{i}{j}" for i in range(_K) for j in range(_K))

BASE_MODEL_CTES = f"""{ANALYSIS_CTES},
xy AS (SELECT 1.0 AS x0, education AS x1, experience AS x2, experience_sq AS x3,
              log_wage AS x4, directorio, person_seq, hogar, orden, survey_month
       FROM analysis),
moments AS (SELECT count(*) AS n, avg(x4) AS ybar, {_MOMENTS} FROM xy),
{_sweep_ctes("moments")},
model AS (SELECT n, ybar, {_G}, {_BETA} FROM sweep{_K - 1}),
scored AS (SELECT xy.*, x4 - ({_FITTED}) AS e, {_LEVERAGE} AS h FROM xy, model),
meat AS (SELECT {_MEAT}, sum(e * e) AS sse, sum((x4 - ybar) * (x4 - ybar)) AS sst
         FROM scored, model),
fit AS (SELECT model.*, meat.*, {_COV} FROM model, meat)"""

_TERMS = ["intercept", "education", "experience", "experience_sq"]

HC3_COVARIANCE = f"WITH {BASE_MODEL_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{_TERMS[i]}' AS row_term, '{_TERMS[j]}' AS col_term, v{i}{j} AS covariance "
    "FROM fit" for i in range(_K) for j in range(_K))

CONFIDENCE_INTERVALS = f"WITH {BASE_MODEL_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{_TERMS[i]}' AS term, b{i} AS coefficient, "
    f"b{i} - 1.959963984540054 * sqrt(v{i}{i}) AS lower, "
    f"b{i} + 1.959963984540054 * sqrt(v{i}{i}) AS upper, b{i} > 0 AS positive FROM fit"
    for i in range(1, _K))

FIT_STATISTICS = f"""WITH {BASE_MODEL_CTES}
SELECT n, 4 AS rank, sse, sst, 1 - sse / sst AS r_squared,
       1 - (sse / sst) * (n - 1) / (n - 4) AS adj_r_squared FROM fit"""

SCHOOLING_RETURN = f"""WITH {BASE_MODEL_CTES}
SELECT n, b1, 100 * b1 AS approx_pct, 100 * (exp(b1) - 1) AS exact_pct FROM fit"""

PEAK_EXPERIENCE = f"""WITH {BASE_MODEL_CTES}
SELECT b2, b3, CASE WHEN b3 < 0 THEN -b2 / (2 * b3) END AS peak_years FROM fit"""

MARGINAL_RETURNS = f"""WITH {BASE_MODEL_CTES}
SELECT x AS experience, 100 * (b2 + 2 * b3 * x) AS marginal_pct
FROM fit, (VALUES (5.0e0), (20.0e0)) AS t(x)"""

MARGINAL_RETURN_CURVE = f"""WITH {BASE_MODEL_CTES}
SELECT range::INTEGER AS point, 50 * range / 199 AS experience,
       100 * (b2 + 2 * b3 * (50 * range / 199)) AS marginal_pct
FROM fit, range(0, 200)"""

PREDICTED_WAGE_CURVE = f"""WITH {BASE_MODEL_CTES},
m AS (SELECT quantile_cont(education, 0.5) AS med FROM analysis),
pts AS (SELECT 'grid' AS kind, range::INTEGER AS point, 50 * range / 199 AS experience
        FROM range(0, 200)
        UNION ALL
        SELECT 'peak', NULL, -b2 / (2 * b3) FROM fit WHERE b3 < 0)
SELECT kind, point, experience,
       b0 + b1 * med + b2 * experience + b3 * experience * experience AS predicted_log_wage,
       exp(b0 + b1 * med + b2 * experience + b3 * experience * experience) AS predicted_wage
FROM pts, fit, m"""

FLAGSHIP_SCHOOLING_AND_PEAK = f"""WITH {BASE_MODEL_CTES}
SELECT n, b1, 100 * (exp(b1) - 1) AS exact_pct, sqrt(v11) AS b1_std_error,
       CASE WHEN b3 < 0 THEN -b2 / (2 * b3) END AS peak_years,
       1 - (sse / sst) * (n - 1) / (n - 4) AS adj_r_squared FROM fit"""

SCORE_ROWS = f"""WITH {BASE_MODEL_CTES}
SELECT directorio, person_seq, hogar, orden, survey_month, x4 AS observed,
       x4 - e AS fitted, e AS residual, h AS leverage FROM scored"""

PREDICTION_BOUNDS = f"""WITH {BASE_MODEL_CTES}
SELECT min(least(x4 - e, x4)) AS lower, max(greatest(x4 - e, x4)) AS upper FROM scored"""

BY_QUERY.update({
    "hc3_covariance": HC3_COVARIANCE,
    "confidence_intervals": CONFIDENCE_INTERVALS,
    "fit_statistics": FIT_STATISTICS,
    "schooling_return": SCHOOLING_RETURN,
    "peak_experience": PEAK_EXPERIENCE,
    "marginal_returns": MARGINAL_RETURNS,
    "marginal_return_curve": MARGINAL_RETURN_CURVE,
    "predicted_wage_curve": PREDICTED_WAGE_CURVE,
    "flagship_schooling_and_peak": FLAGSHIP_SCHOOLING_AND_PEAK,
    "score_rows": SCORE_ROWS,
    "prediction_bounds": PREDICTION_BOUNDS,
})
