WITH samples AS (
    SELECT true AS measured, CAST(COLUMNS(* EXCLUDE (sample_id, material_id, critical_temp)) AS DOUBLE)
    FROM material_properties
    UNION ALL BY NAME
    SELECT false AS measured, CAST(COLUMNS(* EXCLUDE (candidate_id, submitted_at, material)) AS DOUBLE)
    FROM (SELECT DISTINCT ON (candidate_id) * FROM candidate_materials)
), cells AS (
    SELECT feature, x,
           CASE WHEN measured AND isfinite(x) THEN x END AS known,
           CASE WHEN NOT measured AND isfinite(x) THEN x END AS proposed
    FROM samples UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (measured))))
), placed AS (
    SELECT *,
           count(known) OVER up_to / nullif(count(known) OVER whole, 0)
               - count(proposed) OVER up_to / nullif(count(proposed) OVER whole, 0) AS gap,
           proposed NOT BETWEEN min(known) OVER whole AND max(known) OVER whole AS outside
    FROM cells
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x)
)
SELECT feature,
       count(known) AS n_measured,
       count(proposed) AS n_candidates,
       CASE WHEN min(known) < max(known) THEN (avg(proposed) - avg(known)) / stddev_samp(known) END AS mean_shift,
       CAST(sum(CAST(outside AS INTEGER)) AS BIGINT) AS n_outside,
       max(abs(gap)) AS max_cdf_gap
FROM placed
GROUP BY feature
