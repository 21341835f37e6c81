SELECT number_of_elements, count(*) AS n, q1, median, q3,
       least(min(critical_temp) FILTER (inside), q1) AS whisker_low,
       greatest(max(critical_temp) FILTER (inside), q3) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY number_of_elements, q1, median, q3
