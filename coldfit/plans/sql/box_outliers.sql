SELECT sample_id, material_id, number_of_elements, critical_temp,
       CASE WHEN critical_temp < low THEN 'low' ELSE 'high' END AS side,
       CASE WHEN critical_temp < low THEN low ELSE high END AS fence
FROM fenced
WHERE NOT inside
