WITH inv AS (SELECT NULLIF(emp_codi, '') AS emp_codi, NULLIF(bod_codi, '') AS bod_codi, NULLIF(art_codi, '') AS art_codi, NULLIF(per_codi, '') AS per_codi, can_real FROM inv_sald),
ytd AS (SELECT bod_codi, art_codi, CAST(sum(COALESCE(can_real, 0)) AS DECIMAL(22,3)) AS balance FROM inv WHERE emp_codi = '1' AND per_codi BETWEEN '202400' AND '202412' GROUP BY bod_codi, art_codi)
SELECT * FROM ytd
