WITH issued AS (
  SELECT DISTINCT bod_codi, nro_reso, nullif(pre_reso, '') AS pre_reso, tkt_nmro FROM enc_vent WHERE eve_codi = 0
), steps AS (
  SELECT *, lead(tkt_nmro) OVER (PARTITION BY bod_codi, nro_reso, pre_reso ORDER BY tkt_nmro) AS following FROM issued
)
SELECT bod_codi, nro_reso, pre_reso, tkt_nmro + 1 AS gap_from, following - 1 AS gap_to, following - tkt_nmro - 1 AS missing
FROM steps WHERE following > tkt_nmro + 1
