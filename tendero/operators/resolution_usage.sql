WITH h AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(caj_codi, '') AS caj_codi, eve_codi, tkt_nmro, NULLIF(nro_reso, '') AS nro_reso, NULLIF(pre_reso, '') AS pre_reso, fec_oper FROM enc_vent),
r AS (SELECT DISTINCT NULLIF(bod_codi, '') AS bod_codi, NULLIF(caj_codi, '') AS caj_codi, NULLIF(nro_reso, '') AS nro_reso, NULLIF(pre_reso, '') AS pre_reso, fec_reso, nro_inic, nro_fina FROM res_dian_hist),
t AS (SELECT bod_codi, caj_codi, nro_reso, pre_reso, tkt_nmro, max(fec_oper) AS fec_oper FROM h WHERE eve_codi = 0 GROUP BY bod_codi, caj_codi, nro_reso, pre_reso, tkt_nmro),
u AS (SELECT r.bod_codi, r.caj_codi, r.nro_reso, r.pre_reso, r.fec_reso, r.nro_inic, r.nro_fina,
        count(*) FILTER (WHERE t.tkt_nmro BETWEEN r.nro_inic AND r.nro_fina) AS used_numbers,
        max(t.tkt_nmro) FILTER (WHERE t.tkt_nmro BETWEEN r.nro_inic AND r.nro_fina) AS last_number,
        count(*) FILTER (WHERE NOT (t.tkt_nmro BETWEEN r.nro_inic AND r.nro_fina)) AS out_of_range_numbers,
        max(t.fec_oper) FILTER (WHERE t.tkt_nmro BETWEEN r.nro_inic AND r.nro_fina) AS last_used_on
      FROM t JOIN r ON t.bod_codi = r.bod_codi AND t.caj_codi = r.caj_codi AND t.nro_reso = r.nro_reso AND t.pre_reso = r.pre_reso
      GROUP BY r.bod_codi, r.caj_codi, r.nro_reso, r.pre_reso, r.fec_reso, r.nro_inic, r.nro_fina)
SELECT r.bod_codi, r.caj_codi, r.nro_reso, r.pre_reso, r.fec_reso,
       CASE WHEN r.fec_reso = last_day(r.fec_reso) THEN last_day(CAST(r.fec_reso + INTERVAL 12 MONTH AS DATE)) ELSE CAST(r.fec_reso + INTERVAL 12 MONTH AS DATE) END AS valid_to,
       r.nro_inic, r.nro_fina,
       coalesce(u.used_numbers, 0) AS used_numbers, u.last_number, coalesce(u.out_of_range_numbers, 0) AS out_of_range_numbers,
       r.nro_fina - coalesce(u.last_number, r.nro_inic - 1) AS remaining_numbers, u.last_used_on
FROM r LEFT JOIN u ON r.bod_codi IS NOT DISTINCT FROM u.bod_codi AND r.caj_codi IS NOT DISTINCT FROM u.caj_codi
  AND r.nro_reso IS NOT DISTINCT FROM u.nro_reso AND r.pre_reso IS NOT DISTINCT FROM u.pre_reso
  AND r.fec_reso IS NOT DISTINCT FROM u.fec_reso AND r.nro_inic IS NOT DISTINCT FROM u.nro_inic AND r.nro_fina IS NOT DISTINCT FROM u.nro_fina
