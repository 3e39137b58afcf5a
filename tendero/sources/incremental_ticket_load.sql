WITH h AS (SELECT DISTINCT * FROM enc_vent),
l AS (SELECT DISTINCT * FROM det_vent),
days AS (SELECT DISTINCT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, fec_oper FROM h),
early AS (SELECT DISTINCT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, fec_oper FROM h WHERE fec_grab IS NULL OR fec_grab <= TIMESTAMP '2024-10-01'),
hc AS (SELECT fec_oper, count(*) AS n, count(*) FILTER (fec_grab IS NULL OR fec_grab <= TIMESTAMP '2024-10-01') AS first FROM h GROUP BY ALL),
lc AS (SELECT fec_oper, count(*) AS n FROM l JOIN days USING (bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso) GROUP BY ALL),
le AS (SELECT fec_oper, count(*) AS n FROM l JOIN early USING (bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso) GROUP BY ALL)
SELECT hc.fec_oper, hc.first AS headers_before, hc.n AS headers_after, coalesce(le.n, 0) AS lines_before,
       coalesce(lc.n, 0) AS lines_after, hc.first < hc.n AS rewritten
FROM hc LEFT JOIN lc ON lc.fec_oper IS NOT DISTINCT FROM hc.fec_oper LEFT JOIN le ON le.fec_oper IS NOT DISTINCT FROM hc.fec_oper
