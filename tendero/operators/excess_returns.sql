WITH posted AS (
  SELECT DISTINCT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso FROM enc_vent WHERE eve_codi = 21 AND tkt_esta = 'G'
), returned AS (
  SELECT bod_orig, caj_orig, tkt_orig, nro_reso_orig, cod_barr, sum(coalesce(can_arti, 0)) AS returned,
         count(DISTINCT (bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso)) AS n_notes
  FROM (SELECT DISTINCT * FROM cam_merc) SEMI JOIN posted USING (bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso)
  GROUP BY ALL
), sold AS (
  SELECT bod_codi, caj_codi, tkt_nmro, nro_reso, cod_barr, sum(coalesce(can_arti, 0)) AS sold
  FROM (SELECT DISTINCT * FROM det_vent WHERE eve_codi = 0) GROUP BY ALL
)
SELECT r.bod_orig, r.caj_orig, r.tkt_orig, r.nro_reso_orig, r.cod_barr, coalesce(s.sold, 0) AS sold, r.returned, r.n_notes,
       EXISTS (FROM enc_vent h WHERE h.eve_codi = 0 AND h.bod_codi = r.bod_orig AND h.caj_codi = r.caj_orig
               AND h.tkt_nmro = r.tkt_orig AND h.nro_reso = r.nro_reso_orig) AS origin_found
FROM returned r LEFT JOIN sold s ON s.bod_codi = r.bod_orig AND s.caj_codi = r.caj_orig AND s.tkt_nmro = r.tkt_orig
  AND s.nro_reso = r.nro_reso_orig AND s.cod_barr = r.cod_barr
WHERE r.returned > coalesce(s.sold, 0)
