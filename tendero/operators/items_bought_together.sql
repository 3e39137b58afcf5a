WITH b AS (
  SELECT DISTINCT l.bod_codi, l.caj_codi, l.eve_codi, l.tkt_nmro, l.nro_reso, coalesce(f.art_codi, l.cod_barr) AS item
  FROM det_vent l SEMI JOIN (SELECT * FROM enc_vent WHERE tkt_esta = 'G' AND eve_codi = 0 AND fec_oper BETWEEN DATE '2024-01-01' AND DATE '2024-12-31') h
    USING (bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso)
  LEFT JOIN art_frac f ON f.art_codi_frac = l.cod_barr
  WHERE coalesce(f.art_codi, l.cod_barr) IN (SELECT art_codi FROM mae_arti)),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso FROM b)),
one AS (SELECT item, count(*) AS n FROM b GROUP BY item),
two AS (SELECT x.item AS item_a, y.item AS item_b, count(*) AS n_together
        FROM b x JOIN b y USING (bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso) WHERE x.item < y.item GROUP BY ALL HAVING count(*) >= 5)
SELECT item_a, item_b, n_together, a.n AS n_a, c.n AS n_b, n_together::DOUBLE * n.n / (a.n::DOUBLE * c.n) AS lift
FROM two JOIN one a ON a.item = item_a JOIN one c ON c.item = item_b, n
