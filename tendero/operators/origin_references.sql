WITH h AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(caj_codi, '') AS caj_codi, eve_codi, tkt_nmro, NULLIF(nro_reso, '') AS nro_reso, NULLIF(cod_clte, '') AS cod_clte, NULLIF(pre_reso, '') AS pre_reso, fec_oper, NULLIF(tkt_hora, '') AS tkt_hora, fec_venc, NULLIF(cufe, '') AS cufe, NULLIF(tipo_dev, '') AS tipo_dev, NULLIF(tip_vent, '') AS tip_vent, NULLIF(tkt_esta, '') AS tkt_esta, fec_grab FROM enc_vent),
r AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(nro_reso, '') AS nro_reso, NULLIF(pre_reso, '') AS pre_reso, NULLIF(caj_codi, '') AS caj_codi, fec_reso, nro_inic, nro_fina, NULLIF(fac_elec, '') AS fac_elec FROM res_dian_hist),
cm AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(caj_codi, '') AS caj_codi, eve_codi, tkt_nmro, NULLIF(nro_reso, '') AS nro_reso, NULLIF(bod_orig, '') AS bod_orig, NULLIF(caj_orig, '') AS caj_orig, tkt_orig, NULLIF(nro_reso_orig, '') AS nro_reso_orig, NULLIF(pre_reso_orig, '') AS pre_reso_orig, NULLIF(cod_barr, '') AS cod_barr, can_arti FROM cam_merc),
sel AS (SELECT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, cod_clte, pre_reso, fec_oper, tkt_hora, fec_venc, cufe, tip_vent, tkt_esta FROM h WHERE eve_codi = 21 AND tkt_esta IS NOT NULL AND tkt_esta <> 'X' AND fec_oper BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND bod_codi IS NOT NULL AND caj_codi IS NOT NULL AND tkt_nmro IS NOT NULL),
el AS (SELECT sel.*, r.caj_codi AS res_caj_codi, r.fec_reso, r.nro_inic, r.nro_fina, r.fac_elec FROM sel LEFT JOIN r ON sel.bod_codi = r.bod_codi AND sel.nro_reso = r.nro_reso AND sel.pre_reso = r.pre_reso )
SELECT docs.bod_codi, docs.caj_codi, docs.eve_codi, docs.tkt_nmro, docs.nro_reso,
  CASE WHEN o.origin_type = 0 THEN COALESCE(o.pre_reso_orig, '') || CAST(o.tkt_orig AS VARCHAR) ELSE CAST(o.tkt_orig AS VARCHAR) END AS origin_number,
  o.origin_date,
  CASE WHEN docs.eve_codi = 21 THEN docs.cufe WHEN docs.eve_codi = 0 THEN '' END AS ref_code
FROM (SELECT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, max(cufe) AS cufe FROM el GROUP BY bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso) docs
JOIN (SELECT DISTINCT cm.bod_codi, cm.caj_codi, cm.eve_codi, cm.tkt_nmro, cm.nro_reso, cm.pre_reso_orig, cm.tkt_orig,
        h.fec_oper AS origin_date, h.eve_codi AS origin_type
      FROM cm JOIN h ON cm.bod_orig = h.bod_codi AND cm.caj_orig = h.caj_codi AND cm.tkt_orig = h.tkt_nmro
        AND cm.nro_reso_orig = h.nro_reso) o
  ON docs.bod_codi = o.bod_codi AND docs.caj_codi = o.caj_codi AND docs.tkt_nmro = o.tkt_nmro AND docs.nro_reso = o.nro_reso
