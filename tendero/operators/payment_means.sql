WITH h AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(caj_codi, '') AS caj_codi, eve_codi, tkt_nmro, NULLIF(nro_reso, '') AS nro_reso, NULLIF(cod_clte, '') AS cod_clte, NULLIF(pre_reso, '') AS pre_reso, fec_oper, NULLIF(tkt_hora, '') AS tkt_hora, fec_venc, NULLIF(cufe, '') AS cufe, NULLIF(tipo_dev, '') AS tipo_dev, NULLIF(tip_vent, '') AS tip_vent, NULLIF(tkt_esta, '') AS tkt_esta, fec_grab FROM enc_vent),
r AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(nro_reso, '') AS nro_reso, NULLIF(pre_reso, '') AS pre_reso, NULLIF(caj_codi, '') AS caj_codi, fec_reso, nro_inic, nro_fina, NULLIF(fac_elec, '') AS fac_elec FROM res_dian_hist),
pay AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(caj_codi, '') AS caj_codi, eve_codi, tkt_nmro, NULLIF(nro_reso, '') AS nro_reso, NULLIF(med_codi, '') AS med_codi, val_pago FROM det_pago),
sel AS (SELECT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, cod_clte, pre_reso, fec_oper, tkt_hora, fec_venc, cufe, tip_vent, tkt_esta FROM h WHERE eve_codi = 0 AND tkt_esta IS NOT NULL AND tkt_esta <> 'X' AND fec_oper BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND bod_codi IS NOT NULL AND caj_codi IS NOT NULL AND tkt_nmro IS NOT NULL),
el AS (SELECT sel.*, r.caj_codi AS res_caj_codi, r.fec_reso, r.nro_inic, r.nro_fina, r.fac_elec FROM sel JOIN r ON sel.bod_codi = r.bod_codi AND sel.nro_reso = r.nro_reso AND sel.pre_reso = r.pre_reso WHERE r.fac_elec = 'S')
SELECT docs.bod_codi, docs.caj_codi, docs.eve_codi, docs.tkt_nmro, docs.nro_reso,
  CASE pay.med_codi WHEN '01' THEN '10' WHEN '02' THEN '48' WHEN '03' THEN '48' END AS method_code,
  CAST(CASE WHEN docs.tip_vent IN ('1','2','3') THEN 1 WHEN docs.tip_vent IN ('4','5') THEN 2 END AS INTEGER) AS terms_code,
  docs.fec_venc AS due_date
FROM (SELECT DISTINCT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, tip_vent, fec_venc FROM el) docs
JOIN pay USING (bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso)
WHERE pay.med_codi IN ('01', '02', '03')
