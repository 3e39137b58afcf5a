WITH h AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(caj_codi, '') AS caj_codi, eve_codi, tkt_nmro, NULLIF(nro_reso, '') AS nro_reso, NULLIF(cod_clte, '') AS cod_clte, NULLIF(pre_reso, '') AS pre_reso, fec_oper, NULLIF(tkt_hora, '') AS tkt_hora, fec_venc, NULLIF(cufe, '') AS cufe, NULLIF(tipo_dev, '') AS tipo_dev, NULLIF(tip_vent, '') AS tip_vent, NULLIF(tkt_esta, '') AS tkt_esta, fec_grab FROM enc_vent),
d AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(caj_codi, '') AS caj_codi, eve_codi, tkt_nmro, NULLIF(nro_reso, '') AS nro_reso, tkt_cons, NULLIF(cod_barr, '') AS cod_barr, NULLIF(uni_codi, '') AS uni_codi, can_arti, val_vent, val_unit, val_dcto, ipo_valo, iva_porc, val_frac FROM det_vent),
f AS (SELECT NULLIF(art_codi_frac, '') AS art_codi_frac, NULLIF(art_codi, '') AS art_codi, NULLIF(art_desc_frac, '') AS art_desc_frac, NULLIF(uni_codi, '') AS uni_codi, val_frac FROM art_frac),
oh AS (SELECT NULLIF(bod_codi, '') AS bod_codi, tkt_nmro, eve_codi, NULLIF(tkt_esta, '') AS tkt_esta, fec_venc FROM enc_vent_pedi),
ol AS (SELECT NULLIF(bod_codi, '') AS bod_codi, tkt_nmro, eve_codi, NULLIF(cod_barr, '') AS cod_barr, can_arti, val_frac FROM det_vent_pedi),
inv AS (SELECT NULLIF(emp_codi, '') AS emp_codi, NULLIF(bod_codi, '') AS bod_codi, NULLIF(art_codi, '') AS art_codi, NULLIF(per_codi, '') AS per_codi, can_real FROM inv_sald),
v AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(cod_barr, '') AS cod_barr, NULLIF(art_desc, '') AS art_desc, iva_porc, ipo_valo, art_pvta, pvp_dife, min_can_dife, NULLIF(est_arti, '') AS est_arti, NULLIF(gru_codi, '') AS gru_codi, NULLIF(lin_codi, '') AS lin_codi, NULLIF(niv3_codi, '') AS niv3_codi, NULLIF(niv4_codi, '') AS niv4_codi FROM art_vent),
dns AS (SELECT d.bod_codi, d.cod_barr, CAST(sum((CASE d.eve_codi WHEN 0 THEN 1 WHEN 21 THEN -1 END) * d.can_arti * (CASE WHEN d.val_frac IS NULL OR d.val_frac = 0 THEN 1 ELSE d.val_frac END)) AS DECIMAL(38,6)) AS quantity FROM h JOIN d ON h.bod_codi = d.bod_codi AND h.caj_codi = d.caj_codi AND h.eve_codi = d.eve_codi AND h.tkt_nmro = d.tkt_nmro WHERE h.tkt_esta = 'G' AND h.fec_oper = DATE '2024-12-31' AND h.eve_codi IN (0, 21) GROUP BY d.bod_codi, d.cod_barr),
fs AS (SELECT s.bod_codi, s.cod_barr, COALESCE(f.art_codi, s.cod_barr) AS family, s.quantity, CAST(sum(s.quantity) OVER (PARTITION BY s.bod_codi, COALESCE(f.art_codi, s.cod_barr)) AS DECIMAL(38,6)) AS family_quantity FROM dns s LEFT JOIN f ON s.cod_barr = f.art_codi_frac),
ooq AS (SELECT ol.bod_codi, ol.cod_barr, CAST(sum((CASE ol.eve_codi WHEN 0 THEN 1 WHEN 21 THEN -1 END) * ol.can_arti * (CASE WHEN ol.val_frac IS NULL OR ol.val_frac = 0 THEN 1 ELSE ol.val_frac END)) AS DECIMAL(38,6)) AS quantity FROM oh JOIN ol ON oh.bod_codi = ol.bod_codi AND oh.tkt_nmro = ol.tkt_nmro AND oh.eve_codi = ol.eve_codi WHERE oh.tkt_esta = 'G' AND oh.eve_codi IN (0, 21) AND oh.fec_venc >= DATE '2024-12-31' GROUP BY ol.bod_codi, ol.cod_barr),
fo AS (SELECT s.bod_codi, s.cod_barr, COALESCE(f.art_codi, s.cod_barr) AS family, s.quantity, CAST(sum(s.quantity) OVER (PARTITION BY s.bod_codi, COALESCE(f.art_codi, s.cod_barr)) AS DECIMAL(38,6)) AS family_quantity FROM ooq s LEFT JOIN f ON s.cod_barr = f.art_codi_frac),
ytd AS (SELECT bod_codi, art_codi, CAST(sum(COALESCE(can_real, 0)) AS DECIMAL(22,3)) AS balance FROM inv WHERE emp_codi = '1' AND per_codi BETWEEN '202400' AND '202412' GROUP BY bod_codi, art_codi),
net AS (SELECT v.bod_codi, v.cod_barr, f.val_frac AS pack_factor, CAST(COALESCE(ytd.balance, 0) - COALESCE(fs.family_quantity, 0) - COALESCE(fo.family_quantity, 0) AS DECIMAL(38,6)) AS net FROM v LEFT JOIN f ON v.cod_barr = f.art_codi_frac LEFT JOIN ytd ON ytd.bod_codi = v.bod_codi AND ytd.art_codi = COALESCE(f.art_codi, v.cod_barr) LEFT JOIN fs ON fs.bod_codi = v.bod_codi AND fs.cod_barr = v.cod_barr LEFT JOIN fo ON fo.bod_codi = v.bod_codi AND fo.cod_barr = v.cod_barr)
SELECT * FROM (SELECT bod_codi, cod_barr, net, CAST(CASE WHEN CAST((CASE WHEN pack_factor IS NULL OR pack_factor = 0 THEN 1 ELSE pack_factor END) * 1000 AS HUGEINT) >= 1000 THEN CAST(net * 1000000 AS HUGEINT) // (CAST((CASE WHEN pack_factor IS NULL OR pack_factor = 0 THEN 1 ELSE pack_factor END) * 1000 AS HUGEINT) * 1000) ELSE (CAST(net * 1000000 AS HUGEINT) * CAST((CASE WHEN pack_factor IS NULL OR pack_factor = 0 THEN 1 ELSE pack_factor END) * 1000 AS HUGEINT)) // 1000000000 END AS BIGINT) AS quantity FROM net) t WHERE quantity < 0
