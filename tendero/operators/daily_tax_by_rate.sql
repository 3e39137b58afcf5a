WITH h AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(caj_codi, '') AS caj_codi, eve_codi, tkt_nmro, NULLIF(nro_reso, '') AS nro_reso, NULLIF(cod_clte, '') AS cod_clte, NULLIF(pre_reso, '') AS pre_reso, fec_oper, NULLIF(tkt_hora, '') AS tkt_hora, fec_venc, NULLIF(cufe, '') AS cufe, NULLIF(tipo_dev, '') AS tipo_dev, NULLIF(tip_vent, '') AS tip_vent, NULLIF(tkt_esta, '') AS tkt_esta, fec_grab FROM enc_vent),
r AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(nro_reso, '') AS nro_reso, NULLIF(pre_reso, '') AS pre_reso, NULLIF(caj_codi, '') AS caj_codi, fec_reso, nro_inic, nro_fina, NULLIF(fac_elec, '') AS fac_elec FROM res_dian_hist),
d AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(caj_codi, '') AS caj_codi, eve_codi, tkt_nmro, NULLIF(nro_reso, '') AS nro_reso, tkt_cons, NULLIF(cod_barr, '') AS cod_barr, NULLIF(uni_codi, '') AS uni_codi, can_arti, val_vent, val_unit, val_dcto, ipo_valo, iva_porc, val_frac FROM det_vent),
f AS (SELECT NULLIF(art_codi_frac, '') AS art_codi_frac, NULLIF(art_codi, '') AS art_codi, NULLIF(art_desc_frac, '') AS art_desc_frac, NULLIF(uni_codi, '') AS uni_codi, val_frac FROM art_frac),
m AS (SELECT NULLIF(art_codi, '') AS art_codi, NULLIF(art_desc, '') AS art_desc, NULLIF(uni_codi, '') AS uni_codi, NULLIF(uni_comp, '') AS uni_comp, emb_comp, NULLIF(pum_unid, '') AS pum_unid, pum_cant, NULLIF(nit_codi, '') AS nit_codi, NULLIF(est_arti, '') AS est_arti, NULLIF(env_sicoe, '') AS env_sicoe, art_cosp FROM mae_arti),
sel AS (SELECT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, cod_clte, pre_reso, fec_oper, tkt_hora, fec_venc, cufe, tip_vent, tkt_esta FROM h WHERE eve_codi = 0 AND tkt_esta IS NOT NULL AND tkt_esta <> 'X' AND fec_oper BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND bod_codi IS NOT NULL AND caj_codi IS NOT NULL AND tkt_nmro IS NOT NULL),
el AS (SELECT sel.*, r.caj_codi AS res_caj_codi, r.fec_reso, r.nro_inic, r.nro_fina, r.fac_elec FROM sel JOIN r ON sel.bod_codi = r.bod_codi AND sel.nro_reso = r.nro_reso AND sel.pre_reso = r.pre_reso WHERE r.fac_elec = 'S'),
docs AS (SELECT DISTINCT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, fec_oper FROM el),
keys AS (SELECT DISTINCT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso FROM docs),
sl AS (SELECT d.* FROM (SELECT * FROM d SEMI JOIN keys USING (bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso)) d LEFT JOIN f ON d.cod_barr = f.art_codi_frac JOIN m ON m.art_codi = COALESCE(f.art_codi, d.cod_barr))
SELECT docs.bod_codi, docs.fec_oper, sl.iva_porc, count(DISTINCT (docs.bod_codi, docs.caj_codi, docs.eve_codi, docs.tkt_nmro, docs.nro_reso)) AS n_documents,
  (CAST(((CASE WHEN (CAST(100000000000000 AS HUGEINT)) = 0 THEN NULL ELSE sign(sum((CASE WHEN ((CAST(sl.iva_porc * 100 AS HUGEINT) + 10000)) = 0 THEN NULL ELSE sign(CAST((sl.val_vent - sl.ipo_valo * sl.can_arti) * 100000 AS HUGEINT) * CAST(10000000000000000000 AS HUGEINT)) * sign((CAST(sl.iva_porc * 100 AS HUGEINT) + 10000)) * ((2 * abs(CAST((sl.val_vent - sl.ipo_valo * sl.can_arti) * 100000 AS HUGEINT) * CAST(10000000000000000000 AS HUGEINT)) + abs((CAST(sl.iva_porc * 100 AS HUGEINT) + 10000))) // (2 * abs((CAST(sl.iva_porc * 100 AS HUGEINT) + 10000)))) END))) * sign(CAST(100000000000000 AS HUGEINT)) * ((2 * abs(sum((CASE WHEN ((CAST(sl.iva_porc * 100 AS HUGEINT) + 10000)) = 0 THEN NULL ELSE sign(CAST((sl.val_vent - sl.ipo_valo * sl.can_arti) * 100000 AS HUGEINT) * CAST(10000000000000000000 AS HUGEINT)) * sign((CAST(sl.iva_porc * 100 AS HUGEINT) + 10000)) * ((2 * abs(CAST((sl.val_vent - sl.ipo_valo * sl.can_arti) * 100000 AS HUGEINT) * CAST(10000000000000000000 AS HUGEINT)) + abs((CAST(sl.iva_porc * 100 AS HUGEINT) + 10000))) // (2 * abs((CAST(sl.iva_porc * 100 AS HUGEINT) + 10000)))) END))) + abs(CAST(100000000000000 AS HUGEINT))) // (2 * abs(CAST(100000000000000 AS HUGEINT)))) END)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6))) AS base,
  (CAST(((CASE WHEN (CAST(100000000000000 AS HUGEINT)) = 0 THEN NULL ELSE sign(sum((CAST((sl.val_vent - sl.ipo_valo * sl.can_arti) * 100000 AS HUGEINT) * CAST(1000000000000000 AS HUGEINT) - (CASE WHEN ((CAST(sl.iva_porc * 100 AS HUGEINT) + 10000)) = 0 THEN NULL ELSE sign(CAST((sl.val_vent - sl.ipo_valo * sl.can_arti) * 100000 AS HUGEINT) * CAST(10000000000000000000 AS HUGEINT)) * sign((CAST(sl.iva_porc * 100 AS HUGEINT) + 10000)) * ((2 * abs(CAST((sl.val_vent - sl.ipo_valo * sl.can_arti) * 100000 AS HUGEINT) * CAST(10000000000000000000 AS HUGEINT)) + abs((CAST(sl.iva_porc * 100 AS HUGEINT) + 10000))) // (2 * abs((CAST(sl.iva_porc * 100 AS HUGEINT) + 10000)))) END)))) * sign(CAST(100000000000000 AS HUGEINT)) * ((2 * abs(sum((CAST((sl.val_vent - sl.ipo_valo * sl.can_arti) * 100000 AS HUGEINT) * CAST(1000000000000000 AS HUGEINT) - (CASE WHEN ((CAST(sl.iva_porc * 100 AS HUGEINT) + 10000)) = 0 THEN NULL ELSE sign(CAST((sl.val_vent - sl.ipo_valo * sl.can_arti) * 100000 AS HUGEINT) * CAST(10000000000000000000 AS HUGEINT)) * sign((CAST(sl.iva_porc * 100 AS HUGEINT) + 10000)) * ((2 * abs(CAST((sl.val_vent - sl.ipo_valo * sl.can_arti) * 100000 AS HUGEINT) * CAST(10000000000000000000 AS HUGEINT)) + abs((CAST(sl.iva_porc * 100 AS HUGEINT) + 10000))) // (2 * abs((CAST(sl.iva_porc * 100 AS HUGEINT) + 10000)))) END)))) + abs(CAST(100000000000000 AS HUGEINT))) // (2 * abs(CAST(100000000000000 AS HUGEINT)))) END)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6))) AS vat,
  CAST(sum(sl.val_vent) AS DECIMAL(38,2)) AS gross
FROM sl JOIN docs USING (bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso)
GROUP BY docs.bod_codi, docs.fec_oper, sl.iva_porc
