WITH d AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(caj_codi, '') AS caj_codi, eve_codi, tkt_nmro, NULLIF(nro_reso, '') AS nro_reso, tkt_cons, NULLIF(cod_barr, '') AS cod_barr, NULLIF(uni_codi, '') AS uni_codi, can_arti, val_vent, val_unit, val_dcto, ipo_valo, iva_porc, val_frac FROM det_vent),
f AS (SELECT NULLIF(art_codi_frac, '') AS art_codi_frac, NULLIF(art_codi, '') AS art_codi, NULLIF(art_desc_frac, '') AS art_desc_frac, NULLIF(uni_codi, '') AS uni_codi, val_frac FROM art_frac),
m AS (SELECT NULLIF(art_codi, '') AS art_codi, NULLIF(art_desc, '') AS art_desc, NULLIF(uni_codi, '') AS uni_codi, NULLIF(uni_comp, '') AS uni_comp, emb_comp, NULLIF(pum_unid, '') AS pum_unid, pum_cant, NULLIF(nit_codi, '') AS nit_codi, NULLIF(est_arti, '') AS est_arti, NULLIF(env_sicoe, '') AS env_sicoe, art_cosp FROM mae_arti)
SELECT d.bod_codi, d.caj_codi, d.eve_codi, d.tkt_nmro, d.nro_reso, d.tkt_cons, d.cod_barr, CAST(row_number() OVER (PARTITION BY d.bod_codi, d.caj_codi, d.eve_codi, d.tkt_nmro, d.nro_reso ORDER BY d.tkt_cons ASC NULLS FIRST, d.cod_barr COLLATE "binary" ASC NULLS FIRST, d.val_vent ASC NULLS FIRST, d.can_arti ASC NULLS FIRST) AS INTEGER) AS line_no FROM d LEFT JOIN f ON d.cod_barr = f.art_codi_frac JOIN m ON m.art_codi = COALESCE(f.art_codi, d.cod_barr)
