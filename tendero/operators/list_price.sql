WITH v AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(cod_barr, '') AS cod_barr, NULLIF(art_desc, '') AS art_desc, iva_porc, ipo_valo, art_pvta, pvp_dife, min_can_dife, NULLIF(est_arti, '') AS est_arti, NULLIF(gru_codi, '') AS gru_codi, NULLIF(lin_codi, '') AS lin_codi, NULLIF(niv3_codi, '') AS niv3_codi, NULLIF(niv4_codi, '') AS niv4_codi FROM art_vent),
f AS (SELECT NULLIF(art_codi_frac, '') AS art_codi_frac, NULLIF(art_codi, '') AS art_codi, NULLIF(art_desc_frac, '') AS art_desc_frac, NULLIF(uni_codi, '') AS uni_codi, val_frac FROM art_frac),
m AS (SELECT NULLIF(art_codi, '') AS art_codi, NULLIF(art_desc, '') AS art_desc, NULLIF(uni_codi, '') AS uni_codi, NULLIF(uni_comp, '') AS uni_comp, emb_comp, NULLIF(pum_unid, '') AS pum_unid, pum_cant, NULLIF(nit_codi, '') AS nit_codi, NULLIF(est_arti, '') AS est_arti, NULLIF(env_sicoe, '') AS env_sicoe, art_cosp FROM mae_arti),
sell AS (SELECT v.bod_codi, v.cod_barr, COALESCE(f.art_codi, v.cod_barr) AS parent_code FROM v LEFT JOIN f ON v.cod_barr = f.art_codi_frac JOIN m ON m.art_codi = COALESCE(f.art_codi, v.cod_barr) WHERE v.est_arti = 'A' AND m.env_sicoe = 'S'),
pp AS (SELECT v.bod_codi, v.cod_barr, CAST(CASE WHEN f.art_codi IS NOT NULL THEN COALESCE(p.art_pvta, v.art_pvta) ELSE v.art_pvta END AS DECIMAL(18,2)) AS base_price FROM v LEFT JOIN f ON v.cod_barr = f.art_codi_frac LEFT JOIN v p ON p.bod_codi = v.bod_codi AND p.cod_barr = f.art_codi)
SELECT s.bod_codi, s.cod_barr,
  CAST(round(pp.base_price * (CASE WHEN f.art_codi_frac IS NOT NULL THEN m.emb_comp ELSE CAST(1 AS DECIMAL(12,3)) END), 0) AS DECIMAL(38,0)) AS price
FROM sell s LEFT JOIN pp ON pp.bod_codi = s.bod_codi AND pp.cod_barr = s.cod_barr
LEFT JOIN f ON s.cod_barr = f.art_codi_frac LEFT JOIN m ON m.art_codi = s.parent_code
