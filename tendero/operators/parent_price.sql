WITH v AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(cod_barr, '') AS cod_barr, NULLIF(art_desc, '') AS art_desc, iva_porc, ipo_valo, art_pvta, pvp_dife, min_can_dife, NULLIF(est_arti, '') AS est_arti, NULLIF(gru_codi, '') AS gru_codi, NULLIF(lin_codi, '') AS lin_codi, NULLIF(niv3_codi, '') AS niv3_codi, NULLIF(niv4_codi, '') AS niv4_codi FROM art_vent),
f AS (SELECT NULLIF(art_codi_frac, '') AS art_codi_frac, NULLIF(art_codi, '') AS art_codi, NULLIF(art_desc_frac, '') AS art_desc_frac, NULLIF(uni_codi, '') AS uni_codi, val_frac FROM art_frac),
pp AS (SELECT v.bod_codi, v.cod_barr, CAST(CASE WHEN f.art_codi IS NOT NULL THEN COALESCE(p.art_pvta, v.art_pvta) ELSE v.art_pvta END AS DECIMAL(18,2)) AS base_price FROM v LEFT JOIN f ON v.cod_barr = f.art_codi_frac LEFT JOIN v p ON p.bod_codi = v.bod_codi AND p.cod_barr = f.art_codi)
SELECT * FROM pp
