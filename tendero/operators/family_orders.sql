WITH oh AS (SELECT NULLIF(bod_codi, '') AS bod_codi, tkt_nmro, eve_codi, NULLIF(tkt_esta, '') AS tkt_esta, fec_venc FROM enc_vent_pedi),
ol AS (SELECT NULLIF(bod_codi, '') AS bod_codi, tkt_nmro, eve_codi, NULLIF(cod_barr, '') AS cod_barr, can_arti, val_frac FROM det_vent_pedi),
f AS (SELECT NULLIF(art_codi_frac, '') AS art_codi_frac, NULLIF(art_codi, '') AS art_codi, NULLIF(art_desc_frac, '') AS art_desc_frac, NULLIF(uni_codi, '') AS uni_codi, val_frac FROM art_frac),
ooq AS (SELECT ol.bod_codi, ol.cod_barr, CAST(sum((CASE ol.eve_codi WHEN 0 THEN 1 WHEN 21 THEN -1 END) * ol.can_arti * (CASE WHEN ol.val_frac IS NULL OR ol.val_frac = 0 THEN 1 ELSE ol.val_frac END)) AS DECIMAL(38,6)) AS quantity FROM oh JOIN ol ON oh.bod_codi = ol.bod_codi AND oh.tkt_nmro = ol.tkt_nmro AND oh.eve_codi = ol.eve_codi WHERE oh.tkt_esta = 'G' AND oh.eve_codi IN (0, 21) AND oh.fec_venc >= DATE '2024-12-31' GROUP BY ol.bod_codi, ol.cod_barr),
fo AS (SELECT s.bod_codi, s.cod_barr, COALESCE(f.art_codi, s.cod_barr) AS family, s.quantity, CAST(sum(s.quantity) OVER (PARTITION BY s.bod_codi, COALESCE(f.art_codi, s.cod_barr)) AS DECIMAL(38,6)) AS family_quantity FROM ooq s LEFT JOIN f ON s.cod_barr = f.art_codi_frac)
SELECT * FROM fo
