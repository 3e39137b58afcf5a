WITH h AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(caj_codi, '') AS caj_codi, eve_codi, tkt_nmro, NULLIF(nro_reso, '') AS nro_reso, NULLIF(cod_clte, '') AS cod_clte, NULLIF(pre_reso, '') AS pre_reso, fec_oper, NULLIF(tkt_hora, '') AS tkt_hora, fec_venc, NULLIF(cufe, '') AS cufe, NULLIF(tipo_dev, '') AS tipo_dev, NULLIF(tip_vent, '') AS tip_vent, NULLIF(tkt_esta, '') AS tkt_esta, fec_grab FROM enc_vent),
d AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(caj_codi, '') AS caj_codi, eve_codi, tkt_nmro, NULLIF(nro_reso, '') AS nro_reso, tkt_cons, NULLIF(cod_barr, '') AS cod_barr, NULLIF(uni_codi, '') AS uni_codi, can_arti, val_vent, val_unit, val_dcto, ipo_valo, iva_porc, val_frac FROM det_vent),
dns AS (SELECT d.bod_codi, d.cod_barr, CAST(sum((CASE d.eve_codi WHEN 0 THEN 1 WHEN 21 THEN -1 END) * d.can_arti * (CASE WHEN d.val_frac IS NULL OR d.val_frac = 0 THEN 1 ELSE d.val_frac END)) AS DECIMAL(38,6)) AS quantity FROM h JOIN d ON h.bod_codi = d.bod_codi AND h.caj_codi = d.caj_codi AND h.eve_codi = d.eve_codi AND h.tkt_nmro = d.tkt_nmro WHERE h.tkt_esta = 'G' AND h.fec_oper = DATE '2024-12-31' AND h.eve_codi IN (0, 21) GROUP BY d.bod_codi, d.cod_barr)
SELECT * FROM dns
