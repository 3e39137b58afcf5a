WITH h AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(caj_codi, '') AS caj_codi, eve_codi, tkt_nmro, NULLIF(nro_reso, '') AS nro_reso, NULLIF(cod_clte, '') AS cod_clte, NULLIF(pre_reso, '') AS pre_reso, fec_oper, NULLIF(tkt_hora, '') AS tkt_hora, fec_venc, NULLIF(cufe, '') AS cufe, NULLIF(tipo_dev, '') AS tipo_dev, NULLIF(tip_vent, '') AS tip_vent, NULLIF(tkt_esta, '') AS tkt_esta, fec_grab FROM enc_vent),
d AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(caj_codi, '') AS caj_codi, eve_codi, tkt_nmro, NULLIF(nro_reso, '') AS nro_reso, tkt_cons, NULLIF(cod_barr, '') AS cod_barr, NULLIF(uni_codi, '') AS uni_codi, can_arti, val_vent, val_unit, val_dcto, ipo_valo, iva_porc, val_frac FROM det_vent),
docs AS (SELECT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, cod_clte, min(fec_oper) AS first_date, max(fec_oper) AS last_date FROM h WHERE h.tkt_esta = 'G' AND h.eve_codi IN (0, 21) GROUP BY bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, cod_clte),
dl AS (SELECT DISTINCT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, tkt_cons, cod_barr, uni_codi, can_arti, val_vent, val_unit, val_dcto, ipo_valo, iva_porc, val_frac FROM d),
amt AS (SELECT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, sum(val_vent) AS amount FROM dl GROUP BY bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso)
SELECT cod_clte, count(CASE WHEN docs.eve_codi = 0 THEN 1 END) AS n_invoices, count(CASE WHEN docs.eve_codi = 21 THEN 1 END) AS n_notes,
  CAST(sum(CASE WHEN docs.eve_codi = 0 THEN amt.amount ELSE -amt.amount END) AS DECIMAL(38,2)) AS net_amount,
  min(first_date) AS first_date, max(last_date) AS last_date
FROM docs LEFT JOIN amt USING (bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso) GROUP BY cod_clte
