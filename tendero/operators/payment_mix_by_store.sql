WITH h AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(caj_codi, '') AS caj_codi, eve_codi, tkt_nmro, NULLIF(nro_reso, '') AS nro_reso, NULLIF(cod_clte, '') AS cod_clte, NULLIF(pre_reso, '') AS pre_reso, fec_oper, NULLIF(tkt_hora, '') AS tkt_hora, fec_venc, NULLIF(cufe, '') AS cufe, NULLIF(tipo_dev, '') AS tipo_dev, NULLIF(tip_vent, '') AS tip_vent, NULLIF(tkt_esta, '') AS tkt_esta, fec_grab FROM enc_vent),
pay AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(caj_codi, '') AS caj_codi, eve_codi, tkt_nmro, NULLIF(nro_reso, '') AS nro_reso, NULLIF(med_codi, '') AS med_codi, val_pago FROM det_pago),
docs AS (SELECT DISTINCT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, strftime(fec_oper, '%Y-%m') AS month FROM h WHERE h.tkt_esta = 'G' AND h.eve_codi = 0),
p AS (SELECT DISTINCT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, med_codi, val_pago FROM pay)
SELECT p.bod_codi, docs.month, p.med_codi, count(*) AS n_payments, CAST(sum(p.val_pago) AS DECIMAL(38,2)) AS amount
FROM p JOIN docs USING (bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso) GROUP BY p.bod_codi, docs.month, p.med_codi
