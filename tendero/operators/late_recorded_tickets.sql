WITH h AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(caj_codi, '') AS caj_codi, eve_codi, tkt_nmro, NULLIF(nro_reso, '') AS nro_reso, NULLIF(cod_clte, '') AS cod_clte, NULLIF(pre_reso, '') AS pre_reso, fec_oper, NULLIF(tkt_hora, '') AS tkt_hora, fec_venc, NULLIF(cufe, '') AS cufe, NULLIF(tipo_dev, '') AS tipo_dev, NULLIF(tip_vent, '') AS tip_vent, NULLIF(tkt_esta, '') AS tkt_esta, fec_grab FROM enc_vent)
SELECT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, fec_oper, fec_grab,
  CAST((epoch_us(fec_grab) - epoch_us(CAST(fec_oper + 1 AS TIMESTAMP))) // 3600000000 AS BIGINT) AS delay_hours
FROM (SELECT DISTINCT * FROM h) x
WHERE fec_grab IS NOT NULL AND fec_oper IS NOT NULL AND fec_grab > CAST(fec_oper + 1 AS TIMESTAMP) + INTERVAL 24 HOUR
