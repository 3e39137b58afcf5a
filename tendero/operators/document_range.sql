WITH h AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(caj_codi, '') AS caj_codi, eve_codi, tkt_nmro, NULLIF(nro_reso, '') AS nro_reso, NULLIF(cod_clte, '') AS cod_clte, NULLIF(pre_reso, '') AS pre_reso, fec_oper, NULLIF(tkt_hora, '') AS tkt_hora, fec_venc, NULLIF(cufe, '') AS cufe, NULLIF(tipo_dev, '') AS tipo_dev, NULLIF(tip_vent, '') AS tip_vent, NULLIF(tkt_esta, '') AS tkt_esta, fec_grab FROM enc_vent),
sel AS (SELECT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, cod_clte, pre_reso, fec_oper, tkt_hora, fec_venc, cufe, tip_vent, tkt_esta FROM h WHERE eve_codi = 0 AND tkt_esta IS NOT NULL AND tkt_esta <> 'X' AND fec_oper BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND bod_codi IS NOT NULL AND caj_codi IS NOT NULL AND tkt_nmro IS NOT NULL)
SELECT * FROM (
  SELECT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, row_number() OVER (ORDER BY tkt_nmro ASC NULLS FIRST, bod_codi COLLATE "binary" ASC NULLS FIRST,
      caj_codi COLLATE "binary" ASC NULLS FIRST, eve_codi ASC NULLS FIRST, nro_reso COLLATE "binary" ASC NULLS FIRST,
      fec_oper ASC NULLS FIRST) AS row_no, fec_oper
  FROM sel) t
WHERE row_no BETWEEN 1 AND 250
