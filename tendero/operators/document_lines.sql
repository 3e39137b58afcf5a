WITH h AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(caj_codi, '') AS caj_codi, eve_codi, tkt_nmro, NULLIF(nro_reso, '') AS nro_reso, NULLIF(cod_clte, '') AS cod_clte, NULLIF(pre_reso, '') AS pre_reso, fec_oper, NULLIF(tkt_hora, '') AS tkt_hora, fec_venc, NULLIF(cufe, '') AS cufe, NULLIF(tipo_dev, '') AS tipo_dev, NULLIF(tip_vent, '') AS tip_vent, NULLIF(tkt_esta, '') AS tkt_esta, fec_grab FROM enc_vent),
r AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(nro_reso, '') AS nro_reso, NULLIF(pre_reso, '') AS pre_reso, NULLIF(caj_codi, '') AS caj_codi, fec_reso, nro_inic, nro_fina, NULLIF(fac_elec, '') AS fac_elec FROM res_dian_hist),
d AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(caj_codi, '') AS caj_codi, eve_codi, tkt_nmro, NULLIF(nro_reso, '') AS nro_reso, tkt_cons, NULLIF(cod_barr, '') AS cod_barr, NULLIF(uni_codi, '') AS uni_codi, can_arti, val_vent, val_unit, val_dcto, ipo_valo, iva_porc, val_frac FROM det_vent),
sel AS (SELECT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, cod_clte, pre_reso, fec_oper, tkt_hora, fec_venc, cufe, tip_vent, tkt_esta FROM h WHERE eve_codi = 0 AND tkt_esta IS NOT NULL AND tkt_esta <> 'X' AND fec_oper BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND bod_codi IS NOT NULL AND caj_codi IS NOT NULL AND tkt_nmro IS NOT NULL),
el AS (SELECT sel.*, r.caj_codi AS res_caj_codi, r.fec_reso, r.nro_inic, r.nro_fina, r.fac_elec FROM sel JOIN r ON sel.bod_codi = r.bod_codi AND sel.nro_reso = r.nro_reso AND sel.pre_reso = r.pre_reso WHERE r.fac_elec = 'S')
SELECT d.bod_codi, d.caj_codi, d.eve_codi, d.tkt_nmro, d.nro_reso, d.tkt_cons, d.cod_barr, d.can_arti, d.val_vent FROM d JOIN el ON d.bod_codi = el.bod_codi AND d.caj_codi = el.caj_codi AND d.eve_codi = el.eve_codi AND d.tkt_nmro = el.tkt_nmro AND d.nro_reso = el.nro_reso
