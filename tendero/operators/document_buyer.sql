WITH h AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(caj_codi, '') AS caj_codi, eve_codi, tkt_nmro, NULLIF(nro_reso, '') AS nro_reso, NULLIF(cod_clte, '') AS cod_clte, NULLIF(pre_reso, '') AS pre_reso, fec_oper, NULLIF(tkt_hora, '') AS tkt_hora, fec_venc, NULLIF(cufe, '') AS cufe, NULLIF(tipo_dev, '') AS tipo_dev, NULLIF(tip_vent, '') AS tip_vent, NULLIF(tkt_esta, '') AS tkt_esta, fec_grab FROM enc_vent),
r AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(nro_reso, '') AS nro_reso, NULLIF(pre_reso, '') AS pre_reso, NULLIF(caj_codi, '') AS caj_codi, fec_reso, nro_inic, nro_fina, NULLIF(fac_elec, '') AS fac_elec FROM res_dian_hist),
c AS (SELECT NULLIF(cod_tarj, '') AS cod_tarj, NULLIF(tip_clte, '') AS tip_clte, NULLIF(ide_tipo, '') AS ide_tipo, NULLIF(cedula, '') AS cedula, NULLIF(nit_desc, '') AS nit_desc, NULLIF(div_nit, '') AS div_nit, NULLIF(nombres, '') AS nombres, NULLIF(apellidos, '') AS apellidos, NULLIF(cli_nom1, '') AS cli_nom1, NULLIF(cli_nom2, '') AS cli_nom2, NULLIF(cli_ape1, '') AS cli_ape1, NULLIF(cli_ape2, '') AS cli_ape2, NULLIF(direccion, '') AS direccion, NULLIF(telefono, '') AS telefono, NULLIF(fac_elec_email, '') AS fac_elec_email, NULLIF(cod_pais, '') AS cod_pais, NULLIF(mun_codi, '') AS mun_codi, cod_ciud FROM cliente),
sel AS (SELECT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, cod_clte, pre_reso, fec_oper, tkt_hora, fec_venc, cufe, tip_vent, tkt_esta FROM h WHERE eve_codi = 0 AND tkt_esta IS NOT NULL AND tkt_esta <> 'X' AND fec_oper BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND bod_codi IS NOT NULL AND caj_codi IS NOT NULL AND tkt_nmro IS NOT NULL),
el AS (SELECT sel.*, r.caj_codi AS res_caj_codi, r.fec_reso, r.nro_inic, r.nro_fina, r.fac_elec FROM sel JOIN r ON sel.bod_codi = r.bod_codi AND sel.nro_reso = r.nro_reso AND sel.pre_reso = r.pre_reso WHERE r.fac_elec = 'S')
SELECT el.bod_codi, el.caj_codi, el.eve_codi, el.tkt_nmro, el.nro_reso, el.cod_clte, c.tip_clte, c.ide_tipo, c.cedula, c.fac_elec_email FROM el JOIN c ON el.cod_clte = c.cod_tarj
