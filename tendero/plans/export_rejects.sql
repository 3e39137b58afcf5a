WITH h AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(caj_codi, '') AS caj_codi, eve_codi, tkt_nmro, NULLIF(nro_reso, '') AS nro_reso, NULLIF(cod_clte, '') AS cod_clte, NULLIF(pre_reso, '') AS pre_reso, fec_oper, NULLIF(tkt_hora, '') AS tkt_hora, fec_venc, NULLIF(cufe, '') AS cufe, NULLIF(tipo_dev, '') AS tipo_dev, NULLIF(tip_vent, '') AS tip_vent, NULLIF(tkt_esta, '') AS tkt_esta, fec_grab FROM enc_vent),
r AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(nro_reso, '') AS nro_reso, NULLIF(pre_reso, '') AS pre_reso, NULLIF(caj_codi, '') AS caj_codi, fec_reso, nro_inic, nro_fina, NULLIF(fac_elec, '') AS fac_elec FROM res_dian_hist),
d AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(caj_codi, '') AS caj_codi, eve_codi, tkt_nmro, NULLIF(nro_reso, '') AS nro_reso, tkt_cons, NULLIF(cod_barr, '') AS cod_barr, NULLIF(uni_codi, '') AS uni_codi, can_arti, val_vent, val_unit, val_dcto, ipo_valo, iva_porc, val_frac FROM det_vent),
f AS (SELECT NULLIF(art_codi_frac, '') AS art_codi_frac, NULLIF(art_codi, '') AS art_codi, NULLIF(art_desc_frac, '') AS art_desc_frac, NULLIF(uni_codi, '') AS uni_codi, val_frac FROM art_frac),
m AS (SELECT NULLIF(art_codi, '') AS art_codi, NULLIF(art_desc, '') AS art_desc, NULLIF(uni_codi, '') AS uni_codi, NULLIF(uni_comp, '') AS uni_comp, emb_comp, NULLIF(pum_unid, '') AS pum_unid, pum_cant, NULLIF(nit_codi, '') AS nit_codi, NULLIF(est_arti, '') AS est_arti, NULLIF(env_sicoe, '') AS env_sicoe, art_cosp FROM mae_arti),
c AS (SELECT NULLIF(cod_tarj, '') AS cod_tarj, NULLIF(tip_clte, '') AS tip_clte, NULLIF(ide_tipo, '') AS ide_tipo, NULLIF(cedula, '') AS cedula, NULLIF(nit_desc, '') AS nit_desc, NULLIF(div_nit, '') AS div_nit, NULLIF(nombres, '') AS nombres, NULLIF(apellidos, '') AS apellidos, NULLIF(cli_nom1, '') AS cli_nom1, NULLIF(cli_nom2, '') AS cli_nom2, NULLIF(cli_ape1, '') AS cli_ape1, NULLIF(cli_ape2, '') AS cli_ape2, NULLIF(direccion, '') AS direccion, NULLIF(telefono, '') AS telefono, NULLIF(fac_elec_email, '') AS fac_elec_email, NULLIF(cod_pais, '') AS cod_pais, NULLIF(mun_codi, '') AS mun_codi, cod_ciud FROM cliente),
sel AS (SELECT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, cod_clte, pre_reso, fec_oper, tkt_hora, fec_venc, cufe, tip_vent, tkt_esta FROM h WHERE eve_codi = 0 AND tkt_esta IS NOT NULL AND tkt_esta <> 'X' AND fec_oper BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND bod_codi IS NOT NULL AND caj_codi IS NOT NULL AND tkt_nmro IS NOT NULL),
el AS (SELECT sel.*, r.caj_codi AS res_caj_codi, r.fec_reso, r.nro_inic, r.nro_fina, r.fac_elec FROM sel JOIN r ON sel.bod_codi = r.bod_codi AND sel.nro_reso = r.nro_reso AND sel.pre_reso = r.pre_reso WHERE r.fac_elec = 'S'),
mani AS (SELECT *, count(*) OVER (PARTITION BY file_name) AS name_count FROM (SELECT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, fec_oper, CASE eve_codi WHEN 0 THEN 'FC' WHEN 21 THEN 'NC' ELSE '' END || CAST(tkt_nmro AS VARCHAR) || COALESCE(strftime(fec_oper, '%Y%m%d'), '') || '_' || COALESCE(bod_codi, '') || '_' || COALESCE(caj_codi, '') || '.xml' AS file_name FROM (SELECT DISTINCT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, fec_oper FROM el) x) y),
keys AS (SELECT DISTINCT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso FROM el),
facts AS (SELECT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, count(*) AS n_rows, max(CASE WHEN cod_clte IN (SELECT cod_tarj FROM c) THEN 0 ELSE 1 END) AS unknown FROM el GROUP BY bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso),
lf AS (SELECT d.bod_codi, d.caj_codi, d.eve_codi, d.tkt_nmro, d.nro_reso, count(*) AS n_lines, count(m.art_codi) AS n_kept, count(CASE WHEN m.art_codi IS NOT NULL AND (d.can_arti IS NULL OR d.can_arti = 0) THEN 1 END) AS n_zero FROM (SELECT * FROM d SEMI JOIN keys USING (bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso)) d LEFT JOIN f ON d.cod_barr = f.art_codi_frac LEFT JOIN m ON m.art_codi = COALESCE(f.art_codi, d.cod_barr) GROUP BY ALL),
nm AS (SELECT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, max(name_count) AS names FROM mani GROUP BY bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso),
rej AS (
SELECT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, 'duplicate_key' AS reason FROM facts WHERE n_rows > 1
UNION ALL SELECT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, 'unknown_buyer' FROM facts WHERE unknown = 1
UNION ALL SELECT facts.bod_codi, facts.caj_codi, facts.eve_codi, facts.tkt_nmro, facts.nro_reso, 'no_lines' FROM facts LEFT JOIN lf USING (bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso) WHERE COALESCE(n_kept, 0) = 0
UNION ALL SELECT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, 'lost_lines' FROM lf WHERE n_kept > 0 AND n_kept < n_lines
UNION ALL SELECT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, 'zero_quantity' FROM lf WHERE n_zero > 0
UNION ALL SELECT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, 'file_name_collision' FROM nm WHERE names > 1)
SELECT * FROM rej
