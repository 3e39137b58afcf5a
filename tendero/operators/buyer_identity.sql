WITH c AS (SELECT NULLIF(cod_tarj, '') AS cod_tarj, NULLIF(tip_clte, '') AS tip_clte, NULLIF(ide_tipo, '') AS ide_tipo, NULLIF(cedula, '') AS cedula, NULLIF(nit_desc, '') AS nit_desc, NULLIF(div_nit, '') AS div_nit, NULLIF(nombres, '') AS nombres, NULLIF(apellidos, '') AS apellidos, NULLIF(cli_nom1, '') AS cli_nom1, NULLIF(cli_nom2, '') AS cli_nom2, NULLIF(cli_ape1, '') AS cli_ape1, NULLIF(cli_ape2, '') AS cli_ape2, NULLIF(direccion, '') AS direccion, NULLIF(telefono, '') AS telefono, NULLIF(fac_elec_email, '') AS fac_elec_email, NULLIF(cod_pais, '') AS cod_pais, NULLIF(mun_codi, '') AS mun_codi, cod_ciud FROM cliente)
SELECT cod_tarj, COALESCE(cedula, cod_tarj) AS buyer_id, CAST(CASE tip_clte WHEN 'J' THEN 1 WHEN 'N' THEN 2 END AS INTEGER) AS person_code, CAST(CASE ide_tipo WHEN 'Registro civil' THEN 11 WHEN 'Tarjeta de identidad' THEN 12 WHEN 'CC' THEN 13 WHEN 'Tarjeta de extranjería' THEN 21 WHEN 'Cédula de extranjería' THEN 22 WHEN 'NIT' THEN 31 WHEN 'Pasaporte' THEN 41 WHEN 'Documento de identificación extranjero' THEN 42 WHEN 'Documento de identificaciónn extranjero' THEN 42 WHEN 'Nit de otro país' THEN 50 WHEN 'NIUP' THEN 91 END AS INTEGER) AS id_type_code FROM c
