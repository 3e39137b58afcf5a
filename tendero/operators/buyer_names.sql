WITH c AS (SELECT NULLIF(cod_tarj, '') AS cod_tarj, NULLIF(tip_clte, '') AS tip_clte, NULLIF(ide_tipo, '') AS ide_tipo, NULLIF(cedula, '') AS cedula, NULLIF(nit_desc, '') AS nit_desc, NULLIF(div_nit, '') AS div_nit, NULLIF(nombres, '') AS nombres, NULLIF(apellidos, '') AS apellidos, NULLIF(cli_nom1, '') AS cli_nom1, NULLIF(cli_nom2, '') AS cli_nom2, NULLIF(cli_ape1, '') AS cli_ape1, NULLIF(cli_ape2, '') AS cli_ape2, NULLIF(direccion, '') AS direccion, NULLIF(telefono, '') AS telefono, NULLIF(fac_elec_email, '') AS fac_elec_email, NULLIF(cod_pais, '') AS cod_pais, NULLIF(mun_codi, '') AS mun_codi, cod_ciud FROM cliente)
SELECT cod_tarj,
  CASE WHEN tip_clte = 'J' OR ide_tipo = 'NIT' THEN COALESCE(nit_desc, nombres, apellidos)
       WHEN COALESCE(cli_nom1, '') || ' ' || COALESCE(cli_nom2, '') || ' ' || COALESCE(cli_ape1, '') || ' ' || COALESCE(cli_ape2, '') <> '   ' THEN COALESCE(cli_nom1, '') || ' ' || COALESCE(cli_nom2, '') || ' ' || COALESCE(cli_ape1, '') || ' ' || COALESCE(cli_ape2, '')
       WHEN COALESCE(nombres, '') || ' ' || COALESCE(apellidos, '') <> ' ' THEN COALESCE(nombres, '') || ' ' || COALESCE(apellidos, '')
       ELSE 'consumidor final' END AS display_name,
  CASE WHEN tip_clte IS NULL OR tip_clte = 'N' THEN
       CASE WHEN COALESCE(cli_nom1, '') || ' ' || COALESCE(cli_nom2, '') <> ' ' THEN COALESCE(cli_nom1, '') || ' ' || COALESCE(cli_nom2, '') ELSE COALESCE(nombres, '[SV]') END
       ELSE '[NA]' END AS given_names,
  CASE WHEN tip_clte IS NULL OR tip_clte = 'N' THEN
       CASE WHEN COALESCE(cli_ape1, '') || ' ' || COALESCE(cli_ape2, '') <> ' ' THEN COALESCE(cli_ape1, '') || ' ' || COALESCE(cli_ape2, '') ELSE COALESCE(apellidos, '[SV]') END
       ELSE '[NA]' END AS family_names
FROM c
