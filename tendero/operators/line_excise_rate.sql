WITH d AS (SELECT NULLIF(bod_codi, '') AS bod_codi, NULLIF(caj_codi, '') AS caj_codi, eve_codi, tkt_nmro, NULLIF(nro_reso, '') AS nro_reso, tkt_cons, NULLIF(cod_barr, '') AS cod_barr, NULLIF(uni_codi, '') AS uni_codi, can_arti, val_vent, val_unit, val_dcto, ipo_valo, iva_porc, val_frac FROM det_vent)
SELECT bod_codi, caj_codi, eve_codi, tkt_nmro, nro_reso, tkt_cons, cod_barr, (CAST((CASE WHEN val_vent <= 0 THEN 0 ELSE (CASE WHEN (CAST((val_vent - ipo_valo * can_arti) * 100000 AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST(ipo_valo * can_arti * 100000 AS HUGEINT) * (CAST(iva_porc * 100 AS HUGEINT) + 10000) * 10000) * sign(CAST((val_vent - ipo_valo * can_arti) * 100000 AS HUGEINT)) * ((2 * abs(CAST(ipo_valo * can_arti * 100000 AS HUGEINT) * (CAST(iva_porc * 100 AS HUGEINT) + 10000) * 10000) + abs(CAST((val_vent - ipo_valo * can_arti) * 100000 AS HUGEINT))) // (2 * abs(CAST((val_vent - ipo_valo * can_arti) * 100000 AS HUGEINT)))) END) END) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6))) AS excise_rate FROM d
