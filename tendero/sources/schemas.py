"""Declared schemas of the point-of-sale tables and their key rules.

Text is ``string``; money ``decimal(18,2)``, quantities ``decimal(12,3)``,
rates ``decimal(5,2)``.  Codes stay text even when they look numeric.
"""

from __future__ import annotations

MONEY = "decimal(18,2)"
QTY = "decimal(12,3)"
PCT = "decimal(5,2)"

_DOC = [("bod_codi", "string"), ("caj_codi", "string"), ("eve_codi", "int"),
        ("tkt_nmro", "bigint"), ("nro_reso", "string")]

SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "enc_vent": _DOC + [
        ("cod_clte", "string"), ("pre_reso", "string"), ("fec_oper", "date"),
        ("tkt_hora", "string"), ("fec_venc", "date"), ("cufe", "string"),
        ("tipo_dev", "string"), ("tip_vent", "string"), ("tkt_esta", "string"),
        ("fec_grab", "timestamp"),
    ],
    "det_vent": _DOC + [
        ("tkt_cons", "int"), ("cod_barr", "string"), ("uni_codi", "string"),
        ("can_arti", QTY), ("val_vent", MONEY), ("val_unit", MONEY), ("val_dcto", MONEY),
        ("ipo_valo", MONEY), ("iva_porc", PCT), ("val_frac", QTY),
    ],
    "det_pago": _DOC + [("med_codi", "string"), ("val_pago", MONEY)],
    "cam_merc": _DOC + [
        ("bod_orig", "string"), ("caj_orig", "string"), ("tkt_orig", "bigint"),
        ("nro_reso_orig", "string"), ("pre_reso_orig", "string"), ("cod_barr", "string"),
        ("can_arti", QTY),
    ],
    "cliente": [
        ("cod_tarj", "string"), ("tip_clte", "string"), ("ide_tipo", "string"),
        ("cedula", "string"), ("nit_desc", "string"), ("div_nit", "string"),
        ("nombres", "string"), ("apellidos", "string"), ("cli_nom1", "string"),
        ("cli_nom2", "string"), ("cli_ape1", "string"), ("cli_ape2", "string"),
        ("direccion", "string"), ("telefono", "string"), ("fac_elec_email", "string"),
        ("cod_pais", "string"), ("mun_codi", "string"), ("cod_ciud", "int"),
    ],
    "mae_arti": [
        ("art_codi", "string"), ("art_desc", "string"), ("uni_codi", "string"),
        ("uni_comp", "string"), ("emb_comp", QTY), ("pum_unid", "string"), ("pum_cant", QTY),
        ("nit_codi", "string"), ("est_arti", "string"), ("env_sicoe", "string"),
        ("art_cosp", MONEY),
    ],
    "art_frac": [
        ("art_codi_frac", "string"), ("art_codi", "string"), ("art_desc_frac", "string"),
        ("uni_codi", "string"), ("val_frac", QTY),
    ],
    "art_vent": [
        ("bod_codi", "string"), ("cod_barr", "string"), ("art_desc", "string"),
        ("iva_porc", PCT), ("ipo_valo", MONEY), ("art_pvta", MONEY), ("pvp_dife", MONEY),
        ("min_can_dife", QTY), ("est_arti", "string"), ("gru_codi", "string"),
        ("lin_codi", "string"), ("niv3_codi", "string"), ("niv4_codi", "string"),
    ],
    "inv_sald": [
        ("emp_codi", "string"), ("bod_codi", "string"), ("art_codi", "string"),
        ("per_codi", "string"), ("can_real", QTY),
    ],
    "enc_vent_pedi": [
        ("bod_codi", "string"), ("tkt_nmro", "bigint"), ("eve_codi", "int"),
        ("tkt_esta", "string"), ("fec_venc", "date"),
    ],
    "det_vent_pedi": [
        ("bod_codi", "string"), ("tkt_nmro", "bigint"), ("eve_codi", "int"),
        ("cod_barr", "string"), ("can_arti", QTY), ("val_frac", QTY),
    ],
    "res_dian_hist": [
        ("bod_codi", "string"), ("nro_reso", "string"), ("pre_reso", "string"),
        ("caj_codi", "string"), ("fec_reso", "date"), ("nro_inic", "bigint"),
        ("nro_fina", "bigint"), ("fac_elec", "string"),
    ],
}

_DOC_KEY = ["bod_codi", "caj_codi", "eve_codi", "tkt_nmro", "nro_reso"]

# Columns that identify a row of each table; a NULL in any of them quarantines the row.
KEY_COLUMNS: dict[str, list[str]] = {
    "enc_vent": _DOC_KEY,
    "det_vent": _DOC_KEY + ["tkt_cons"],
    "det_pago": _DOC_KEY,
    "cam_merc": _DOC_KEY,
    "cliente": ["cod_tarj"],
    "mae_arti": ["art_codi"],
    "art_frac": ["art_codi_frac"],
    "art_vent": ["bod_codi", "cod_barr"],
    "inv_sald": ["bod_codi", "art_codi", "per_codi"],
    "enc_vent_pedi": ["bod_codi", "tkt_nmro", "eve_codi"],
    "det_vent_pedi": ["bod_codi", "tkt_nmro", "eve_codi"],
    "res_dian_hist": ["bod_codi", "nro_reso", "pre_reso"],
}

SALES_TABLES = list(SCHEMAS)


def ddl(name: str) -> str:
    """Schema of a table as a DDL string."""
    return ", ".join(f"{c} {t}" for c, t in SCHEMAS[name])
