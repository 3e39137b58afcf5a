"""Code tables of the electronic invoicing format, stated as literals.

Lookups compile to ``try_element_at`` over a literal map, which stays inside
generated code and needs no join.  Matching is exact on the stored text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Buyer id-type label -> tax-authority id-type code.  The second spelling of
# the foreign-id label occurs in stored buyer records and maps to the same code.
ID_TYPE_CODES = {
    "Registro civil": 11,
    "Tarjeta de identidad": 12,
    "CC": 13,
    "Tarjeta de extranjería": 21,
    "Cédula de extranjería": 22,
    "NIT": 31,
    "Pasaporte": 41,
    "Documento de identificación extranjero": 42,
    "Documento de identificaciónn extranjero": 42,
    "Nit de otro país": 50,
    "NIUP": 91,
}

# Buyer type -> person code: J legal person 1, N natural person 2.
PERSON_CODES = {"J": 1, "N": 2}

# Sale type -> payment terms: 1-3 cash (CO), 4-5 credit (CR).
SALE_TYPE_TERMS = {"1": "CO", "2": "CO", "3": "CO", "4": "CR", "5": "CR"}

# Payment terms -> terms code printed in payment entries.
TERMS_CODES = {"CO": 1, "CR": 2}

# Store payment method -> tax-authority payment method code (default map).
DEFAULT_METHOD_MAP = {"01": "10", "02": "48", "03": "48"}

# Tax type -> tax code: VAT 01, per-unit consumption tax 02.
TAX_CODES = {"IVA": "01", "IC": "02"}

# Catalog item status text by master status; anything else is DESCONTI.
ITEM_STATUS = {"A": "ACTIVO", "I": "INACTIVO"}
OTHER_ITEM_STATUS = "DESCONTI"

# Goods class of a line by whether it carries VAT.
TAXED_GOODS = "Bienes Gravados"
UNTAXED_GOODS = "Bienes Cubiertos"

# Document type literals of the XML header: (ENC_1, ENC_5, ENC_9, ENC_21, file prefix, root).
INVOICE_TEXTS = ("INVOIC", "DIAN 2.1: Factura Electrónica de Venta", "01", "10", "FC", "FACTURA")
CREDIT_NOTE_TEXTS = ("NC", "DIAN 2.1: Nota Crédito de Factura Electrónica de Venta", "91", "20", "NC", "NOTA")

# Fixed literals of the document format.
UBL_VERSION = "UBL 2.1"
BUYER_FISCAL_RESPONSIBILITY = "R-99-PN"
NOTE_TEXT = "6.-|"
DISCOUNT_REASON = "Descuento por volumen"
UNCLASSIFIED_ITEM_SCHEME = "999"
WALK_IN_DISPLAY_NAME = "consumidor final"
NO_VALUE = "[SV]"
NOT_APPLICABLE = "[NA]"
XML_PROLOG = '<?xml version="1.0" encoding="utf-8"?>'
XSI_NAMESPACE = "http://www.w3.org/2001/XMLSchema-instance"
XSD_NAMESPACE = "http://www.w3.org/2001/XMLSchema"

# Catalog feed error object for a store without rows.
EMPTY_STORE_ERROR = "No existen articulos para la venta o la tienda no esta parametrizada"


def lookup(mapping: Mapping, c: Column | str) -> Column:
    """Value of ``c`` in a literal map, NULL when absent or NULL."""
    c = F.col(c) if isinstance(c, str) else c
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)
