"""Key column lists used across the package."""

# A sales document: store, till, document type, ticket number, numbering resolution.
DOC_KEY = ["bod_codi", "caj_codi", "eve_codi", "tkt_nmro", "nro_reso"]

# A document line adds its ticket line counter.
LINE_KEY = DOC_KEY + ["tkt_cons"]

# Store and barcode identify an assortment row and a catalog row.
STORE_ITEM = ["bod_codi", "cod_barr"]

# Document types.
INVOICE = 0
CREDIT_NOTE = 21
