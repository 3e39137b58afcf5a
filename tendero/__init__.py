"""tendero: point-of-sale e-invoicing and store catalog jobs on Apache Spark.

The package turns a retail chain's sales tables into tax-authority XML
invoices and credit notes, and its item, stock and order tables into
per-store JSON catalog feeds.  Every step is a DataFrame-to-DataFrame
function, so Catalyst plans whole jobs across all stores and dates at once.

Layout:

* ``sources``   typed table reads, empty-text normalization, ingest with quarantine
* ``functions`` column helpers: exact decimal quotients, text joins, code maps
* ``operators`` selection, parties, lines, taxes, inventory, pricing, catalog,
                references and sales reports
* ``plans``     nested document sections, XML, export runs, catalog feeds
* ``sinks``     one-file-per-document writer, feed writer, status table merge
* ``streaming`` incremental sales totals and document export
* ``jobs``      ready-made jobs ``(spark, root) -> DataFrame`` over a table folder
"""

from tendero.functions.keys import DOC_KEY

__all__ = ["DOC_KEY"]
