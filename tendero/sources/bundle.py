"""The set of tables a job reads, with optional lookup tables."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from tendero.sources.tables import read_table


@dataclass
class SalesTables:
    """Point-of-sale tables by role.

    The twelve core tables are required by the jobs that read them.  The
    lookups are optional; without them the jobs use the built-in code maps
    and leave looked-up names empty.
    """

    headers: DataFrame | None = None          # enc_vent
    lines: DataFrame | None = None            # det_vent
    payments: DataFrame | None = None         # det_pago
    returns: DataFrame | None = None          # cam_merc
    buyers: DataFrame | None = None           # cliente
    items: DataFrame | None = None            # mae_arti
    packs: DataFrame | None = None            # art_frac
    assortment: DataFrame | None = None       # art_vent
    ledger: DataFrame | None = None           # inv_sald
    orders: DataFrame | None = None           # enc_vent_pedi
    order_lines: DataFrame | None = None      # det_vent_pedi
    resolutions: DataFrame | None = None      # res_dian_hist
    lookups: dict[str, DataFrame] = field(default_factory=dict)

    ROLES = {
        "headers": "enc_vent", "lines": "det_vent", "payments": "det_pago", "returns": "cam_merc",
        "buyers": "cliente", "items": "mae_arti", "packs": "art_frac", "assortment": "art_vent",
        "ledger": "inv_sald", "orders": "enc_vent_pedi", "order_lines": "det_vent_pedi",
        "resolutions": "res_dian_hist",
    }

    @classmethod
    def load(cls, spark: SparkSession, root: str, roles: list[str] | None = None,
             normalize: bool = True) -> "SalesTables":
        """Read the tables of ``root`` (``{root}/{table}.parquet``) by role."""
        roles = roles or list(cls.ROLES)
        return cls(**{r: read_table(spark, root, cls.ROLES[r], normalize=normalize) for r in roles})

    def lookup(self, name: str) -> DataFrame | None:
        return self.lookups.get(name)

    def with_(self, **kw) -> "SalesTables":
        return replace(self, **kw)
