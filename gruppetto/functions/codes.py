"""Small code tables used as map lookups."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Terrain of a stage by the profile icon's class code p1..p5.
TERRAIN_BY_CODE = {
    "p1": "Flat",
    "p2": "Hills, flat finish",
    "p3": "Hills, uphill finish",
    "p4": "Mountains, flat finish",
    "p5": "Mountains, uphill finish",
}

# Price of a computed favourite tier.
PRICE_BY_TIER = {1: 6, 2: 3, 3: 1}

# Tier of a curated favourite by its price.
TIER_BY_OVERRIDE_PRICE = {5: 1, 3: 2, 2: 3, 1: 4}


def map_code(col: Column | str, table: dict, passthrough: bool = False) -> Column:
    """Look ``col`` up in ``table``; unknown codes give null, or themselves with
    ``passthrough``."""
    c = F.col(col) if isinstance(col, str) else col
    lookup = F.create_map(*[F.lit(v) for v in chain.from_iterable(table.items())])
    found = F.try_element_at(lookup, c)
    return F.coalesce(found, c) if passthrough else found
