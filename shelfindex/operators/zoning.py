"""Rank chains within zones, which are named and possibly overlapping sets of provinces."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, create_map, explode, lit

from shelfindex.operators import rankings
from shelfindex.operators.lookups import broadcast_if_small, materialize_lookup
from shelfindex.operators.rollups import PROVINCE, REGION
from shelfindex.operators.stores import with_province
from shelfindex.storage.scratch import create_local_dataframe

ATTRIBUTES = ["chain", "province"]
CUSTOM = "custom"

# Sentinel province that makes a zone match every store. Safe because no store has a blank province.
_NATIONWIDE = ""


def standard_zones(provinces: DataFrame) -> DataFrame:
    """Return ``zone_level``, ``zone`` and ``province`` rows defining one zone per region and one per province."""
    zones = create_map(lit(REGION), "region", lit(PROVINCE), "provincia")
    return provinces.select(
        explode(zones).alias("zone_level", "zone"), col("provincia").alias("province")
    )


def named_zones(
    zones: Mapping[str, Collection[str]], provinces: DataFrame
) -> DataFrame:
    """Build custom zones from province names, aliases or ISO codes. A zone that lists none covers the whole country."""
    members = [
        {"zone": zone, "name": name}
        for zone, names in zones.items()
        for name in names or [None]
    ]
    members_df = create_local_dataframe(
        provinces.sparkSession, members, "zone string, name string"
    )
    resolved_members = with_province(members_df, "name", provinces)
    valid_members = resolved_members.filter(
        "name IS NULL OR region IS NOT NULL"
    ).fillna(_NATIONWIDE, subset="province")
    return valid_members.select(
        lit(CUSTOM).alias("zone_level"), "zone", "province"
    ).distinct()


def rank_chains(enriched_baskets: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank chains per zone and month. ``enriched_baskets`` must include the :data:`ATTRIBUTES` columns."""
    exploded_baskets = enriched_baskets.withColumn(
        "province", explode(array("province", lit(_NATIONWIDE)))
    )
    zone_baskets = exploded_baskets.join(
        broadcast_if_small(materialize_lookup(zones)), "province"
    )
    ranked = rankings.rank_baskets(
        zone_baskets, [rankings.CHAINS], by=["month", "zone_level", "zone"]
    )
    return ranked.drop("report").withColumnRenamed("name", "chain")
