"""Validate and deduplicate the manually maintained store master into one row per physical store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    array_union,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    sort_array,
    when,
)

from shelfindex.columns import (
    NO_MERCHANT,
    RAW_STORE_KEY,
    STORE_KEY,
    with_columns_evaluated_once,
    require_columns,
)
from shelfindex.functions.geometry import inside
from shelfindex.functions.ratios import percent_of
from shelfindex.functions.text import (
    blank_to_null,
    has_store_key,
    is_true,
    parse_store_key,
    to_id,
    to_number,
    trim_whitespace,
)
from shelfindex.method import DEFAULT_METHOD, Method
from shelfindex.operators.lookups import (
    to_literal_array,
    broadcast_if_small,
    keep_first,
)

STORE_ATTRIBUTES = {
    "province": "string",
    "region": "string",
    "chain": "string",
    "lat": "double",
    "lon": "double",
    "neighbourhood": "string",
    "store_name": "string",
    "store_type": "string",
    "locality": "string",
}


def excluded_merchants(chain_names: DataFrame) -> DataFrame:
    """Return the ``merchant_id`` of each merchant that reports prices but is not a supermarket."""
    return chain_names.filter("is_excluded").select(
        to_id("id_comercio").alias("merchant_id")
    )


def with_province(
    df: DataFrame, province_col: Column | str, provinces: DataFrame
) -> DataFrame:
    """Resolve a name, alias or ISO code to ``province``, ``region``, ``is_capital`` and ``is_metro``.

    An unmatched value is kept as the province, with a null region.
    """
    province_lookup = provinces.select(
        explode(array_union("aliases", array("provincia", "iso_code"))).alias(
            "spelling"
        ),
        col("provincia").alias("province"),
        "region",
        "is_capital",
        "is_metro",
    )
    return (
        df.withColumn("spelling", blank_to_null(trim_whitespace(province_col)))
        .join(broadcast_if_small(province_lookup, provinces), "spelling", "left")
        .withColumn("province", coalesce("province", "spelling"))
        .fillna(False, subset=["is_capital", "is_metro"])
        .drop("spelling")
    )


def with_chain(stores: DataFrame, chain_names: DataFrame) -> DataFrame:
    """Add ``chain`` by looking up the store's banner, falling back to the merchant's default chain name."""
    merchant_id = to_id("id_comercio").alias("merchant_id")
    banner_id = col("id_bandera")
    banner_lookup = chain_names.select(
        merchant_id, to_id(banner_id).alias("banner_id"), col("cadena").alias("chain")
    )
    merchant_lookup = chain_names.filter(banner_id.isNull()).select(
        merchant_id, col("cadena").alias("merchant_chain")
    )
    return (
        stores.join(
            broadcast_if_small(banner_lookup, chain_names),
            ["merchant_id", "banner_id"],
            "left",
        )
        .join(broadcast_if_small(merchant_lookup, chain_names), "merchant_id", "left")
        .withColumn("chain", coalesce("chain", "merchant_chain"))
        .drop("merchant_chain")
    )


def with_neighbourhood(stores: DataFrame, bounding_boxes: DataFrame) -> DataFrame:
    """Add the ``neighbourhood`` of capital stores and ``n_boxes``, the number of bounding boxes containing the store.

    The boxes are a fixed list, so they are inlined as an array literal to avoid a join.
    Where boxes overlap, the one with the lowest priority value is used.
    """
    sorted_boxes = sort_array(
        to_literal_array(
            bounding_boxes.select(
                "priority", "barrio", "lat_min", "lat_max", "lon_min", "lon_max"
            )
        )
    )
    return stores.withColumn(
        "holding", when(col("is_capital"), F.filter(sorted_boxes, inside))
    ).select(
        *stores.columns,
        get("holding", 0).barrio.alias("neighbourhood"),
        coalesce(array_size("holding"), lit(0)).cast("bigint").alias("n_boxes"),
    )


def label_stores(
    store_master: DataFrame, provinces: DataFrame, method: Method = DEFAULT_METHOD
) -> DataFrame:
    """Parse each master row, resolve its province and add the ``is_web``, ``is_mislocated`` and ``in_country`` flags."""
    require_columns(store_master, RAW_STORE_KEY, "store_master")
    parsed_stores = with_columns_evaluated_once(
        store_master,
        **parse_store_key(),
        lat=to_number("sucursales_latitud"),
        lon=to_number("sucursales_longitud"),
    )
    has_coordinates = col("lat").isNotNull() & col("lon").isNotNull()
    return with_province(parsed_stores, "provincia", provinces).select(
        "row_id",
        *STORE_KEY,
        "lat",
        "lon",
        "province",
        "region",
        "is_capital",
        "is_metro",
        isnotnull("region").alias("is_listed"),
        col("sucursales_nombre").alias("store_name"),
        col("sucursales_tipo").alias("store_type"),
        col("localidad_nombre").alias("locality"),
        col("barrio").alias("stated_neighbourhood"),
        is_true(col("sucursales_tipo").rlike(r"(?i)^web\z")).alias("is_web"),
        (col("is_capital") & has_coordinates & ~inside(method.capital)).alias(
            "is_mislocated"
        ),
        is_true(inside(method.country)).alias("in_country"),
    )


def rejection_reason() -> Column:
    """Return the first rejection reason that applies to a labelled row, or null for a valid physical store."""
    return (
        when(~has_store_key(), "bad_key")
        .when(col("is_web"), "web")
        .when(col("is_mislocated"), "mislocated")
    )


def _is_valid_store() -> Column:
    return isnull(rejection_reason())


def physical_stores(labelled_stores: DataFrame) -> DataFrame:
    """Deduplicate to the first valid row per store, so a later row can replace a web or mislocated one."""
    return keep_first(
        labelled_stores.filter(_is_valid_store()).drop("is_web", "is_mislocated"),
        STORE_KEY,
        "row_id",
    )


def rejected_stores(labelled_stores: DataFrame) -> DataFrame:
    """Return the keys of stores whose master rows are all web or mislocated."""
    store_validity = (
        labelled_stores.filter(has_store_key())
        .groupBy(*STORE_KEY)
        .agg(bool_or(_is_valid_store()).alias("accepted"))
    )
    return store_validity.filter(~col("accepted")).select(*STORE_KEY)


def master_audit(labelled_stores: DataFrame) -> DataFrame:
    """Count each merchant's rejected master rows by reason and its retained stores with missing or invalid attributes.

    ``labelled_stores`` must include the ``chain`` column.
    """
    rejection_checks = {
        f"n_{reason}": rejection_reason() == reason
        for reason in ("bad_key", "web", "mislocated")
    }
    attribute_checks = {
        "n_no_province": col("province").isNull(),
        "n_unlisted_province": col("province").isNotNull() & col("region").isNull(),
        "n_no_chain": col("chain").isNull(),
        "n_bad_coordinates": ~col("in_country"),
    }
    valid_row_id = when(_is_valid_store(), col("row_id"))
    store_stats = labelled_stores.groupBy(*STORE_KEY).agg(
        count("*").alias("n_rows"),
        count(valid_row_id).alias("n_acceptable"),
        *(
            count_if(condition).alias(name)
            for name, condition in rejection_checks.items()
        ),
        *(
            min_by(condition, valid_row_id).alias(name)
            for name, condition in attribute_checks.items()
        ),
    )
    n_valid_stores = count_if(col("n_acceptable") > 0)
    return (
        store_stats.fillna(NO_MERCHANT, subset="merchant_id")
        .groupBy("merchant_id")
        .agg(
            *(F.sum(name).alias(name) for name in ["n_rows", *rejection_checks]),
            (F.sum("n_acceptable") - n_valid_stores).alias("n_duplicates"),
            n_valid_stores.alias("n_kept"),
            *(count_if(name).alias(name) for name in attribute_checks),
        )
    )


def neighbourhood_audit(stores: DataFrame, bounding_boxes: DataFrame) -> DataFrame:
    """List the neighbourhoods mentioned in each capital store's name, which often differ from its actual location."""
    capital_stores = stores.filter("is_capital")
    assigned_pct = capital_stores.agg(
        percent_of(count("neighbourhood"), count("*"))
    ).scalar()
    neighbourhood_names = sort_array(
        array_distinct(to_literal_array(bounding_boxes.select("barrio")).barrio)
    )
    mentioned_names = F.filter(
        neighbourhood_names, lambda name: lower("store_name").contains(lower(name))
    )
    return capital_stores.withColumn("mentioned", mentioned_names).select(
        *STORE_KEY,
        "neighbourhood",
        "mentioned",
        is_true(exists("mentioned", lambda name: name != col("neighbourhood"))).alias(
            "is_misleading"
        ),
        assigned_pct.alias("assigned_pct"),
    )


def neighbourhood_agreement() -> Column:
    """Classify how the master's ``stated_neighbourhood`` compares with the computed ``neighbourhood``."""
    stated = blank_to_null(lower(trim_whitespace("stated_neighbourhood")))
    computed = lower(trim_whitespace("neighbourhood"))
    return (
        when(stated == computed, "same")
        .when(stated != computed, "different")
        .when(stated.isNotNull(), "stated_only")
        .when(computed.isNotNull(), "computed_only")
        .otherwise("neither")
    )
