"""Build the product dimension, one row per barcode, from the manually maintained product master."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from shelfindex.functions.text import to_barcode
from shelfindex.operators.lookups import keep_first

# Maps each product attribute to its source column in the product master.
PRODUCT_ATTRIBUTES = {
    "description": "descripcion",
    "brand": "marca",
    "department": "rubro",
    "category": "categoria",
    "subcategory": "subcategoria",
    "supplier": "proveedor",
}


def product_dimension(product_master: DataFrame) -> DataFrame:
    """Deduplicate the master by normalised barcode, keeping the first row and adding the source row count."""
    df = product_master.select(
        to_barcode("ean").alias("product_id"),
        "row_id",
        *(col(source).alias(name) for name, source in PRODUCT_ATTRIBUTES.items()),
    )
    return keep_first(
        df.dropna(subset="product_id"),
        ["product_id"],
        "row_id",
        count("*").alias("n_master_rows"),
    )
