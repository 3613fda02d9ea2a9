"""The input tables and their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shelfindex.columns import require_columns
from shelfindex.errors import MissingInput
from shelfindex.storage import filesystem

_RAW_STORE_KEY_SCHEMA = "id_comercio string, id_bandera string, id_sucursal string"

SCHEMAS = {
    "price_lines": f"line_id bigint, file_id bigint, {_RAW_STORE_KEY_SCHEMA}, id_producto string, precios array<string>",
    "price_files": (
        "file_id bigint, archive_name string, file_name string, price_columns array<string>, arrived_at timestamp"
    ),
    "daily_prices": (
        f"row_id bigint, fecha date, received_at timestamp, {_RAW_STORE_KEY_SCHEMA}, id_producto string, "
        "productos_descripcion string, productos_precio_lista string, productos_precio_promo string, "
        "productos_leyenda_promo string"
    ),
    "inbox_files": "file_path string, arrived_at timestamp, content binary",
    "store_master": (
        f"row_id bigint, {_RAW_STORE_KEY_SCHEMA}, sucursales_nombre string, sucursales_tipo string, "
        "sucursales_latitud string, sucursales_longitud string, provincia string, localidad_nombre string, "
        "barrio string"
    ),
    "product_master": (
        "row_id bigint, ean string, descripcion string, marca string, rubro string, categoria string, "
        "subcategoria string, proveedor string"
    ),
    "cpi_sheet": "row_id bigint, periodo string, nivel_general string, alimentos string, transporte string",
    "province_shapes": "feature_id bigint, feature string",
    "basket_items": "ean string, nombre string, categoria string, cantidad bigint, is_anchor boolean",
    "chain_names": "id_comercio string, id_bandera string, cadena string, is_excluded boolean",
    "provinces": (
        "provincia string, iso_code string, region string, poblacion bigint, aliases array<string>, "
        "is_capital boolean, is_metro boolean"
    ),
    "neighbourhood_boxes": (
        "priority bigint, barrio string, lat_min double, lat_max double, lon_min double, lon_max double"
    ),
}

# Optional string columns, filled with nulls when missing from the input.
OPTIONAL_COLUMNS = {
    "daily_prices": ("productos_precio_promo", "productos_leyenda_promo"),
    "store_master": ("barrio",),
    "cpi_sheet": ("transporte",),
}


class Catalog:
    """Loads each input table from ``<folder>/<name>.parquet``, unless it is provided as a DataFrame.

    A manually maintained table may instead be stored as ``<name>.json`` in JSON Lines format.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        unknown_tables = sorted(tables.keys() - SCHEMAS.keys())
        if unknown_tables:
            raise ValueError(f"unknown input table(s): {', '.join(unknown_tables)}")
        self.spark = spark
        self._folder = folder
        self._given = tables
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            df = (
                self._given[name]
                if name in self._given
                else self._load(name, SCHEMAS[name])
            )
            missing_columns = (
                column
                for column in OPTIONAL_COLUMNS.get(name, ())
                if column not in df.columns
            )
            self._opened[name] = df.withColumns(
                dict.fromkeys(missing_columns, lit(None).cast("string"))
            )
        return self._opened[name]

    def as_stored(self, name: str) -> DataFrame:
        """Return a table with its source schema, which may have more or fewer columns than the declared one."""
        return (
            self._given[name] if name in self._given else self._load(name, schema=None)
        )

    def __contains__(self, name: str) -> bool:
        return name in self._given or self._format_of(name) is not None

    def replacing(self, **tables: DataFrame) -> Catalog:
        """Return a copy of the catalog with the given tables overridden."""
        return Catalog(self.spark, self._folder, **{**self._given, **tables})

    def require(self, *names: str) -> None:
        """Validate that the tables exist and contain their required columns.

        Reading with a declared schema fills a missing column with nulls, so jobs call this before
        they publish anything.
        """
        for name in names:
            declared, optional = StructType.fromDDL(
                SCHEMAS[name]
            ).names, OPTIONAL_COLUMNS.get(name, ())
            require_columns(
                self.as_stored(name),
                (column for column in declared if column not in optional),
                name,
            )

    def _load(self, name: str, schema: str | None) -> DataFrame:
        file_format = self._format_of(name)
        if file_format is None:
            raise MissingInput(f"the input table {name} is missing")
        return self.spark.read.load(
            f"{self._folder}/{name}.{file_format}", file_format, schema, mode="FAILFAST"
        )

    def _format_of(self, name: str) -> str | None:
        formats = ("parquet", "json") if self._folder is not None else ()
        return next(
            (
                fmt
                for fmt in formats
                if filesystem.exists(self.spark, f"{self._folder}/{name}.{fmt}")
            ),
            None,
        )
