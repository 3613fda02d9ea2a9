"""A small, complete set of input tables covering many edge cases.

All data is synthetic, including the malformed text and corrupt archives.
"""

from __future__ import annotations

import gzip
import json
from pathlib import Path
from random import Random
from zipfile import ZIP_STORED

import pyarrow.parquet as pq

from tests.building import (
    BOUNDING_BOXES,
    CHAINS,
    PROVINCES,
    make_arrow_table,
    utc_timestamp,
    add_row_numbers,
    make_workbook,
    make_zip,
)

BARCODES = [str(700 + number) for number in range(24)]
STORES = [
    (merchant, banner, store)
    for merchant in (9, 12, 19, 55)
    for banner in (1, 2, 7)
    for store in (1, 2, 10)
]
JUNK_CELLS = [
    None,
    "",
    "NA",
    "NaN",
    "12d",
    "1e3",
    "1.234,50",
    ".5",
    "7.",
    "0",
    "-80",
    "1",
    "Infinity",
    "１２",
    "9\x0b",
]
JUNK_IDS = [
    None,
    "",
    "s/d",
    "9x",
    "-9",
    "9.00",
    "1" * 19,
    "Última actualización",
    "ÚLTIMA",
]

# (file ID, archive, file name, price column suffixes (usually dates), price scale factor, arrival time)
FILES = [
    (
        5,
        "2023A.zip",
        "042023_pais_parte1.csv.gz",
        ["20230401", "20230431"],
        1,
        "2023-05-02",
    ),
    (
        3,
        "2023A.zip",
        "052023_pais_parte1.csv.gz",
        ["20230502", "20230501", "20230502"],
        100,
        "2023-06-02",
    ),
    (
        8,
        "2023A.zip",
        "x/052023_PAIS_PARTE2_b.CSV.GZ",
        ["minimo", "20230531", "20230601"],
        10_000,
        "2023-06-02",
    ),
    (
        1,
        "2023B.zip",
        "072023_pais_parte1.csv.gz",
        ["20230701", "20230702"],
        1,
        "2023-08-01",
    ),
    (2, "2023B.zip", "072023_pais_parte1.csv.gz", ["20230702"], 100, "2023-08-01"),
    (
        4,
        "2023.zip",
        "072023_pais_parte2.csv.gz",
        ["20230702", "20231201"],
        1,
        "2024-03-01",
    ),
    (
        6,
        "2024.zip",
        "032024_pais_parte1.csv.gz",
        ["20240301", "20240229"],
        1,
        "2024-04-01",
    ),
    (7, "2024.zip", "032024_pais_parte2.csv.gz", None, 1, "2024-04-01"),
    (9, None, "052024_pais_parte2.csv.gz", ["20240520"], 100, "2024-06-30T23:59:59"),
    (
        10,
        "odd [name]=1%/{2}.zip.zip",
        "132024_pais_parte1.csv.gz",
        ["20240520"],
        1,
        "2024-06-01",
    ),
    (11, ".zip", "052024_pais_mayorista.csv.gz", ["20240521"], 1, "2024-06-01"),
    (12, "2022B.zip", "LEAME.txt", [], 1, "2023-01-01"),
]


def write_tables(output_dir: Path, seed: int = 7) -> None:
    rng = Random(seed)
    tables = {
        "price_files": [
            (
                file_id,
                archive,
                name,
                days and [rng.choice(["precio_", "\tPRECIO_"]) + day for day in days],
                utc_timestamp(arrived_at),
            )
            for file_id, archive, name, days, _, arrived_at in FILES
        ],
        "price_lines": _generate_price_lines(rng),
        "daily_prices": _generate_daily_prices(rng),
        "store_master": _generate_store_master(rng),
        "product_master": _generate_product_master(rng),
        "cpi_sheet": _generate_cpi_sheet(),
        "province_shapes": _shapes(),
        "inbox_files": [
            (path, utc_timestamp(f"2024-07-{1 + i % 9:02}"), content)
            for i, (path, content) in enumerate(inbox_files().items())
        ],
        "basket_items": [
            (ean, f'ítem, "{ean}"', f"group {i % 3}", 1 + i % 4, i < 2)
            for i, ean in enumerate(BARCODES)
        ],
        "chain_names": [
            *CHAINS,
            ("19", "2", "Fuel Shop", False),
            ("12", "7", "Alba", False),
        ],
        "provinces": [
            *PROVINCES,
            (
                "Río Sur",
                "ZZ-S",
                "South",
                50,
                ["Rio Sur", "Rio Sur", "ZZ-S", None],
                False,
                False,
            ),
        ],
        "neighbourhood_boxes": [
            *BOUNDING_BOXES,
            (3, "Docks", -34.70, -34.68, -58.40, -58.30),
            (4, "Ñu", -34.5, -34.6, -58.4, -58.5),
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(name, rng.sample(rows, len(rows))),
            output_dir / f"{name}.parquet",
            row_group_size=2_000,
        )


def _format_raw_key(rng: Random, key: tuple[int, ...]) -> list[str | None]:
    return [
        (
            rng.choice(JUNK_IDS)
            if rng.random() < 0.01
            else rng.choice(["{}", "{}", "0{}", "{}.0", " {}\r\n"]).format(part)
        )
        for part in key
    ]


def _format_raw_barcode(rng: Random, ean: str) -> str | None:
    if rng.random() < 0.01:
        return rng.choice([None, "", "000", " "])
    return rng.choice(["", "", "00", "\t0"]) + ean


def _generate_price_lines(rng: Random) -> list[tuple]:
    lines = []
    for file_id, _, _, days, scale_factor, _ in [
        *FILES,
        (99, None, None, ["unlisted"], 1, None),
    ]:
        for store in rng.sample(STORES, 26):
            # No store sells the last basket product, and merchant 12 uses the same prices in all its stores.
            for ean in [*BARCODES[:-1], "x1", "X1", str(rng.randrange(900, 910))]:
                for _ in range(
                    1
                    if store[0] == 12
                    else rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 1, 2, 3])
                ):
                    markup = 0 if store[0] == 12 else rng.randrange(400) / 4
                    price = (int(ean) if ean.isdigit() else 50) + file_id + markup
                    cells = [
                        (
                            rng.choice(JUNK_CELLS)
                            if store[0] != 12 and rng.random() < 0.06
                            else f" +{price * scale_factor}"
                        )
                        for _ in range(
                            max(len(days or []) + rng.choice([0] * 60 + [-1, 1]), 0)
                        )
                    ]
                    lines.append(
                        (
                            file_id,
                            *_format_raw_key(rng, store),
                            _format_raw_barcode(rng, ean),
                            cells or None,
                        )
                    )
    # Add skew: one hot key accounts for a third of the table.
    lines += [
        (1, "9", "1", "1", BARCODES[5], [str(100 + i % 7), "2"])
        for i in range(len(lines) // 2)
    ]
    return add_row_numbers(lines)


def _generate_daily_prices(rng: Random) -> list[tuple]:
    rows = []
    for day in ("2024-06-30", "2024-07-01"):
        for store in rng.sample(STORES, 24):
            for ean in [
                *rng.sample(BARCODES, 23),
                *rng.sample(BARCODES, 2),
                "x1",
                "905",
                "4444",
            ]:
                received_at = utc_timestamp(
                    rng.choice(
                        [
                            f"{day}T00:00:00",
                            f"{day}T23:59:59",
                            "2024-07-02",
                            "2024-07-20",
                        ]
                    )
                )
                price = (
                    rng.choice(JUNK_CELLS)
                    if rng.random() < 0.08
                    else str(rng.randrange(500, 900) / 100)
                )
                description = rng.choice([None, "a", "B", "b ", "á", "😀", "ｚ", ""])
                rows.append(
                    (
                        utc_timestamp(day).date(),
                        received_at,
                        *_format_raw_key(rng, store),
                        _format_raw_barcode(rng, ean),
                        description,
                        price,
                    )
                )
    return add_row_numbers(rng.sample(rows, len(rows)))


def _generate_store_master(rng: Random) -> list[tuple]:
    capital_coords = [
        ("-34.58", "-58.42"),
        ("-34.61", "-58.41"),
        ("-34.56", "-58.5"),
        ("-34.69", "-58.35"),
        ("-34.65", "-58.5"),
    ]
    other_coords = [
        ("-34.56", "-58.535"),
        ("-31.4", "-64.2"),
        (None, "-10"),
        ("0", "0"),
        ("-34,6", "-58,4"),
        ("9" * 30, "-58"),
    ]
    provinces = ["Capital", "The City", " ZZ-C\t"] * 2 + [
        "Plains",
        "hills",
        "Rio Sur",
        "HILLS",
        " ",
        None,
    ]
    return add_row_numbers(
        (
            *_format_raw_key(rng, store),
            rng.choice([None, "OLD TOWN docks 1", "Av. Docks", "ÑU 3", "Main"]),
            rng.choice(["Super"] * 6 + [None, "WEB", " web"]),
            *rng.choice(capital_coords * 3 + other_coords),
            rng.choice(provinces),
            rng.choice(["Alta", " Alta", "alta", "", None]),
        )
        for store in [
            *STORES[1:],
            *rng.choices(STORES[1:], k=20),
            ("x", 1, 1),
            (9, "x", 1),
        ]
    )


def _generate_product_master(rng: Random) -> list[tuple]:
    department_by_product = {
        "Arroz largo": "Pantry",
        "Jabón líquido": "Home",
        "Vino tinto": "Cellar",
    }
    eans = [*BARCODES[2:], *BARCODES[:8:2], "x1", "905", *map(str, range(2000, 2060))]
    rows = [
        (None,),
        ("000", "no barcode"),
        ("3000", ""),
        ("3001", None, "Luma", "Home"),
    ]
    for ean in eans:
        product_name, department = rng.choice(list(department_by_product.items()))
        description = rng.choice([str, str.upper])(
            f"{product_name} {rng.randrange(9)} g"
        )
        rows.append(
            (
                _format_raw_barcode(rng, ean),
                description,
                rng.choice(["Luma", None]),
                rng.choice([department] * 5 + [None]),
            )
        )
    return add_row_numbers(rows)


def _generate_cpi_sheet() -> list[tuple]:
    return add_row_numbers(
        [
            ("2023-02", None, "0"),
            ("2023-03-31 23:59:59", "380", "90"),
            ("04/2023", "400,5", "///"),
            ("2023-05-01", "1", "1"),
            ("2023-07", "1.234,5", "130"),
            (" 2023-05\t", "500", "110"),
            ("2024-03", "900", None),
            ("2024-02-29", "850", "210"),
            ("2024-05", "990", None),
            *(
                (period, "7", "7")
                for period in (
                    "2023-02-29",
                    "2023-13",
                    "2023-7",
                    "2023-06-01 24:00:00",
                    "Nota",
                    None,
                )
            ),
        ]
    )


def _shapes() -> list[tuple]:
    square = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
    triangle = [[1, 1, 9], [2.5, 1, 9], [1, 2e0, 9], [1, 1, 9]]

    def make_feature(
        name: str | None, geometry_type: str, coordinates: object
    ) -> tuple[str]:
        geometry = {"coordinates": coordinates, "type": geometry_type}
        return (
            json.dumps(
                {
                    "type": "Feature",
                    "properties": name and {"name": name},
                    "geometry": geometry,
                },
                indent=1,
            ),
        )

    return add_row_numbers(
        [
            make_feature("The City", "Polygon", [square, triangle]),
            make_feature(
                " Río Sur",
                "MultiPolygon",
                [[triangle], [], [square, "hole"], [[]], [square[::-1]]],
            ),
            make_feature("Plains", "MultiPolygon", [[[[0, 0], [1]]], [triangle]]),
            make_feature("Atlantis", "Polygon", [triangle]),
            make_feature(None, "Polygon", [square]),
            make_feature("Hills", "Polygon", [[[0, "north"], [1, 1]]]),
            make_feature("Hills", "Polygon", square),
            make_feature("Hills", "MultiPolygon", [square]),
            make_feature("Hills", "Polygon", None),
            make_feature("Hills", "Polygon", json.dumps([square])),
            make_feature("Hills", "MultiPolygon", [json.dumps([square])]),
            make_feature("Hills", "Point", [1, 2]),
            ('{"properties": {"name": "Hills"}, "geometry": null}',),
            (
                '{"geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 1]]]}, "properties": {',
            ),
            ("",),
        ]
    )


def inbox_files() -> dict[str, bytes]:
    rng = Random(11)
    key_header = "id_comercio|id_bandera|id_sucursal"
    prices_csv = (
        f"\N{ZERO WIDTH NO-BREAK SPACE}{key_header}| ID_Producto |productos_descripcion|productos_precio_lista|extra\r\n"
        '9|1|1|00700|"Sal ""fina"" | 1 kg"|10.5|x\r\n'
        "\r\n"
        '09|1.0|2|701|tubo 3" á|-2\r\n'
        "9|1|1|702|too|many|fields|here\r\n"
        "19|1|1|700| |NaN|\n"
        "|x|1|000|\x0cform feed\x85|0\n"
        '""\n'
        '"ÚLTIMA actualización: hoy"\n'
        "12|2|10|x1|last line|7"
    )
    latin1_csv = 'productos_precio_lista,productos_ean,id_comercio,id_bandera\n"1.234,50",703,9,1\n5,704,12,ñ\nÚltima\n'
    stores_csv = f"{key_header}|sucursales_latitud|sucursales_nombre\n9|1|1|-34.6|Uno\n9|1|1|-34.6|Uno\n09|1|1|-34.6|\n"
    batch_files = {
        "productos.csv": prices_csv,
        "dir/lista.csv": latin1_csv.encode("latin-1"),
        "sucursales.csv": stores_csv,
        "comercio.csv": "id_comercio,id_bandera,razon_social\n9,1,Alba S.A.\n",
        "horarios.csv": "a|b|c\n1|2|3\n",
        "header_only.csv": f"{key_header}|id_producto",
        "version.csv": "campo|valor\nv|1\n",
        "vacio.csv": "",
        "notes.txt": "ignored",
        "UPPER.CSV": prices_csv,
    }
    bad_checksum_zip = make_zip(
        {"a.csv": stores_csv, "b.csv": prices_csv}, ZIP_STORED
    ).replace(b"last line", b"LAST LINE")
    daily_zip = make_zip(
        [
            ("d/lote_9.zip", b"replaced by the next entry"),
            (
                "d/lote_9.zip",
                make_zip([("productos.csv", "replaced"), *batch_files.items()]),
            ),
            ("LOTE_12.zip", make_zip({"p.csv": prices_csv})),
            ("lote_13.zip", bad_checksum_zip),
            ("lote_14.zip", b""),
            ("respaldo.zip", make_zip(batch_files)),
        ]
    )

    def make_wide_csv_gz(header: str, scale_factor: int, delimiter: str = ",") -> bytes:
        lines = [header, "Última actualización", "9,1,1,700,1,2,3,4,5,6", "9,1,1,700"]
        for store in STORES[::3]:
            for ean in rng.choices(BARCODES, k=60):
                cells = (
                    rng.choice(
                        [
                            *[str(rng.randrange(400, 900) * scale_factor)] * 9,
                            "3",
                            "NA",
                            "",
                        ]
                    )
                    for _ in range(3)
                )
                lines.append(",".join([*map(str, store), f"0{ean}", *cells]))
        return gzip.compress("\n".join(lines).replace(",", delimiter).encode("latin-1"))

    july_gz = make_wide_csv_gz(
        "id_comercio,id_bandera,id_sucursal,id_producto,precio_20240701,PRECIO_20240701,precio_20240801",
        100,
    )
    august_gz = make_wide_csv_gz(
        "id_comercio,id_bandera,id_sucursal,productos_ean_13,precio_20240832,precio_20240802,precio_20240801",
        1,
        "|",
    )
    store_sheet = [
        [
            "id_comercio",
            " ID Bandera",
            "id_sucursal",
            "Tipo de local",
            "LAT",
            "latitud",
            "lng",
            None,
            "Id Provincia",
        ],
        [9, "01", 1.0, "Super", -34.58, 1, "-58.42", "stray", "ZZ-C"],
        [],
        [12, 1, 1, " web ", "-34,5", None, None, None, "Plains"],
        ["s/d", 1, 2],
        [None] * 10 + ["far right"],
    ]
    product_sheet = [
        ["Marca", "Código EAN", "id_producto", "descripcion"],
        ["<Luma> & co", 7790001234567, "1", " Sal "],
        ["", " 007"],
    ]
    return {
        "diarios/a/2024-07-01.zip": daily_zip,
        "diarios/b/2024-07-01.zip": daily_zip,
        "diarios/a/2024-07-02.zip": daily_zip[:-40],
        "diarios/a/2024-07-03.zip": b"",
        "diarios/a/2024-07-04.zip": make_zip({}),
        "diarios/a/2024-07-05.zip": make_zip(
            {
                "lote_9.zip": make_zip(batch_files, ZIP_STORED).replace(
                    b"ignored", b"IGNORED"
                )
            }
        ),
        "diarios/a/007 [x]=1%.zip": make_zip(
            {
                "lote_19.zip": make_zip(
                    {"p.csv": f"{key_header}|id_producto\n19|1|1|700\n"}
                )
            }
        ),
        "diarios/a/.zip": make_zip({"lote_9.zip": make_zip(batch_files)}),
        "semestrales/a/072024_pais_parte1.csv.gz": july_gz,
        "semestrales/a/cut.csv.gz": july_gz[:-20],
        "semestrales/a/empty.csv.gz": b"",
        "semestrales/a/plain.csv": b"not compressed",
        "semestrales/a/2024A.zip": b"not an archive",
        "semestrales/b/2024B.zip": make_zip(
            {
                "072024_pais_parte1.csv.gz": july_gz,
                "082024_pais_parte1.csv.gz": august_gz,
                "no_barcode.csv.gz": make_wide_csv_gz(
                    "id_comercio,id_bandera,id_sucursal,sku,precio_20240701,b,c", 1
                ),
                "no_days.csv.gz": make_wide_csv_gz(
                    "id_comercio,id_bandera,id_sucursal,id_producto,a,b,c", 1
                ),
                "no_banner.csv.gz": make_wide_csv_gz(
                    "id_comercio,x,id_sucursal,id_producto,precio_20240709,b,c", 1
                ),
                "broken.csv.gz": b"not gzip",
            }
        ),
        "maestros/a/sucursales.xlsx": make_workbook(
            {"Stores": store_sheet, "Notes": [["a"], [], [None, 0]]}
        ),
        "maestros/b/sucursales.xlsx": make_workbook(
            {"Hoja": [["id_comercio", "provincia"], [9, "Plains"]]}, inline=True
        ),
        "maestros/c/sucursales.xlsx": b"",
        "maestros/a/productos.xlsx": make_workbook(
            {"Products": product_sheet}, inline=True
        ),
        "maestros/b/productos.xlsx": make_workbook(
            {"Empty": [], "Products": product_sheet}
        ),
        "maestros/c/productos.xlsx": make_zip({"readme.txt": "not a workbook"}),
        "maestros/d/productos.xlsx": make_workbook({"Headless": [[], ["700", "Sal"]]}),
    }
