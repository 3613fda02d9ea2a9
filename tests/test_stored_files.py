"""Stored files are listed by Spark tasks and streamed, so no listing or file is ever fully loaded into memory."""

from __future__ import annotations

import io
import json
import tracemalloc
from zipfile import ZIP_DEFLATED, ZIP_STORED

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfindex.errors import MissingInput
from shelfindex.sources import feature_stream, geojson, inbox, unpack
from tests import brute_force as slow
from tests.building import write_files, make_zip
from tests.comparing import assert_rows_equal

json_scalars = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False)
    | st.text('"\\{}[],: é😀\n')
)
values = st.recursive(
    json_scalars,
    lambda children: st.lists(children)
    | st.dictionaries(st.just("features"), children),
    max_leaves=8,
)


def read_streamed_features(content: bytes, chunk_size: int = 5) -> list[dict]:
    return list(feature_stream.features({}, lambda: io.BytesIO(content), chunk_size))


def read_stored_parts(content: bytes) -> list[dict]:
    parts = unpack.parts(
        {"content": None, "location": "somewhere"}, lambda: io.BytesIO(content), ".zip"
    )
    return [{"damage": None, **part} for part in parts]


def test_read_folder_materializes_recursive_file_listing(spark, tmp_path):
    names = [
        "top",
        "a/empty",
        "a/b/c/.deep",
        "_a/x y",
        *(f"many/{n}/file" for n in range(40)),
    ]
    (tmp_path / "nothing here").mkdir()
    listing_df = inbox.read_folder(
        spark, write_files(tmp_path, dict.fromkeys(names, b""))
    )
    assert_rows_equal(
        listing_df.selectExpr("file_path", "location"),
        [(name, f"file:{tmp_path}/{name}") for name in names],
    )
    assert (
        listing_df.inputFiles()
        and "LocalRelation"
        not in listing_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert inbox.read_folder(spark, str(tmp_path / "nothing here")).isEmpty()


@pytest.mark.parametrize("compression", [ZIP_STORED, ZIP_DEFLATED])
def test_inner_archive_is_readable_without_outer_central_directory(compression):
    content = make_zip(
        {f"lote_ñ{n}.zip": make_zip({"p.csv": "x" * n}) for n in (1, 2, 3)}, compression
    )
    without_directory = content[: int.from_bytes(content[-6:-2], "little")]
    listings = (
        unpack.inner_listing(part, lambda: io.BytesIO(without_directory))
        for part in read_stored_parts(content)
    )
    assert [(member["status"], member["n_bytes"]) for [member] in listings] == [
        ("ok", 1),
        ("ok", 2),
        ("ok", 3),
    ]


@pytest.mark.parametrize("position", [0, 31, 45], ids=["signature", "name", "content"])
def test_central_directory_mismatch_marks_inner_archive_corrupt(position):
    content = bytearray(
        make_zip({"lote_1.zip": make_zip({"p.csv": "a|b|c"})}, ZIP_STORED)
    )
    [part] = read_stored_parts(content)
    # Flip one bit to simulate corruption.
    content[position] ^= 1
    assert [
        member["status"]
        for member in unpack.inner_listing(part, lambda: io.BytesIO(content))
    ] == ["bad_inner"]


@given(
    st.lists(values, max_size=4),
    values,
    st.integers(1, 40),
    st.sampled_from([None, 1]),
    st.booleans(),
)
@settings(deadline=None)
def test_features_are_parsed_across_chunk_boundaries(
    features, sibling_value, chunk_size, indent, ensure_ascii
):
    text = json.dumps(
        {"before": sibling_value, "features": features, "after": sibling_value},
        indent=indent,
        ensure_ascii=ensure_ascii,
    )
    rows = read_streamed_features(text.encode("utf-8-sig"), chunk_size)
    assert [(row["feature_id"], json.loads(row["feature"])) for row in rows] == list(
        enumerate(features, 1)
    )


@pytest.mark.parametrize(
    "content",
    [b"", b"[]", b"{}", b'{"features": {}}', b'{"features": [{}, {"a": ', b"\xff"],
)
def test_malformed_collection_ends_with_error_record(content):
    assert read_streamed_features(content)[-1]["problem"] == "bad_feature_collection"


def test_large_collection_is_streamed_with_bounded_memory():
    content = json.dumps(
        {
            "features": [
                {"geometry": {"coordinates": [[n, n]] * 50}} for n in range(4000)
            ]
        }
    ).encode()
    tracemalloc.start()
    n_features = sum(
        1 for _ in feature_stream.features({}, lambda: io.BytesIO(content), 10_000)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_features == 4000 and peak_bytes < len(content) / 10


def test_read_feature_collection_parses_valid_file_and_rejects_truncated_file(
    spark, sample_dir, tmp_path
):
    features = [row["feature"] for row in slow.table(sample_dir, "province_shapes")]
    content = (
        f'{{"type": "FeatureCollection", "features": [{", ".join(features)}]}}'.encode()
    )
    write_files(tmp_path, {"_shapes.json": content, "cut.json": content[:-5000]})
    shapes = geojson.read_feature_collection(spark, str(tmp_path / "_shapes.json"))
    assert_rows_equal(shapes, enumerate((feature.strip() for feature in features), 1))
    with pytest.raises(MissingInput, match="not a readable FeatureCollection"):
        geojson.read_feature_collection(spark, str(tmp_path / "cut.json"))
