"""Tests for ingesting workbooks, CSV exports and images. All files, including the corrupt ones, are synthetic."""

from __future__ import annotations

import hashlib
import io
from collections import Counter
from operator import itemgetter

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from lesionlake.columns import SHEET_COLUMNS
from lesionlake.operators.sampling import sample_without_replacement
from lesionlake.plans import intake, intake_sql
from lesionlake.sources.folders import read_folder
from tests.files import (
    encode_bmp,
    encode_solid_jpeg,
    parse_first_sheet,
    encode_png,
    text_cell,
    encode_tiff,
    build_workbook,
)
from tests.photos import as_array
from tests.tables import (
    add_rows,
    assert_same_rows,
    index_by_key,
    collect_rows,
    run_sql,
    read_table_rows,
    read_output_text,
)

EXPORTS = {
    "a/train_split.csv": (
        "\N{BYTE ORDER MARK}\r\n Record ID ,Path,Image Path,Label Encoded,Length (mm),age\r\n"
        '"p,""1""\r\nx",no.jpg,C:\\old\\A.JPG,1,2.5,40,surplus\r\n\r\n'
        "p2,,d/a.jpg,0.0\r\np2,,d/a.jpg,0.0\r\np3,,d/a.jpg,2\r\np4,,d/a.jpg,\r\np5,d/a.jpg,gone.jpg,1"
    ).encode(),
    "b/val_split.csv": b"label,melanoma,abs_path\nbenign, YES ,a.png\n1,true,a.png\n,,a.png\n",
    "c/test_split.csv": b"label,melanoma,path\n1.0,no,d/a.jpg\n,yes,d/a.jpg\n",
    "d/test_split.csv": b"label,path\nbenign,d/a.jpg\n",
    "e/test_split.csv": b"melanoma,gender\n",
    "f/test_split.csv": b"label,path,PATH\n1,d/a.jpg,d/a.jpg\n",
    "g/test_split.csv": b'label,path\n1,"d/a.jpg\n',
    "h/test_split.csv": b"label,path\n1,\xff\n",
    "i/test_split.csv": b"",
    "j/test_split.csv": None,
    "k/test_split.csv": b"\r\n\n",
}


@pytest.fixture
def exports_dir(spark, tmp_path):
    return add_rows(
        tmp_path, split_files=EXPORTS.items(), photo_files=[{"file_path": "d/a.jpg"}]
    )


def test_scan_workbooks_parses_cells_and_headers_and_reports_corrupt_files(
    spark, tmp_path
):
    headers = {
        "A": " Record ID",
        "B": "MELANOMA",
        "C": "Length (mm)",
        "D": "extra",
        "E": "melanoma",
        "AB": "Race",
    }
    content = build_workbook(
        f'<row r="1">{"".join(text_cell(f"{column}1", name) for column, name in headers.items())}</row>'
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="b"><v>1</v></c><c r="C2"><v>2.50</v></c>'
        f'{text_cell("E2", "ignored")}{text_cell("AB2", " two&#13;&#10;lines ")}</row>'
        f'<row r="4">{text_cell("A4", "")}{text_cell("D4", "only an unknown column")}<c r="B4"/></row>'
        '<row r="7"><c t="str"><f>A1</f><v>p2</v></c><c t="b"><v>0</v></c></row>',
        "<si><r><t>p</t></r><r><rPr><b/></rPr><t>1</t></r><rPh><t>hint</t></rPh></si>",
    )
    corrupt_files = {
        "cut": content[:-30],
        "empty": b"",
        "null": None,
        "text": b"hello",
        "xml": build_workbook("<row>"),
    }
    data_dir = add_rows(
        tmp_path,
        workbook_files=[
            ("ok", content),
            ("blank", build_workbook("")),
            *corrupt_files.items(),
        ],
    )

    rows = collect_rows(
        intake.scan_workbooks(spark, data_dir, str(tmp_path / "out")).orderBy("row_no")
    )
    assert [row.pop("file_path") for row in rows] == ["ok", "ok"]
    assert [
        {column: value for column, value in row.items() if value is not None}
        for row in rows
    ] == [
        {
            "row_no": 2,
            "record_id": "p1",
            "melanoma": "true",
            "length_mm": "2.50",
            "race": " two\r\nlines ",
        },
        {"row_no": 7, "record_id": "p2", "melanoma": "false"},
    ]
    unreadable_df = spark.read.csv(
        str(tmp_path / "out/unreadable_workbooks"), header=True
    )
    assert index_by_key(unreadable_df, "file_path").keys() == corrupt_files.keys()


def test_scan_workbooks_matches_reference_parser(spark, small_dir):
    expected = []
    for file in read_table_rows(small_dir, "workbook_files"):
        rows = parse_first_sheet(file["file_bytes"] or b"")
        column_letters = {
            name.strip().lower().replace(" ", "_"): letter
            for letter, name in reversed(rows.pop(1, {}).items())
        }
        for row_no, cells in rows.items():
            record = {
                name: cells.get(column_letters.get(name.replace("_mm", "_(mm)")))
                or None
                for name in SHEET_COLUMNS
            }
            if any(record.values()):
                expected.append(
                    {"file_path": file["file_path"], "row_no": row_no, **record}
                )
    assert len(expected) > 100
    assert_same_rows(collect_rows(intake.scan_workbooks(spark, small_dir)), expected)


def test_load_split_files_matches_pandas(spark, medium_dir, tmp_path):
    records = []
    for file in filter(
        itemgetter("file_bytes"), read_table_rows(medium_dir, "split_files")
    ):
        table = pd.read_csv(
            io.BytesIO(file["file_bytes"]), keep_default_na=False, na_values=[""]
        )
        table.columns = table.columns.str.strip().str.lower().str.replace(" ", "_")
        is_melanoma = table.filter(["melanoma"]).map(
            lambda value: str(value).strip().lower() == "yes"
        )
        labels = pd.concat(
            [
                table.filter(["label_encoded", "label"]).select_dtypes("number"),
                is_melanoma,
            ],
            axis=1,
        )
        paths = table.filter(["image_path", "abs_path", "path"])
        if labels.size and paths.size:
            pairs = zip(labels.iloc[:, 0], paths.iloc[:, 0].fillna(""))
            records += [
                (file["file_path"], int(label), path)
                for label, path in pairs
                if label in (0, 1)
            ]

    examples = [
        {"example_id": i, "image_path": path} for i, (_, _, path) in enumerate(records)
    ]
    data_dir = add_rows(
        tmp_path,
        split_rows=examples,
        photo_files=read_table_rows(medium_dir, "photo_files"),
    )
    matched_rows = run_sql(
        f"FROM ({intake_sql.RESOLVE_BY_NAME}) WHERE matched_by != 'none'", data_dir
    ).to_pylist()
    loaded_df = intake.load_split_files(spark, medium_dir).select(
        "file_path", "label", "raw_path", "photo_path"
    )
    assert len(matched_rows) > 1000
    assert sorted(loaded_df.collect()) == sorted(
        (*records[row["example_id"]], row["photo_path"]) for row in matched_rows
    )


def test_split_file_schema_validation(spark, exports_dir):
    results = {
        row.file_path[0]: tuple(row)[1:]
        for row in intake.validate_split_files(spark, exports_dir).collect()
    }
    assert results == {
        "a": ("ok", "label_encoded", "image_path", 6, 2),
        "b": ("ok", "melanoma", "abs_path", 3, 0),
        "c": ("ok", "label", "path", 2, 0),
        "d": ("no_label", None, "path", 1, 0),
        "e": ("no_path", "melanoma", None, 0, 1),
        **dict.fromkeys("fghijk", ("unreadable", None, None, None, None)),
    }


def test_split_file_rows_and_reports(spark, exports_dir, tmp_path):
    output_dir = tmp_path / "out"
    loaded = intake.load_split_files(spark, exports_dir, str(output_dir)).collect()
    assert {row.photo_path for row in loaded} == {"d/a.jpg"}
    assert Counter(
        (row.split, row.record_id, row.label, row.raw_path) for row in loaded
    ) == {
        ("train", 'p,"1"\r\nx', 1, "C:\\old\\A.JPG"): 1,
        ("train", "p2", 0, "d/a.jpg"): 2,
        ("val", None, 1, "a.png"): 1,
        ("val", None, 0, "a.png"): 2,
        ("test", None, 1, "d/a.jpg"): 1,
    }
    assert (
        spark.read.parquet(str(output_dir / "rows"))
        .where("length_mm = 2.5 AND age = 40")
        .count()
        == 1
    )
    assert 'e/test_split.csv,no_path,,"melanoma, gender"' in read_output_text(
        output_dir / "rejected_files"
    )
    assert "train,4,2,1,1,2" in read_output_text(output_dir / "resolution_counts")


def test_lossless_images_decode_exactly_regardless_of_extension(spark, tmp_path):
    rgba = np.random.default_rng(0).integers(0, 256, (5, 7, 4), np.uint8)
    rgb = rgba[..., :3]
    gray = rgba[..., 0]
    palette = np.arange(12, dtype=np.uint8).reshape(4, 3) * 20
    images = [
        ("png", encode_png(rgb), rgb),
        ("png", encode_png(rgba, 6), rgb),
        ("png", encode_png(gray, 0), np.dstack([gray] * 3)),
        ("png", encode_png(rgba[..., :2], 4), np.dstack([gray] * 3)),
        (
            "png",
            encode_png(gray % 4, 3, (b"PLTE" + palette.tobytes(), b"tRNS\0\x80")),
            palette[gray % 4],
        ),
        ("bmp", encode_bmp(rgb), rgb),
        ("bmp", encode_bmp(rgb, top_down=True), rgb),
        ("tiff", encode_tiff(rgb), rgb),
        ("tiff", encode_tiff(gray, ">"), np.dstack([gray] * 3)),
    ]
    files = [(f"{i}.JPG", content, None) for i, (_, content, _) in enumerate(images)]
    data_dir = add_rows(
        tmp_path, photo_files=[*files, ("a.txt", encode_png(rgb), None)]
    )
    decoded = index_by_key(intake.decode_images(spark, data_dir), "file_path")
    assert len(decoded) == len(images)
    for i, (file_format, _, image) in enumerate(images):
        pixels = image.tobytes()
        expected = [
            f"{i}.JPG",
            True,
            file_format,
            5,
            7,
            pixels,
            hashlib.sha256(pixels).hexdigest(),
        ]
        assert list(decoded[f"{i}.JPG"].values()) == expected


def test_jpeg_decodes_to_expected_colors(spark, tmp_path):
    files = [
        ("gray.png", encode_solid_jpeg(200), None),
        ("color.jpeg", encode_solid_jpeg(60, 200, 60), None),
    ]
    decoded = index_by_key(
        intake.decode_images(spark, add_rows(tmp_path, photo_files=files)), "file_path"
    )
    for name, color in (("gray.png", [200, 200, 200]), ("color.jpeg", [0, 84, 188])):
        assert (decoded[name]["file_format"], decoded[name]["lossless_sha256"]) == (
            "jpeg",
            None,
        )
        assert_allclose(as_array(decoded[name]["pixels"], 64, 3), [color] * 64, atol=1)


def test_image_truncated_at_any_offset_is_unreadable(spark, tmp_path):
    image = np.random.default_rng(0).integers(0, 256, (3, 5, 3), np.uint8)
    valid_files = {
        "png": encode_png(image),
        "bmp": encode_bmp(image),
        "tif": encode_tiff(image),
        "jpg": encode_solid_jpeg(60, 200, 60),
    }
    truncated_files = [
        (f"{n}.{extension}", content[:n], None)
        for extension, content in valid_files.items()
        for n in range(len(content))
    ]
    decoded = intake.decode_images(
        spark,
        add_rows(tmp_path, photo_files=[*truncated_files, ("null.png", None, None)]),
    ).collect()
    assert len(decoded) == len(truncated_files) + 1
    assert [
        row.file_path
        for row in decoded
        if tuple(row)[1:] != (False, None, None, None, None, None)
    ] == []


def test_decoding_matches_spark_image_source(spark, small_dir, tmp_path):
    decoded = index_by_key(
        intake.decode_images(spark, small_dir).where("file_format = 'jpeg'"),
        "file_path",
    )
    files = [
        row
        for row in read_table_rows(small_dir, "photo_files")
        if row["file_path"] in decoded
    ]
    for i, file in enumerate(files):
        (tmp_path / str(i)).write_bytes(file["file_bytes"])
    images = (
        spark.read.format("image")
        .load(str(tmp_path))
        .select("image.origin", "image.data")
        .collect()
    )
    assert len(images) > 100
    for origin, bgr in images:
        path = files[int(origin.rsplit("/", 1)[1])]["file_path"]
        assert (
            as_array(decoded[path]["pixels"], -1, 3) == as_array(bgr, -1, 3)[:, ::-1]
        ).all()


def test_read_folder_returns_one_row_per_file(spark, tmp_path):
    names = [
        "a.jpg",
        "ward 7/b+c%20#1?.png",
        "x/y/z (1).bmp",
        "_raw/_DSC1.jpg",
        ".b.gz",
    ]
    for name in names:
        path = tmp_path / "the root" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(name)
    (tmp_path / "the root/empty").touch()
    files = read_folder(spark, f"{tmp_path}/the root/").collect()
    assert {row.file_path: row.file_bytes.decode() for row in files} == {
        name: name for name in names
    } | {"empty": ""}
    assert all(
        row.modified_at.timestamp() == pytest.approx(path.stat().st_mtime, abs=60)
        for row in files
    )


def test_sample_files_returns_all_viewable_files_when_fewer_than_sample_size(
    spark, tmp_path
):
    files = [{"file_path": path} for path in ("a.JPG", "b/c.png", "d.tiff", "e.txt")]
    sample = intake.sample_files(spark, add_rows(tmp_path, photo_files=files)).collect()
    assert [(row.sample_no, row.n_candidates) for row in sample] == [(1, 2), (2, 2)]
    assert {row.file_path for row in sample} == {"a.JPG", "b/c.png"}


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    first, second = (
        sample_without_replacement(
            spark.range(0, 10_000, 1, n_partitions), "id", 1000
        ).collect()
        for n_partitions in (1, 7)
    )
    assert first == second and len({row.id for row in first}) == 1000
    assert_allclose(np.bincount([row.id // 2500 for row in first]), [250] * 4, atol=60)


def test_oversized_image_raises_unless_file_is_too_small_for_declared_dimensions(
    spark, tmp_path
):
    valid_png = encode_png(np.zeros((2, 2, 3), np.uint8))
    oversized_png = valid_png[:16] + (30_000).to_bytes(4) * 2 + valid_png[24:]
    corrupt_dir = add_rows(
        tmp_path / "damaged", photo_files=[("a.png", oversized_png, None)]
    )
    assert not intake.decode_images(spark, corrupt_dir).first().readable
    large_dir = add_rows(
        tmp_path / "large",
        photo_files=[("a.png", oversized_png + bytes(200_000), None)],
    )
    with pytest.raises(Exception, match="more pixels than a BINARY value"):
        intake.decode_images(spark, large_dir).collect()
