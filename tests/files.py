"""Test helpers for synthetic XLSX workbooks and image files."""

from __future__ import annotations

import html
import io
import re
import struct
import zipfile
import zlib

import numpy as np

_MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def text_cell(address: str, text: str) -> str:
    return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def build_workbook(rows_xml: str, shared: str = "") -> bytes:
    """Build a workbook whose first sheet contains `rows_xml` but is stored as sheet2.xml, after a notes sheet."""
    notes_xml = f'<row r="1">{text_cell("A1", "record_id")}</row><row r="2">{text_cell("A2", "a note")}</row>'
    parts = {
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">'
            '<sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            f'<Relationships><Relationship Id="a" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{_RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="sharedStrings.xml"/></Relationships>'
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetData>{notes_xml}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NAMESPACE}">{shared}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def parse_first_sheet(content: bytes) -> dict[int, dict[str, str]]:
    """Return the first sheet's cells by row number and column letter. Uses regexes, so assumes a standard layout."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {
            name.removeprefix("xl/"): archive.read(name).decode()
            for name in archive.namelist()
        }
    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["workbook.xml"])[1]
    sheet = parts[
        re.search(
            rf'Id="{rel_id}"[^>]*Target="(.*?)"', parts["_rels/workbook.xml.rels"]
        )[1]
    ]
    shared_strings = re.findall("<si>(.*?)</si>", parts["sharedStrings.xml"], re.DOTALL)
    rows = {}
    for column, row_no, cell_type, body in re.findall(
        r'<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(.*?)</c>', sheet, re.DOTALL
    ):
        text = html.unescape(
            re.sub(
                "<.*?>",
                "",
                shared_strings[int(body[3:-4])] if cell_type == "s" else body,
            )
        )
        rows.setdefault(int(row_no), {})[column] = (
            ("false", "true")[int(text)] if cell_type == "b" else text
        )
    return rows


def encode_png(
    pixels: np.ndarray, color_type: int = 2, extra_chunks: tuple[bytes, ...] = ()
) -> bytes:
    header = struct.pack(">IIBB3x", pixels.shape[1], pixels.shape[0], 8, color_type)
    data = zlib.compress(b"".join(b"\0" + row.tobytes() for row in pixels))
    chunks = (b"IHDR" + header, *extra_chunks, b"IDAT" + data, b"IEND")
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        (len(c) - 4).to_bytes(4) + c + zlib.crc32(c).to_bytes(4) for c in chunks
    )


def encode_bmp(pixels: np.ndarray, top_down: bool = False) -> bytes:
    height, width = pixels.shape[:2]
    data = b"".join(
        row[:, ::-1].tobytes() + bytes(-3 * width % 4)
        for row in (pixels if top_down else pixels[::-1])
    )
    header_fields = (
        54 + len(data),
        54,
        40,
        width,
        -height if top_down else height,
        1,
        24,
        0,
        len(data),
    )
    return b"BM" + struct.pack("<I4xIIiiHHII16x", *header_fields) + data


def encode_tiff(pixels: np.ndarray, byte_order: str = "<") -> bytes:
    height, width, bands = np.atleast_3d(pixels).shape
    tags = {256: width, 257: height, 258: 8, 259: 1, 262: min(bands, 2)}
    tags |= {273: 122, 277: bands, 278: height, 279: pixels.size}
    entries = b"".join(
        struct.pack(f"{byte_order}HHIH2x", tag, 3, 1, value)
        for tag, value in tags.items()
    )
    header = (b"II" if byte_order == "<" else b"MM") + struct.pack(
        f"{byte_order}HIH", 42, 8, len(tags)
    )
    return header + entries + bytes(4) + pixels.tobytes()


def encode_solid_jpeg(*levels: int) -> bytes:
    """Encode a solid 8x8 baseline JPEG from gray or Y, Cb, Cr levels. Each must differ from 128 by 64 to 127."""

    def encode_segment(marker: int, payload: bytes) -> bytes:
        return bytes([0xFF, marker]) + (len(payload) + 2).to_bytes(2) + payload

    ids = range(1, len(levels) + 1)
    bits = "".join(
        f"0{level - 128 if level > 128 else level - 1:07b}0" for level in levels
    )
    bits += "1" * (-len(bits) % 8)
    return b"".join(
        [
            b"\xff\xd8"
            + encode_segment(0xE0, b"JFIF\0\1\1\0\0\1\0\1\0\0")
            + encode_segment(0xDB, bytes([0, *[8] * 64])),
            encode_segment(
                0xC0,
                bytes(
                    [
                        8,
                        0,
                        8,
                        0,
                        8,
                        len(ids),
                        *(byte for i in ids for byte in (i, 0x11, 0)),
                    ]
                ),
            ),
            encode_segment(0xC4, bytes([0x00, 1, *[0] * 15, 7]))
            + encode_segment(0xC4, bytes([0x10, 1, *[0] * 15, 0])),
            encode_segment(
                0xDA,
                bytes([len(ids), *(byte for i in ids for byte in (i, 0)), 0, 63, 0]),
            ),
            int(bits, 2).to_bytes(len(bits) // 8) + b"\xff\xd9",
        ]
    )
