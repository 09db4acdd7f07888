"""Builds small synthetic JPEG files with an Exif block (no pixels needed)."""

from __future__ import annotations

import struct


def _rational_triplet(value: float) -> list[tuple[int, int]]:
    deg = int(value)
    minutes_full = (value - deg) * 60
    minutes = int(minutes_full)
    seconds = round((minutes_full - minutes) * 60 * 100)
    return [(deg, 1), (minutes, 1), (seconds, 100)]


def exif_jpeg(
    lat: float | None = None,
    lon: float | None = None,
    when: str | None = None,
    order: str = "<",
    lat_ref: str | None = None,
    lon_ref: str | None = None,
    lat_rationals: list[tuple[int, int]] | None = None,
    before: bytes = b"",
    bad_gps_offset: bool = False,
) -> bytes:
    """A JPEG holding an Exif APP1 segment with the given GPS and capture time."""
    e = order
    entries_gps = []
    data_gps = []
    if lat is not None or lat_rationals is not None:
        entries_gps.append((1, 2, 2, (lat_ref or ("N" if (lat or 0) >= 0 else "S")).encode() + b"\x00"))
        rats = lat_rationals or _rational_triplet(abs(lat))
        entries_gps.append((2, 5, 3, b"".join(struct.pack(e + "II", n, d) for n, d in rats)))
    if lon is not None:
        entries_gps.append((3, 2, 2, (lon_ref or ("E" if lon >= 0 else "W")).encode() + b"\x00"))
        entries_gps.append((4, 5, 3, b"".join(struct.pack(e + "II", n, d) for n, d in _rational_triplet(abs(lon)))))
    entries_exif = []
    if when is not None:
        entries_exif.append((0x9003, 2, len(when) + 1, when.encode() + b"\x00"))

    def ifd(entries, start):
        """Directory at offset ``start`` with out-of-line values after it."""
        head = struct.pack(e + "H", len(entries))
        out_of_line = b""
        body = b""
        data_start = start + 2 + 12 * len(entries) + 4
        for tag, typ, cnt, raw in entries:
            if len(raw) <= 4:
                body += struct.pack(e + "HHI", tag, typ, cnt) + raw.ljust(4, b"\x00")
            else:
                off = data_start + len(out_of_line)
                if bad_gps_offset and tag in (2, 4):
                    off = 60000
                body += struct.pack(e + "HHII", tag, typ, cnt, off)
                out_of_line += raw
        return head + body + struct.pack(e + "I", 0) + out_of_line

    ifd0_entries_count = (1 if entries_gps else 0) + (1 if entries_exif else 0)
    ifd0_size = 2 + 12 * ifd0_entries_count + 4
    gps_start = 8 + ifd0_size
    gps_block = ifd(entries_gps, gps_start) if entries_gps else b""
    exif_start = gps_start + len(gps_block)
    exif_block = ifd(entries_exif, exif_start) if entries_exif else b""
    ifd0 = []
    if entries_gps:
        ifd0.append((0x8825, 4, 1, struct.pack(e + "I", gps_start)))
    if entries_exif:
        ifd0.append((0x8769, 4, 1, struct.pack(e + "I", exif_start)))
    ifd0_block = ifd(ifd0, 8)
    tiff = (b"II" if e == "<" else b"MM") + struct.pack(e + "HI", 42, 8) + ifd0_block + gps_block + exif_block
    app1 = b"Exif\x00\x00" + tiff
    segment = b"\xff\xe1" + struct.pack(">H", len(app1) + 2) + app1
    return b"\xff\xd8" + before + segment + b"\xff\xd9"


def jfif_segment() -> bytes:
    body = b"JFIF\x00\x01\x01\x00\x00\x01\x00\x01\x00\x00"
    return b"\xff\xe0" + struct.pack(">H", len(body) + 2) + body


def xmp_segment() -> bytes:
    body = b"http://ns.adobe.com/xap/1.0/\x00<x:xmpmeta/>"
    return b"\xff\xe1" + struct.pack(">H", len(body) + 2) + body


# One file assembled byte by byte, independent of the builder above:
# little-endian, GPS 49 deg 29 min 19.18 sec N, 8 deg 28 min 0.38 sec E.
HAND_MADE = bytes.fromhex(
    "ffd8"  # start of image
    "ffe1" "0088"  # APP1, length 136
    "457869660000"  # Exif\0\0
    "4949" "2a00" "08000000"  # II, 42, IFD0 at 8
    "0100" "2588" "0400" "01000000" "1a000000" "00000000"  # IFD0: GPS IFD at 26
    "0400"  # GPS IFD: 4 entries
    "0100" "0200" "02000000" "4e000000"  # 1: 'N'
    "0200" "0500" "03000000" "50000000"  # 2: rationals at 80
    "0300" "0200" "02000000" "45000000"  # 3: 'E'
    "0400" "0500" "03000000" "68000000"  # 4: rationals at 104
    "00000000"
    "31000000" "01000000" "1d000000" "01000000" "7e070000" "64000000"  # 49/1 29/1 1918/100
    "08000000" "01000000" "1c000000" "01000000" "26000000" "64000000"  # 8/1 28/1 38/100
    "ffd9"
)
