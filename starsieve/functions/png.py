"""A small PNG reader for 8-bit images, used inside Arrow batches on the executors.

Spark's ``image`` source needs files on a file system and returns BGR; the cutouts arrive as a
table of bytes, so each executor decodes its own rows with zlib and NumPy. Chunk CRCs are
verified and the image data must inflate to exactly the expected number of scanline bytes, so a
truncated or damaged file is reported as corrupt instead of being half-decoded.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel for each 8-bit colour type: gray, RGB, palette, gray+alpha, RGBA.
SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}

EMPTY, NOT_PNG, CORRUPT, OK = "empty", "not_png", "corrupt", "ok"


class PngError(ValueError):
    pass


def _chunks(data: bytes):
    pos = len(SIGNATURE)
    end = len(data)
    while pos < end:
        if pos + 8 > end:
            raise PngError("truncated chunk header")
        length, ctype = struct.unpack(">I4s", data[pos : pos + 8])
        body_end = pos + 8 + length
        if body_end + 4 > end:
            raise PngError("truncated chunk")
        body = data[pos + 8 : body_end]
        (crc,) = struct.unpack(">I", data[body_end : body_end + 4])
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
            raise PngError("bad chunk checksum")
        yield ctype, body
        if ctype == b"IEND":
            return
        pos = body_end + 4
    raise PngError("missing IEND")


def _parse(data: bytes):
    """Header fields and the inflated scanlines of a PNG, or PngError."""
    header = None
    palette = None
    idat = []
    for ctype, body in _chunks(data):
        if header is None:
            if ctype != b"IHDR" or len(body) != 13:
                raise PngError("first chunk is not IHDR")
            header = struct.unpack(">IIBBBBB", body)
        elif ctype == b"PLTE":
            if len(body) % 3:
                raise PngError("palette has the wrong size")
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif ctype == b"IDAT":
            idat.append(body)
    width, height, depth, ctype_, comp, filt, interlace = header
    if depth != 8 or ctype_ not in SAMPLES or comp != 0 or filt != 0 or interlace != 0:
        raise PngError("not a non-interlaced 8-bit PNG")
    if width == 0 or height == 0:
        raise PngError("empty image")
    if ctype_ == 3 and palette is None:
        raise PngError("palette image without PLTE")
    d = zlib.decompressobj()
    bpp = SAMPLES[ctype_]
    stride = width * bpp
    try:
        # One byte more than the image needs, so that a longer stream is noticed but not inflated.
        raw = d.decompress(b"".join(idat), height * (stride + 1) + 1)
    except zlib.error as exc:
        raise PngError(str(exc)) from exc
    if len(raw) != height * (stride + 1) or not d.eof:
        raise PngError("image data has the wrong size or is truncated")
    lines = np.frombuffer(raw, dtype=np.uint8).reshape(height, stride + 1)
    if int(lines[:, 0].max()) > 4:
        raise PngError("unknown scanline filter")
    return width, height, ctype_, bpp, lines, palette


def probe(data: bytes | None) -> tuple[str, int | None, int | None, int | None]:
    """(status, height, width, n_channels) without unfiltering the pixels."""
    if data is None or len(data) == 0:
        return EMPTY, None, None, None
    if data[:8] != SIGNATURE:
        return NOT_PNG, None, None, None
    try:
        width, height, ctype, _, _, _ = _parse(data)
    except (PngError, struct.error):
        return CORRUPT, None, None, None
    return OK, height, width, (1 if ctype in (0, 4) else 3)


def _unfilter(lines: np.ndarray, bpp: int) -> np.ndarray:
    height, total = lines.shape
    stride = total - 1
    out = np.zeros((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.uint8)
    for r in range(height):
        kind = int(lines[r, 0])
        line = lines[r, 1:]
        if kind == 0:
            cur = line.copy()
        elif kind == 1:
            cur = np.cumsum(line.reshape(-1, bpp), axis=0, dtype=np.uint8).reshape(-1)
        elif kind == 2:
            cur = line + prev
        else:
            cur = _unfilter_sequential(line, prev, bpp, kind)
        out[r] = cur
        prev = cur
    return out


def _unfilter_sequential(line: np.ndarray, prev: np.ndarray, bpp: int, kind: int) -> np.ndarray:
    """Average (3) and Paeth (4) filters depend on the pixel to the left, so go pixel by pixel."""
    x = line.astype(np.int64).tolist()
    b = prev.astype(np.int64).tolist()
    out = [0] * len(x)
    for i in range(len(x)):
        a = out[i - bpp] if i >= bpp else 0
        if kind == 3:
            out[i] = (x[i] + ((a + b[i]) >> 1)) & 0xFF
        else:
            c = b[i - bpp] if i >= bpp else 0
            p = a + b[i] - c
            pa, pb, pc = abs(p - a), abs(p - b[i]), abs(p - c)
            pred = a if (pa <= pb and pa <= pc) else (b[i] if pb <= pc else c)
            out[i] = (x[i] + pred) & 0xFF
    return np.asarray(out, dtype=np.uint8)


def decode(data: bytes | None) -> tuple[str, np.ndarray | None]:
    """(status, pixels) where pixels is an (height, width, channels) uint8 array, channels 1 or 3.

    Alpha is dropped; palette images are expanded to RGB.
    """
    status, *_ = probe(data)
    if status != OK:
        return status, None
    width, height, ctype, bpp, lines, palette = _parse(data)
    flat = _unfilter(lines, bpp).reshape(height, width, bpp)
    if ctype == 0:
        img = flat
    elif ctype == 2:
        img = flat
    elif ctype == 4:
        img = flat[:, :, :1]
    elif ctype == 6:
        img = flat[:, :, :3]
    else:
        idx = flat[:, :, 0]
        if int(idx.max()) >= len(palette):
            return CORRUPT, None
        img = palette[idx]
    return OK, np.ascontiguousarray(img)


def encode(img: np.ndarray) -> bytes:
    """Write an (h, w) gray or (h, w, 3) RGB uint8 array as a PNG (no filtering)."""
    img = np.asarray(img, dtype=np.uint8)
    if img.ndim == 2:
        img = img[:, :, None]
    h, w, c = img.shape
    ctype = 0 if c == 1 else 2
    raw = np.concatenate([np.zeros((h, 1), dtype=np.uint8), img.reshape(h, w * c)], axis=1).tobytes()

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    return SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, ctype, 0, 0, 0)) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")
