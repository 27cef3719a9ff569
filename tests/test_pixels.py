"""Pixel kernels against hand-computed cases and brute-force versions (no Spark)."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest

from starsieve.functions import pixels, png


def _filtered_png(img: np.ndarray, kinds) -> bytes:
    """Encode with the given scanline filter per row, using the textbook filter definitions."""
    h, w, c = img.shape
    data = img.reshape(h, w * c).astype(np.int64)
    lines = []
    for r in range(h):
        kind = kinds[r % len(kinds)]
        cur, prev = data[r], data[r - 1] if r else np.zeros(w * c, dtype=np.int64)
        out = []
        for i in range(w * c):
            a = cur[i - c] if i >= c else 0
            b = prev[i]
            cc = prev[i - c] if i >= c else 0
            if kind == 0:
                pred = 0
            elif kind == 1:
                pred = a
            elif kind == 2:
                pred = b
            elif kind == 3:
                pred = (a + b) // 2
            else:
                p = a + b - cc
                pa, pb, pc = abs(p - a), abs(p - b), abs(p - cc)
                pred = a if pa <= pb and pa <= pc else (b if pb <= pc else cc)
            out.append((cur[i] - pred) % 256)
        lines.append(bytes([kind]) + bytes(out))
    raw = b"".join(lines)

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    ctype = 0 if c == 1 else 2
    return png.SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, ctype, 0, 0, 0)) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


@pytest.mark.parametrize("channels", [1, 3])
def test_png_decodes_every_filter_type(channels):
    rng = np.random.default_rng(7)
    img = rng.integers(0, 256, size=(9, 7, channels), dtype=np.uint8)
    status, out = png.decode(_filtered_png(img, [0, 1, 2, 3, 4]))
    assert status == png.OK
    assert np.array_equal(out, img)


def test_png_statuses():
    good = png.encode(np.full((4, 5, 3), 9, dtype=np.uint8))
    assert png.probe(good) == (png.OK, 4, 5, 3)
    assert png.probe(b"")[0] == png.EMPTY
    # Made-up error page saved under an image name, for the test.
    assert png.probe(b"<html>404 Not Found</html>")[0] == png.NOT_PNG
    assert png.probe(good[: len(good) // 2])[0] == png.CORRUPT
    damaged = bytearray(good)
    damaged[40] ^= 0xFF
    assert png.probe(bytes(damaged))[0] == png.CORRUPT


def test_gray_formulas_on_one_pixel():
    img = np.array([[[200, 100, 10]]], dtype=np.uint8)
    assert pixels.gray(img, "mean")[0, 0] == pytest.approx(103.3333333)
    assert pixels.gray(img, "luma")[0, 0] == pytest.approx(0.45004, abs=1e-5)
    assert pixels.gray(img, "swapped")[0, 0] == 84
    assert pixels.gray(img, "unswapped")[0, 0] == 120


def _otsu_brute(y: np.ndarray) -> float:
    flat = y.ravel().astype(np.int64)
    lo, hi = int(flat.min()), int(flat.max())
    if lo == hi:
        return float(lo)
    bins = np.minimum(255, (256 * (flat - lo)) // (hi - lo))
    best, best_k = -1.0, 0
    for k in range(255):
        c0, c1 = flat[bins <= k], flat[bins > k]
        if len(c0) == 0 or len(c1) == 0:
            continue
        score = len(c0) * len(c1) * (c0.mean() - c1.mean()) ** 2
        if score > best:
            best, best_k = score, k
    return lo + (best_k + 0.5) * (hi - lo) / 256


def test_otsu_matches_definition():
    rng = np.random.default_rng(3)
    for _ in range(5):
        img = rng.integers(0, 60, size=(20, 20, 3), dtype=np.uint8)
        img[5:12, 6:14] = rng.integers(150, 256, size=(7, 8, 3))
        y = pixels.luma(img)
        assert pixels.otsu_threshold(y) == pytest.approx(_otsu_brute(y), rel=1e-12)
    flat = np.full((3, 3, 3), 40, dtype=np.uint8)
    assert pixels.otsu_threshold(pixels.luma(flat)) == 40 * 10000


def _flood(mask: np.ndarray):
    h, w = mask.shape
    seen = np.zeros_like(mask, dtype=bool)
    out = []
    for r in range(h):
        for c in range(w):
            if mask[r, c] and not seen[r, c]:
                stack, cells = [(r, c)], []
                seen[r, c] = True
                while stack:
                    y, x = stack.pop()
                    cells.append((y, x))
                    for dy in (-1, 0, 1):
                        for dx in (-1, 0, 1):
                            ny, nx = y + dy, x + dx
                            if 0 <= ny < h and 0 <= nx < w and mask[ny, nx] and not seen[ny, nx]:
                                seen[ny, nx] = True
                                stack.append((ny, nx))
                ys, xs = zip(*cells)
                out.append((len(out) + 1, len(cells), min(ys), min(xs), max(ys) + 1, max(xs) + 1))
    return out


def test_regions_match_flood_fill():
    rng = np.random.default_rng(11)
    for density in (0.2, 0.45, 0.6):
        mask = rng.random((23, 31)) < density
        assert pixels.label_regions(mask) == _flood(mask)
    assert pixels.label_regions(np.zeros((4, 4), dtype=bool)) == []


def _square(white):
    img = np.zeros((10, 10, 3), dtype=np.uint8)
    for r, c in white:
        img[r, c] = 255
    return img


def test_crop_window_cases():
    seg = pixels.segment(_square([(r, c) for r in range(3, 7) for c in range(4, 6)]))
    assert seg["largest"][1] == 8
    assert seg["window"] == (2, 8, 2, 8)
    seg = pixels.segment(_square([(r, c) for r in range(4) for c in range(4)]))
    assert seg["window"] == (0, 5, 0, 5)
    seg = pixels.segment(_square([(5, 5)]))
    r0, r1, c0, c1 = seg["window"]
    assert r1 - r0 == 0 and c1 - c0 == 0
    seg = pixels.segment(_square([(2, 2), (3, 3)]))
    assert [reg[1] for reg in seg["regions"]] == [2]


def test_blank_image_has_no_object():
    seg = pixels.segment(np.zeros((6, 6, 3), dtype=np.uint8))
    assert seg["largest"] is None and seg["regions"] == []
    assert seg["window"] == (0, 6, 0, 6)


def test_largest_region_tie_goes_to_first():
    img = _square([(1, 1), (1, 2), (7, 7), (7, 8)])
    seg = pixels.segment(img)
    assert seg["largest"][0] == 1


def test_range_histogram_closed_last_bin():
    lo, hi, counts = pixels.range_histogram(np.array([0.0, 10.0]), 5)
    assert counts.tolist() == [1, 0, 0, 0, 1]
    lo, hi, counts = pixels.range_histogram(np.array([3.0, 3.0]), 4)
    assert (lo, hi) == (2.5, 3.5) and counts.sum() == 2
