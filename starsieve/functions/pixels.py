"""Per-image pixel kernels: gray formulas, Otsu threshold, 8-connected regions, mask and crop.

These run on one decoded image at a time inside an Arrow batch; Spark distributes the images.
Integer luma (2125R + 7154G + 721B) and integer bin indexes keep the threshold exact.
"""

from __future__ import annotations

import math

import numpy as np

# Luma weights (scaled by 10000) of the segmentation steps: 0.2125 R + 0.7154 G + 0.0721 B.
LUMA_WEIGHTS = (2125, 7154, 721)
# Luma of a white pixel on the integer scale, so that threshold / LUMA_SCALE lies in 0..1.
LUMA_SCALE = 2550000
OTSU_BINS = 256
# Share of the threshold a pixel must exceed to survive the background mask.
MASK_FACTOR = 0.99
# The crop window is the longer side of the object's box times this factor.
CROP_FACTOR = 1.5

# Gray formulas, each with its per-pixel definition:
#   mean       (R + G + B) / 3
#   luma       (0.2125 R + 0.7154 G + 0.0721 B) / 255
#   swapped    floor((1868 R + 9617 G + 4899 B + 8192) / 16384), blue-first weights applied to RGB
#   unswapped  floor((4899 R + 9617 G + 1868 B + 8192) / 16384)
GRAY_FORMULAS = ("mean", "luma", "swapped", "unswapped")


def as_rgb(img: np.ndarray) -> np.ndarray:
    """(h, w, 3) int64 planes; a gray image counts as R = G = B."""
    if img.shape[2] == 1:
        img = np.repeat(img, 3, axis=2)
    return img.astype(np.int64)


def gray(img: np.ndarray, formula: str) -> np.ndarray:
    """(h, w) float64 gray plane under one of :data:`GRAY_FORMULAS`."""
    rgb = as_rgb(img)
    r, g, b = rgb[:, :, 0], rgb[:, :, 1], rgb[:, :, 2]
    if formula == "mean":
        return (r + g + b) / 3.0
    if formula == "luma":
        return (0.2125 * r + 0.7154 * g + 0.0721 * b) / 255.0
    if formula == "swapped":
        return ((1868 * r + 9617 * g + 4899 * b + 8192) // 16384).astype(np.float64)
    if formula == "unswapped":
        return ((4899 * r + 9617 * g + 1868 * b + 8192) // 16384).astype(np.float64)
    raise ValueError(f"unknown gray formula {formula!r}; use one of {GRAY_FORMULAS}")


def int_gray(img: np.ndarray, formula: str) -> np.ndarray:
    """Integer gray plane for the swapped/unswapped formulas (exact sums and squares)."""
    rgb = as_rgb(img)
    r, g, b = rgb[:, :, 0], rgb[:, :, 1], rgb[:, :, 2]
    if formula == "swapped":
        return (1868 * r + 9617 * g + 4899 * b + 8192) // 16384
    if formula == "unswapped":
        return (4899 * r + 9617 * g + 1868 * b + 8192) // 16384
    raise ValueError(f"integer gray needs 'swapped' or 'unswapped', got {formula!r}")


def luma(img: np.ndarray) -> np.ndarray:
    """(h, w) int64 luma 2125R + 7154G + 721B."""
    rgb = as_rgb(img)
    wr, wg, wb = LUMA_WEIGHTS
    return wr * rgb[:, :, 0] + wg * rgb[:, :, 1] + wb * rgb[:, :, 2]


def range_histogram(v: np.ndarray, bins: int) -> tuple[float, float, np.ndarray]:
    """Equal-width histogram over the values' own range, last bin closed; constant widened by 0.5."""
    lo, hi = float(v.min()), float(v.max())
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    idx = np.minimum(bins, np.floor(bins * (v.ravel() - lo) / (hi - lo)).astype(np.int64) + 1)
    counts = np.bincount(idx - 1, minlength=bins)[:bins]
    return lo, hi, counts


def otsu_threshold(y: np.ndarray) -> float:
    """Otsu threshold of an integer plane over 256 equal bins of its own range.

    Bin of a value: min(255, floor(256 (y - min) / (max - min))). For each split k, class 0 is
    bins 0..k; the threshold is the centre of the first k maximising w0 * w1 * (m0 - m1)^2,
    with w the pixel counts and m the mean value of each class. A constant plane returns its value.
    """
    flat = y.ravel()
    lo, hi = int(flat.min()), int(flat.max())
    if lo == hi:
        return float(lo)
    span = hi - lo
    idx = np.minimum(OTSU_BINS - 1, (OTSU_BINS * (flat - lo)) // span)
    counts = np.bincount(idx, minlength=OTSU_BINS).astype(np.float64)
    sums = np.bincount(idx, weights=flat.astype(np.float64), minlength=OTSU_BINS)
    w0 = np.cumsum(counts)[:-1]
    s0 = np.cumsum(sums)[:-1]
    total_w, total_s = counts.sum(), sums.sum()
    w1 = total_w - w0
    s1 = total_s - s0
    with np.errstate(divide="ignore", invalid="ignore"):
        m0 = s0 / w0
        m1 = s1 / w1
        score = w0 * w1 * (m0 - m1) ** 2
    score = np.where((w0 > 0) & (w1 > 0), score, -np.inf)
    k = int(np.argmax(score))
    return lo + (k + 0.5) * span / OTSU_BINS


def label_regions(mask: np.ndarray) -> list[tuple[int, int, int, int, int, int]]:
    """8-connected regions of a boolean plane, numbered in raster order of their first pixel.

    Returns (region_id, area, min_row, min_col, max_row, max_col) with exclusive maxima.
    Works on horizontal runs with union-find, so cost grows with the number of runs.
    """
    h, w = mask.shape
    runs_r, runs_a, runs_b = [], [], []
    padded = np.zeros((h, w + 2), dtype=np.int8)
    padded[:, 1:-1] = mask
    edges = np.diff(padded, axis=1)
    row_starts = []
    for r in range(h):
        starts = np.flatnonzero(edges[r] == 1)
        ends = np.flatnonzero(edges[r] == -1)
        row_starts.append(len(runs_r))
        runs_r.extend([r] * len(starts))
        runs_a.extend(starts.tolist())
        runs_b.extend(ends.tolist())
    row_starts.append(len(runs_r))
    n = len(runs_r)
    if n == 0:
        return []
    parent = list(range(n))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for r in range(1, h):
        i, i_end = row_starts[r - 1], row_starts[r]
        j, j_end = row_starts[r], row_starts[r + 1]
        while i < i_end and j < j_end:
            # Runs [a, b) above and [c, d) below touch diagonally or directly when c <= b and a <= d.
            if runs_a[j] <= runs_b[i] and runs_a[i] <= runs_b[j]:
                ri, rj = find(i), find(j)
                if ri != rj:
                    if ri < rj:
                        parent[rj] = ri
                    else:
                        parent[ri] = rj
            if runs_b[i] < runs_b[j]:
                i += 1
            else:
                j += 1
    comps: dict[int, list[int]] = {}
    for k in range(n):
        root = find(k)
        length = runs_b[k] - runs_a[k]
        c = comps.get(root)
        if c is None:
            comps[root] = [k, length, runs_r[k], runs_a[k], runs_r[k] + 1, runs_b[k]]
        else:
            c[1] += length
            c[2] = min(c[2], runs_r[k])
            c[3] = min(c[3], runs_a[k])
            c[4] = max(c[4], runs_r[k] + 1)
            c[5] = max(c[5], runs_b[k])
    # A component's smallest run index is its first pixel in raster order.
    ordered = sorted(comps.values(), key=lambda c: c[0])
    return [(rid + 1, c[1], c[2], c[3], c[4], c[5]) for rid, c in enumerate(ordered)]


def largest(regions):
    """The region with the largest area; ties go to the smallest region_id."""
    if not regions:
        return None
    return max(regions, key=lambda reg: (reg[1], -reg[0]))


def crop_window(region, height: int, width: int, factor: float = CROP_FACTOR) -> tuple[int, int, int, int]:
    """(row_start, row_end, col_start, col_end) of the square window around a region, clipped."""
    if region is None:
        return 0, height, 0, width
    _, _, r0, c0, r1, c1 = region
    cy, cx = (r0 + r1) // 2, (c0 + c1) // 2
    half = int(math.floor(max(r1 - r0, c1 - c0) * factor)) // 2
    return max(cy - half, 0), min(cy + half, height), max(cx - half, 0), min(cx + half, width)


def segment(img: np.ndarray) -> dict:
    """Threshold, mask count, regions, largest region and crop window of one image."""
    y = luma(img)
    t = otsu_threshold(y)
    fg = y > t
    regions = label_regions(fg)
    big = largest(regions)
    h, w = y.shape
    window = crop_window(big, h, w)
    return {
        "threshold": t / LUMA_SCALE,
        "t": t,
        "n_above": int(fg.sum()),
        "n_mask": int((y > MASK_FACTOR * t).sum()),
        "regions": regions,
        "largest": big,
        "window": window,
        "luma": y,
    }


def masked(img: np.ndarray, y: np.ndarray, t: float) -> tuple[np.ndarray, int]:
    """RGB pixels with everything at or below 0.99 t set to black, and the kept count."""
    rgb = as_rgb(img).astype(np.uint8)
    keep = y > MASK_FACTOR * t
    return rgb * keep[:, :, None].astype(np.uint8), int(keep.sum())
