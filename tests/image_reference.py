"""Straightforward NumPy versions of the image steps, used as test oracles."""

from __future__ import annotations

import math

import numpy as np


def decode(height: int, width: int, channels: int, data: bytes) -> np.ndarray:
    """BGR array of shape (height, width, 3)."""
    a = np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels).astype(float)
    if channels == 1:
        return np.repeat(a, 3, axis=2)
    return a[:, :, :3]


def resize(img: np.ndarray, size: int = 64) -> np.ndarray:
    h, w, _ = img.shape
    out = np.zeros((size, size, 3), dtype=int)
    for y in range(size):
        v = min(max((y + 0.5) * h / size - 0.5, 0.0), h - 1)
        y0 = math.floor(v)
        y1 = min(y0 + 1, h - 1)
        fy = v - y0
        for x in range(size):
            u = min(max((x + 0.5) * w / size - 0.5, 0.0), w - 1)
            x0 = math.floor(u)
            x1 = min(x0 + 1, w - 1)
            fx = u - x0
            val = ((1 - fy) * ((1 - fx) * img[y0, x0] + fx * img[y0, x1])
                   + fy * ((1 - fx) * img[y1, x0] + fx * img[y1, x1]))
            out[y, x] = np.floor(val + 0.5)
    return out


def lab_a(img: np.ndarray) -> np.ndarray:
    c = img.astype(float) / 255.0
    lin = np.where(c <= 0.04045, c / 12.92, ((c + 0.055) / 1.055) ** 2.4)
    b, g, r = lin[..., 0], lin[..., 1], lin[..., 2]
    X = (0.412453 * r + 0.357580 * g + 0.180423 * b) / 0.950456
    Y = 0.212671 * r + 0.715160 * g + 0.072169 * b

    def f(t):
        return np.where(t > 0.008856, np.cbrt(t), 7.787 * t + 16.0 / 116.0)

    return np.clip(np.floor(500.0 * (f(X) - f(Y)) + 128.5), 0, 255).astype(int)


def otsu(a: np.ndarray) -> int:
    v = a.ravel().astype(float)
    n, s = len(v), v.sum()
    best, best_t = None, 0
    for t in np.unique(v):
        sel = v <= t
        n0, s0 = sel.sum(), v[sel].sum()
        if 0 < n0 < n:
            crit = (s * n0 - s0 * n) ** 2 / (n0 * (n - n0))
            if best is None or crit > best:
                best, best_t = crit, int(t)
    return best_t


def hog(img: np.ndarray) -> np.ndarray:
    f = img.astype(float)
    dx = np.zeros_like(f)
    dy = np.zeros_like(f)
    dx[:, 1:-1] = f[:, 2:] - f[:, :-2]
    dy[1:-1, :] = f[2:, :] - f[:-2, :]
    order = [2, 1, 0]                      # R, G, B preference on ties
    m2 = np.stack([dx[..., c] ** 2 + dy[..., c] ** 2 for c in order], axis=-1)
    pick = np.array(order)[np.argmax(m2, axis=-1)]
    yy, xx = np.indices(pick.shape)
    gx, gy = dx[yy, xx, pick], dy[yy, xx, pick]
    mag = np.sqrt(gx ** 2 + gy ** 2)
    theta = np.arctan2(gy, gx)
    theta[theta < 0] += math.pi
    theta[theta >= math.pi] -= math.pi
    u = theta * 9 / math.pi - 0.5
    lo = np.floor(u)
    frac = u - lo
    b0 = np.mod(lo, 9).astype(int)
    b1 = np.mod(lo + 1, 9).astype(int)
    blocks = np.zeros((7, 7, 36))
    for by in range(7):
        for bx in range(7):
            for i in range(16):
                for j in range(16):
                    y, x = by * 8 + i, bx * 8 + j
                    if mag[y, x] == 0:
                        continue
                    g = math.exp(-((i - 8) ** 2 + (j - 8) ** 2) / 32.0)
                    ty, tx = (i + 0.5) / 8 - 0.5, (j + 0.5) / 8 - 0.5
                    for cy in range(2):
                        wy = max(0.0, 1 - abs(ty - cy))
                        for cx in range(2):
                            wx = max(0.0, 1 - abs(tx - cx))
                            cell = cx * 2 + cy
                            w = g * wy * wx * mag[y, x]
                            blocks[by, bx, cell * 9 + b0[y, x]] += w * (1 - frac[y, x])
                            blocks[by, bx, cell * 9 + b1[y, x]] += w * frac[y, x]
    for by in range(7):
        for bx in range(7):
            v = blocks[by, bx]
            v = np.minimum(v / (np.linalg.norm(v) + 3.6), 0.2)
            blocks[by, bx] = v / (np.linalg.norm(v) + 1e-3)
    out = []
    for wy in range(5):
        for wx in range(5):
            for bxi in range(3):
                for byi in range(3):
                    out.extend(blocks[wy + byi, wx + bxi])
    return np.array(out)
