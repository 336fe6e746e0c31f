"""Small numpy helpers that fit one monthly series.

They run inside grouped-map tasks (one series per call, a few dozen to a few
hundred months), so Spark distributes the series while each fit stays a
short vectorised computation.
"""

from __future__ import annotations

import itertools

import numpy as np

Z80 = 1.2815515655446004  # standard normal quantile of 0.9 (two-sided 80% band)


def ridge(X: np.ndarray, y: np.ndarray, alpha: float, free: int = 1) -> np.ndarray:
    """Ridge least squares; the first ``free`` columns are not penalised."""
    p = X.shape[1]
    pen = np.full(p, alpha)
    pen[:free] = 1e-9
    return np.linalg.solve(X.T @ X + np.diag(pen), X.T @ y)


def mape(actual: np.ndarray, pred: np.ndarray) -> float:
    a, p = np.asarray(actual, float), np.asarray(pred, float)
    m = a != 0
    return float(np.mean(np.abs(a[m] - p[m]) / np.abs(a[m])) * 100) if m.any() else float("nan")


# ---------------------------------------------------------------- seasonal AR

AR_ORDERS = [(1,), (12,), (1, 12), (1, 2, 12)]


def ar_forecast(y: np.ndarray, lags: tuple[int, ...], h: int, alpha: float = 1e-3) -> np.ndarray:
    """Fit y_t = c + sum_k b_k y_{t-k} on the scaled series; forecast h steps,
    feeding predictions back as lags."""
    scale = np.mean(np.abs(y)) or 1.0
    z = y / scale
    L = max(lags)
    if len(z) <= L:
        return np.full(h, z[-1] * scale)
    X = np.column_stack([np.ones(len(z) - L)] + [z[L - k:len(z) - k] for k in lags])
    coef = ridge(X, z[L:], alpha)
    hist = list(z)
    out = []
    for _ in range(h):
        x = np.array([1.0] + [hist[-k] for k in lags])
        nxt = float(x @ coef)
        out.append(nxt)
        hist.append(nxt)
    return np.array(out) * scale


def seasonal_ar(y: np.ndarray, h: int, val: int = 6) -> tuple[np.ndarray, tuple[int, ...]]:
    """Choose the lag order on the last ``val`` training months (fitted on the
    months before), refit on all training months and forecast h steps."""
    best, best_err = AR_ORDERS[0], np.inf
    if len(y) - val > 13:
        for lags in AR_ORDERS:
            err = mape(y[-val:], ar_forecast(y[:-val], lags, val))
            if np.isfinite(err) and err < best_err:
                best, best_err = lags, err
    return ar_forecast(y, best, h), best


# ---------------------------------------------------------------- trend + Fourier

def _tf_design(t: np.ndarray, months: np.ndarray, knots: np.ndarray, k: int = 3) -> np.ndarray:
    cols = [np.ones(len(t)), t / 12.0]
    cols += [np.maximum(t - c, 0) / 12.0 for c in knots]
    for j in range(1, k + 1):
        ang = 2 * np.pi * j * months / 12.0
        cols += [np.sin(ang), np.cos(ang)]
    return np.column_stack(cols)


def _tf_fit_predict(y: np.ndarray, months: np.ndarray, h: int, alpha: float,
                    future_months: np.ndarray) -> np.ndarray:
    n = len(y)
    t = np.arange(n, dtype=float)
    knots = np.linspace(0, n * 0.8, 6)[1:-1] if n >= 12 else np.array([])
    logy = np.log(np.maximum(y, 1.0))
    coef = ridge(_tf_design(t, months, knots), logy, alpha, free=2)
    tf = np.arange(n, n + h, dtype=float)
    return _tf_design(tf, future_months, knots) @ coef


def trend_fourier(y: np.ndarray, months: np.ndarray, future_months: np.ndarray,
                  grid: tuple[float, ...] = (0.1, 1.0, 10.0), val: int = 6):
    """Piecewise-linear trend + yearly Fourier terms on log sales (multiplicative
    on the original scale); ridge strength chosen on the last ``val`` training
    months; 80% band from the validation errors in log space."""
    h = len(future_months)
    alpha, sigma = grid[1], 0.25
    if len(y) - val >= 12:
        errs = {}
        for a in grid:
            p = _tf_fit_predict(y[:-val], months[:-val], val, a, months[-val:])
            errs[a] = np.log(np.maximum(y[-val:], 1.0)) - p
        alpha = min(grid, key=lambda a: (np.mean(errs[a] ** 2), a))
        sigma = float(np.sqrt(np.mean(errs[alpha] ** 2)))
    logp = _tf_fit_predict(y, months, h, alpha, future_months)
    steps = np.arange(1, h + 1)
    width = Z80 * sigma * np.sqrt(steps / max(1.0, steps.mean()))
    return np.exp(logp), np.exp(logp - width), np.exp(logp + width), alpha


# ---------------------------------------------------------------- Holt-Winters

ETS_GRID = list(itertools.product((0.1, 0.3, 0.5, 0.7, 0.9), (0.01, 0.05, 0.15),
                                  (0.05, 0.2, 0.4), (0.8, 0.9, 0.98)))


def _ets_run(y: np.ndarray, a: float, b: float, g: float, phi: float, m: int):
    level = y[:m].mean()
    trend = (y[m:2 * m].mean() - y[:m].mean()) / m
    season = list(y[:m] - level)
    sse = 0.0
    for t in range(m, len(y)):
        s = season[t - m]
        pred = level + phi * trend + s
        e = y[t] - pred
        sse += e * e
        new_level = a * (y[t] - s) + (1 - a) * (level + phi * trend)
        trend = b * (new_level - level) + (1 - b) * phi * trend
        season.append(g * (y[t] - new_level) + (1 - g) * s)
        level = new_level
    return sse, level, trend, season


def ets(y: np.ndarray, h: int, m: int = 12) -> np.ndarray:
    """Damped additive Holt-Winters; (alpha, beta, gamma, phi) from a grid by
    in-sample squared one-step error.  Needs two seasons; shorter series fall
    back to a damped trend without season."""
    if len(y) < 2 * m:
        return damped_trend(y, h)
    best = min(ETS_GRID, key=lambda p: _ets_run(y, *p, m)[0])
    _, level, trend, season = _ets_run(y, *best, m)
    n = len(y)
    out = []
    damp = 0.0
    for k in range(1, h + 1):
        damp += best[3] ** k
        out.append(level + damp * trend + season[n - m + (k - 1) % m])
    return np.array(out)


def damped_trend(y: np.ndarray, h: int, phi: float = 0.9) -> np.ndarray:
    if len(y) < 2:
        return np.full(h, y[-1] if len(y) else 0.0)
    level, trend = y[0], y[1] - y[0]
    for v in y[1:]:
        new = 0.5 * v + 0.5 * (level + phi * trend)
        trend = 0.2 * (new - level) + 0.8 * phi * trend
        level = new
    return np.array([level + sum(phi ** i for i in range(1, k + 1)) * trend for k in range(1, h + 1)])


# ---------------------------------------------------------------- theta

def seasonal_indices(y: np.ndarray, months: np.ndarray, m: int = 12) -> np.ndarray:
    """Multiplicative indices by calendar month (1..12) from a centred 2x12
    moving average; all ones when fewer than two seasons are available."""
    n = len(y)
    idx = np.ones(13)
    if n < 2 * m:
        return idx
    w = np.r_[0.5, np.ones(m - 1), 0.5] / m
    trend = np.convolve(y, w, mode="valid")
    ratios = {}
    for i, tr in enumerate(trend):
        t = i + m // 2
        if tr > 0:
            ratios.setdefault(int(months[t]), []).append(y[t] / tr)
    if len(ratios) < m:
        return idx
    means = np.array([np.mean(ratios[k]) for k in range(1, m + 1)])
    means = means / means.mean()
    idx[1:] = np.where(means > 0, means, 1.0)
    return idx


def theta(y: np.ndarray, months: np.ndarray, future_months: np.ndarray) -> np.ndarray:
    """Theta method: deseasonalise, average the extrapolated linear trend
    (theta 0) with simple exponential smoothing of the theta-2 line, and
    reseasonalise."""
    idx = seasonal_indices(y, months)
    d = y / idx[months.astype(int)]
    n, h = len(d), len(future_months)
    t = np.arange(n, dtype=float)
    b, a = np.polyfit(t, d, 1) if n >= 2 else (0.0, d[-1])
    line2 = 2 * d - (a + b * t)
    best_sse, level = np.inf, line2[-1]
    for alpha in np.linspace(0.05, 0.95, 19):
        lv, sse = line2[0], 0.0
        for v in line2[1:]:
            sse += (v - lv) ** 2
            lv = alpha * v + (1 - alpha) * lv
        if sse < best_sse:
            best_sse, level = sse, lv
    tf = np.arange(n, n + h, dtype=float)
    f = 0.5 * (a + b * tf) + 0.5 * level
    return f * idx[future_months.astype(int)]


# ---------------------------------------------------------------- Box-Cox

def boxcox(y: np.ndarray, lam: float) -> np.ndarray:
    return np.log(y) if abs(lam) < 1e-12 else (np.power(y, lam) - 1) / lam


def inv_boxcox(z: np.ndarray, lam: float) -> np.ndarray:
    if abs(lam) < 1e-12:
        return np.exp(z)
    return np.power(np.maximum(lam * z + 1, 1e-12), 1 / lam)


def boxcox_loglik(y: np.ndarray, lams: np.ndarray) -> np.ndarray:
    """Profile log-likelihood (lam - 1) * sum(ln y) - n/2 * ln(var) for many lam."""
    ly = np.log(y)
    n = len(y)
    out = np.empty(len(lams))
    for i, lam in enumerate(lams):
        z = boxcox(y, lam)
        var = z.var()
        out[i] = (lam - 1) * ly.sum() - n / 2 * np.log(var) if var > 0 else -np.inf
    return out


def boxcox_lambda(y: np.ndarray, lo: float = -2.0, hi: float = 2.0) -> tuple[float, float]:
    """Maximiser of the profile likelihood on [lo, hi]: a 0.01 grid, then
    golden-section refinement around the best grid point (to 1e-7)."""
    grid = np.round(np.arange(lo, hi + 1e-9, 0.01), 10)
    ll = boxcox_loglik(y, grid)
    i = int(np.argmax(ll))
    a, b = grid[max(i - 1, 0)], grid[min(i + 1, len(grid) - 1)]
    gr = (np.sqrt(5) - 1) / 2
    f = lambda x: boxcox_loglik(y, np.array([x]))[0]
    c, d = b - gr * (b - a), a + gr * (b - a)
    fc, fd = f(c), f(d)
    while b - a > 1e-7:
        if fc > fd:
            b, d, fd = d, c, fc
            c = b - gr * (b - a)
            fc = f(c)
        else:
            a, c, fc = c, d, fd
            d = a + gr * (b - a)
            fd = f(d)
    cands = [(f(x), x) for x in (grid[i], (a + b) / 2)]
    best = max(cands)
    return float(best[1]), float(best[0])
