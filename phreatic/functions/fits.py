"""Robust estimates for one instrument's series.

These run inside tasks. ``days`` ascend without repeats and count from 1970-01-01; ``values`` are finite.
"""

from __future__ import annotations

from datetime import date

import numpy as np

DAYS_PER_YEAR = 365.25
MODEL_EPOCH = (date(2020, 1, 1) - date(1970, 1, 1)).days

# Up to this length it is quicker to list the slopes than to search among them.
_SHORT_SERIES_LENGTH = 1024
_MAX_NEWTON_STEPS = 200


def clipped_band(
    values: np.ndarray, sigmas: float = 3.0
) -> tuple[int, int, int, float, float, float]:
    """Drop the values beyond ``sigmas`` deviations from the mean, again and again until none is.

    Returns the passes that dropped something, the numbers kept and dropped, and the kept minimum, mean
    and maximum.
    """
    kept, passes = np.sort(values), 0
    while kept[0] != kept[-1]:
        scaled = np.ldexp(kept, -np.frexp(np.abs(kept).max())[1])
        inside = np.abs(scaled - scaled.mean()) <= sigmas * scaled.std(ddof=1)
        if inside.all():
            break
        kept, passes = kept[inside], passes + 1
    return (
        passes,
        len(kept),
        len(values) - len(kept),
        kept[0],
        kept.mean().clip(kept[0], kept[-1]),
        kept[-1],
    )


def median_trend(days: np.ndarray, values: np.ndarray) -> tuple[float, int]:
    """The Theil-Sen slope per year, which is the median slope over all pairs of days, and Kendall's S.

    A long series does not list its pairs. Those with a slope below s are the inversions of ``values - s *
    days``, which can be counted by sorting, and a bisection on s closes in on the middle pair.
    """
    days, n_pairs = (days - days[len(days) // 2]).astype(float), len(days) * (
        len(days) - 1
    ) // 2
    if len(days) <= _SHORT_SERIES_LENGTH:
        earlier, later = np.triu_indices(len(days), 1)
        slopes = (values[later] - values[earlier]) / (days[later] - days[earlier])
        return DAYS_PER_YEAR * np.median(slopes), int(np.sign(slopes).sum())
    n_falling = _count_inversions(values)
    n_rising = _count_inversions(-values)

    def slope_at(rank: int) -> float:
        if rank < n_falling:
            return -_select_positive_slope(days, -values, n_pairs - 1 - rank)
        return (
            _select_positive_slope(days, values, rank)
            if rank >= n_pairs - n_rising
            else 0.0
        )

    middle = [slope_at(rank) for rank in {(n_pairs - 1) // 2, n_pairs // 2}]
    return DAYS_PER_YEAR * np.mean(middle), n_rising - n_falling


def seasonal_fit(days: np.ndarray, values: np.ndarray) -> tuple[float, ...]:
    """The intercept, slope, sine and cosine coefficients with the least absolute error, and that mean error."""
    terms = _seasonal_design_matrix(days)
    coefficients = _fit_median_regression(terms, values)
    return *coefficients, np.abs(values - terms @ coefficients).mean()


def forecast(days: np.ndarray, values: np.ndarray, target_day: int) -> tuple[float]:
    """The expected value on ``target_day``: the seasonal fit, plus as much of the recent offset as persists.

    The trend stops where the bulk of the days ends, so a mistyped year neither bends nor stretches it.
    """
    terms = _seasonal_design_matrix(np.append(days, target_day))
    early, late = np.quantile(terms[:-1, 1], [0.25, 0.75])
    terms[:, 1] = terms[:, 1].clip(2 * early - late, 2 * late - early)
    expected = terms @ _fit_median_regression(terms[:-1], values)
    offsets = values - expected[:-1]
    recent = np.median(np.lib.stride_tricks.sliding_window_view(offsets, 3), axis=1)
    predicted = (
        expected[-1] + _fit_ar1_coefficient(recent[:-1], offsets[3:]) * recent[-1]
    )
    return (predicted.clip(values.min(), values.max()),)


def _fit_ar1_coefficient(before: np.ndarray, after: np.ndarray) -> float:
    """The share of ``before``, from 0 to 1, that comes closest to ``after`` in absolute error."""
    shares = np.linspace(0, 1, 11)
    return shares[np.abs(after - shares[:, None] * before).sum(axis=1).argmin()]


def _seasonal_design_matrix(days: np.ndarray) -> np.ndarray:
    years = (days - MODEL_EPOCH) / DAYS_PER_YEAR
    return np.column_stack(
        [
            np.ones(len(days)),
            years,
            np.sin(2 * np.pi * years),
            np.cos(2 * np.pi * years),
        ]
    )


def _fit_median_regression(terms: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Median regression by the interior point method of Portnoy and Koenker (1997).

    The dual solution ``share`` proves a lower bound on the error, and the search ends within 0.01% of it.
    """
    basis, scales, rotation = np.linalg.svd(terms, full_matrices=False)
    independent = scales > 1e-11 * scales[0]
    basis = basis[:, independent]
    fit = basis.T @ values
    residuals = values - basis @ fit
    share = np.full(len(values), 0.5)
    above = np.maximum(residuals, 0) + np.abs(residuals).mean()
    below = above - residuals
    precision = len(values) * (1e-9 + 1e-14 * np.median(np.abs(values)))
    for _ in range(_MAX_NEWTON_STEPS):
        if np.abs(residuals).sum() <= 1.0001 * (2 * share - 1) @ residuals + precision:
            break
        rest = 1 - share
        barrier = 0.05 * (below @ share + above @ rest) / len(values)
        weights = 1 / (above / rest + below / share)
        pull = residuals + barrier * (1 / share - 1 / rest)
        move = np.linalg.lstsq(
            basis * np.sqrt(weights)[:, None], pull * np.sqrt(weights)
        )[0]
        d_share = weights * (pull - basis @ move)
        d_above = (barrier + above * d_share) / rest - above
        d_below = (barrier - below * d_share) / share - below
        share_step = 0.99 / max(0.99, (d_share / rest).max(), (-d_share / share).max())
        step = 0.99 / max(0.99, (-d_above / above).max(), (-d_below / below).max())
        share = (share + share_step * d_share).clip(1e-15, 1 - 1e-15)
        fit = fit + step * move
        above = above + step * d_above
        below = below + step * d_below
        residuals = values - basis @ fit
    return rotation[independent].T @ (fit / scales[independent])


def _select_positive_slope(days: np.ndarray, values: np.ndarray, rank: int) -> float:
    """The slope with the given 0-based rank, which is known to be positive."""
    levels = np.unique(values)
    low = np.diff(levels).min() / (2 * np.ptp(days))
    high = 2 * np.ptp(levels)
    n_low, n_high = -np.inf, np.inf
    while n_high - n_low > 1 and low < (guess := np.sqrt(low) * np.sqrt(high)) < high:
        n_below = _count_inversions(_detrend(days, values, guess))
        if n_below <= rank:
            low, n_low = guess, n_below
        else:
            high, n_high = guess, n_below
    # The wanted pair is the one whose two days change places between the bounds.
    order = np.argsort(_detrend(days, values, low), kind="stable")
    swap = np.argmin(np.diff(_ranks(_detrend(days, values, high))[order]))
    one, other = order[swap], order[swap + 1]
    return (values[other] - values[one]) / (days[other] - days[one])


def _detrend(days: np.ndarray, values: np.ndarray, slope: float) -> np.ndarray:
    """``values - slope * days``, with what rounding loses as imaginary part, which breaks ties in sorting."""
    tilt = -slope * days
    total = values + tilt
    absorbed = total - values
    return total + 1j * ((values - (total - absorbed)) + (tilt - absorbed))


def _ranks(sequence: np.ndarray) -> np.ndarray:
    return np.argsort(np.argsort(sequence, kind="stable"))


def _count_inversions(sequence: np.ndarray) -> int:
    """The number of pairs in which the earlier element is strictly greater, by a bottom-up merge sort."""
    ranks = _ranks(sequence)
    places = np.arange(len(sequence))
    total = 0
    for level in range(1, (len(sequence) - 1).bit_length() + 1):
        merged = np.argsort((places >> level) * len(sequence) + ranks, kind="stable")
        total += int(np.maximum(merged - places, 0).sum())
        ranks = ranks[merged]
    return total
