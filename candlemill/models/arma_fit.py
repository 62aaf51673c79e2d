"""Conditional maximum likelihood estimation of ARMA models, vectorised over a task's series.

A zero-mean series ``w`` is modelled as
``w[t] = sum(ar[i] * w[t-1-i]) + shock[t] + sum(ma[j] * shock[t-1-j])``. With Gaussian shocks,
maximising the likelihood means minimising the squared residuals, done here by Levenberg-Marquardt.
Arrays have time as their first axis and the series as their last.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

FIT_SCHEMA = (
    "ar array<double>, ma array<double>, last_shocks array<double>, variance double"
)

MAX_STEPS = 20_000

_CONVERGENCE_TOLERANCE = 1e-5
_LARGEST_ROOT = 0.9999


def fit_arma(
    series: Sequence[np.ndarray], p: int, q: int, given: int, max_steps: int = MAX_STEPS
) -> pd.DataFrame:
    """Fit a stationary, invertible model to each series, conditional on its first ``given`` values.

    Using the same ``given`` for all orders makes their likelihoods comparable. Raises
    ``ArithmeticError`` if any fit has not converged after ``max_steps`` iterations.
    """
    lengths = np.array([len(values) for values in series])
    time_index = np.arange(lengths.max())[:, None] - (lengths.max() - lengths)
    padded = np.zeros(time_index.shape)
    padded.T[time_index.T >= 0] = np.concatenate(list(series))
    sample_mask = time_index >= given
    target = padded * sample_mask
    lags = _build_lag_matrix(padded, p) * sample_mask[:, None]

    coeffs = np.zeros((p + q, len(lengths)))
    residuals = target.copy()
    loss = (residuals**2).sum(axis=0)
    damping = np.full(len(lengths), 1e-4)
    active = np.flatnonzero((loss > 0) & (p + q > 0))
    for _ in range(max_steps):
        if not active.size:
            break
        active_coeffs = coeffs[:, active]
        active_lags = lags[..., active]
        active_residuals = residuals[:, active]
        jacobian = _invert_ma_filter(
            np.concatenate(
                [active_lags, _build_lag_matrix(active_residuals, q)], axis=1
            ),
            active_coeffs[p:],
        )
        hessian = np.einsum("tis,tjs->sij", jacobian, jacobian)
        hessian += np.eye(p + q) * (damping * loss)[active, None, None]
        gradient = np.einsum("tis,ts->si", jacobian, active_residuals)
        trial = active_coeffs + np.linalg.solve(hessian, gradient[..., None])[..., 0].T

        is_admissible = _is_stable(trial[:p]) & _is_stable(-trial[p:])
        trial = np.where(is_admissible, trial, active_coeffs)
        trial_residuals = _invert_ma_filter(
            target[:, active] - (active_lags * trial[:p]).sum(axis=1), trial[p:]
        )
        improvement = 1 - (trial_residuals**2).sum(axis=0) / loss[active]
        is_accepted = is_admissible & (improvement > 0)
        accepted = active[is_accepted]
        coeffs[:, accepted], residuals[:, accepted] = (
            trial[:, is_accepted],
            trial_residuals[:, is_accepted],
        )
        loss[accepted] *= 1 - improvement[is_accepted]
        damping[active] *= np.where(is_accepted, 0.2, 10.0)
        has_converged = is_admissible & (np.abs(improvement) < _CONVERGENCE_TOLERANCE)
        active = active[~has_converged & (loss[active] > 0)]
    if active.size:
        raise ArithmeticError(
            f"{active.size} ARMA({p}, {q}) fits took over {max_steps} steps"
        )

    return pd.DataFrame(
        {
            "ar": coeffs[:p].T.tolist(),
            "ma": coeffs[p:].T.tolist(),
            "last_shocks": residuals[::-1][:q].T.tolist(),
            "variance": loss / (lengths - given),
        }
    )


def _build_lag_matrix(values: np.ndarray, num_lags: int) -> np.ndarray:
    lagged = np.zeros((len(values), num_lags, values.shape[-1]))
    for lag in range(1, num_lags + 1):
        lagged[lag:, lag - 1] = values[:-lag]
    return lagged


def _invert_ma_filter(values: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Invert a moving-average filter: ``out[t] = values[t] - sum(ma[j] * out[t-1-j])``."""
    out = np.array(values, order="C")
    # Index and broadcast up front; doing so at every step would cost more than the arithmetic.
    steps = list(out.reshape(len(out), -1))
    coeffs = [np.broadcast_to(coeff, out.shape[1:]).flatten() for coeff in ma]
    for t, step in enumerate(steps):
        for lag, coeff in enumerate(coeffs[:t], 1):
            step -= coeff * steps[t - lag]
    return out


def _is_stable(coeffs: np.ndarray) -> np.ndarray:
    """Check whether the recurrence ``y[t] = sum(coeffs[i] * y[t-1-i])`` is stable, per series."""
    order, num_series = coeffs.shape
    companion = np.tile(np.eye(order, k=-1), (num_series, 1, 1))
    companion[:, :1] = coeffs.T[:, None]
    return (np.abs(np.linalg.eigvals(companion)) < _LARGEST_ROOT).all(axis=1)
