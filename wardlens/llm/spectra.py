"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

In the current eigenbasis, adding ``v v'`` gives a diagonal-plus-rank-one matrix. Its eigenvalues
are the roots of the secular equation ``1 + sum(z**2 / (d - x)) = 0``, one above each old eigenvalue
(Bunch, Nielsen and Sorensen, 1978). Directions orthogonal to the update vector are deflated first.
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(np.float64).eps
MAX_ITERATIONS = 100

# Row count, mean, and the scatter matrix's eigenvalues (ascending) and eigenvectors.
Spectrum = tuple[int, np.ndarray, np.ndarray, np.ndarray]


def spectrum_of(rows: np.ndarray) -> Spectrum:
    """Compute the spectrum of one or more rows."""
    n_dims = rows.shape[1]
    return extend((0, np.zeros(n_dims), np.zeros(n_dims), np.eye(n_dims)), rows)


def extend(spectrum: Spectrum, rows: np.ndarray) -> Spectrum:
    """Return the spectrum updated with one or more additional rows.

    A QR decomposition first reduces the centred rows to at most one row per dimension. This
    preserves their scatter matrix and bounds the number of rank-one updates.
    """
    mean = rows.mean(axis=0)
    return _update_spectrum(
        spectrum, len(rows), mean, np.linalg.qr(rows - mean, mode="r")
    )


def combine(first: Spectrum, second: Spectrum) -> Spectrum:
    """Merge two spectra by applying each eigenpair of ``second`` as a rank-one update to ``first``."""
    n_rows, mean, eigvals, eigvecs = second
    return _update_spectrum(first, n_rows, mean, (eigvecs * np.sqrt(eigvals)).T[::-1])


def rank_one_update(
    eigvals: np.ndarray, eigvecs: np.ndarray, vector: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending eigenvalues and their eigenvectors after adding ``outer(vector, vector)``."""
    eigvals, eigvecs, z = eigvals.copy(), eigvecs.copy(), vector @ eigvecs
    z_norm = np.linalg.norm(z)
    scale = max(eigvals[-1], z_norm**2)
    tolerance = 8 * EPSILON * scale
    active = np.abs(z) * z_norm > tolerance
    # Deflate repeated eigenvalues: Givens rotations leave only the last with a nonzero z component.
    active_indices = np.flatnonzero(active)
    for i in np.flatnonzero(np.diff(eigvals[active_indices]) <= tolerance):
        pair = low, high = active_indices[i : i + 2]
        pair_norm = np.hypot(z[low], z[high])
        eigvecs[:, pair] = (
            eigvecs[:, pair] @ [[z[high], z[low]], [-z[low], z[high]]] / pair_norm
        )
        z[high], active[low] = pair_norm, False
    if active.any():
        roots, rotation = _solve_secular_equation(
            eigvals[active] / scale, z[active] / np.sqrt(scale)
        )
        eigvals[active], eigvecs[:, active] = (
            roots * scale,
            eigvecs[:, active] @ rotation,
        )
    order = eigvals.argsort(kind="stable")
    return eigvals[order], eigvecs[:, order]


def _update_spectrum(
    spectrum: Spectrum, n_new: int, new_mean: np.ndarray, factor: np.ndarray
) -> Spectrum:
    """Add rows with scatter matrix ``factor.T @ factor``, plus one update for the shift in means."""
    n_old, mean, eigvals, eigvecs = spectrum
    n_rows = n_old + n_new
    mean_delta = new_mean - mean
    for vector in (*factor, mean_delta * np.sqrt(n_old * n_new / n_rows)):
        eigvals, eigvecs = rank_one_update(eigvals, eigvecs, vector)
    return n_rows, mean + mean_delta * (n_new / n_rows), eigvals, eigvecs


def _solve_secular_equation(
    poles: np.ndarray, z: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenpairs of ``diag(poles) + z z'``.

    Requires strictly increasing poles and no zeros in ``z``. Eigenvectors are built from the ``z``
    for which the computed roots are exact, which keeps them orthogonal even for tightly clustered
    roots (Gu and Eisenstat, 1994).
    """
    deltas = _pole_root_differences(poles, z**2)
    pole_diffs = poles - poles[:, None] + np.eye(len(poles))
    exact_z = np.copysign(np.sqrt(np.abs((deltas / pole_diffs).prod(axis=0))), z)
    eigvecs = (exact_z / deltas).T
    return poles - deltas.diagonal(), eigvecs / np.linalg.norm(eigvecs, axis=0)


def _pole_root_differences(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``poles[j] - roots[i]`` for all roots at once, each to full relative precision.

    Each root is represented as an offset from its nearest pole. Each iteration approximates the
    secular function with the two neighbouring poles and a constant, and falls back to bisection if
    the root of that approximation lies outside the bracket.
    """
    indices = np.arange(len(poles))
    lower_mask = np.tri(len(poles))
    # Add a zero-weight sentinel pole above the last root, far enough away to never be the nearest.
    widths = np.append(np.diff(poles), 4 * weights.sum())
    offsets = poles - poles[:, None]
    use_upper_pole = 1 + (weights / (offsets - widths[:, None] / 2)).sum(axis=1) < 0
    offsets = offsets[indices + use_upper_pole]
    lower_pole = -widths * use_upper_pole
    upper_pole = widths * ~use_upper_pole
    low, high = lower_pole / 2, upper_pole / 2
    roots = (low + high) / 2
    for _ in range(MAX_ITERATIONS):
        deltas = offsets - roots[:, None]
        terms = weights / deltas
        residual = 1 + terms.sum(axis=1)
        converged = np.abs(residual) <= 8 * EPSILON * (1 + np.abs(terms).sum(axis=1))
        if converged.all():
            break
        low = np.where(residual < 0, roots, low)
        high = np.where(residual > 0, roots, high)
        derivatives = terms / deltas
        lower_weight = (derivatives * lower_mask).sum(axis=1) * (
            lower_pole - roots
        ) ** 2
        upper_weight = (derivatives * (1 - lower_mask)).sum(axis=1) * (
            upper_pole - roots
        ) ** 2
        a = (
            residual
            - lower_weight / (lower_pole - roots)
            - upper_weight / (upper_pole - roots)
        )
        b = a * (lower_pole + upper_pole) + lower_weight + upper_weight
        c = lower_weight * upper_pole + upper_weight * lower_pole
        sqrt_discriminant = np.sqrt(np.abs(b**2 - 4 * a * c))
        with np.errstate(divide="ignore", invalid="ignore"):
            candidate = np.where(
                b > 0,
                2 * c / (b + sqrt_discriminant),
                (b - sqrt_discriminant) / (2 * a),
            )
        next_roots = np.where(
            (low < candidate) & (candidate < high), candidate, (low + high) / 2
        )
        roots = np.where(converged, roots, next_roots)
    return deltas
