"""Per-task solver for ``markov``: solve a sparse absorbing chain with each state removed in turn.

Given transition counts C, outgoing totals D and conversion counts b per state, the conversion probabilities x
solve (D - C) x = b. Journeys visit each state D / journeys times on average, and less often once a state is
removed, so the error at the start state is at most the summed residual divided by the journey count. Restarted GMRES
(Saad and Schultz, 1986) runs until that bound is met; unlike fixed-point iteration, it is not slowed by bot loops.

The module is pickled by value, so executors need NumPy and PyArrow but not this package.
"""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

START_STATE = ""
TOLERANCE = 1e-11

# Further digits are rounding noise, far below the tolerance.
_DECIMALS = 14
_INITIAL_BASIS_SIZE = 16
_STEPS_PER_DIRECTION = 16
_MAX_BASIS_CELLS = 2**24
_MAX_RESTARTS = 100_000


def solve_removals(steps: pa.Table) -> pa.Table:
    """Compute the removal effect of each source flagged ``to_remove`` in ``(source, target, converts, steps)``."""
    states = steps["source"].unique()
    source, target = (
        pc.index_in(steps[name], states).fill_null(-1).to_numpy()
        for name in ("source", "target")
    )
    # Ignore self-loops, which only delay the outcome.
    counts = np.where(source == target, 0, steps["steps"].to_numpy())
    outgoing_counts = np.bincount(source, counts)
    # Scaling both sides by sqrt(D) keeps the system's symmetric part positive definite, so restarts cannot stall.
    scale = np.sqrt(outgoing_counts)
    start = states.index(START_STATE).as_py()
    conversions = np.bincount(source, counts * steps["converts"].to_numpy()) / scale
    rows, columns = source[target >= 0].astype(np.int64), target[target >= 0].astype(
        np.int64
    )
    weights = counts[target >= 0] / (scale[rows] * scale[columns])
    rounding_error = (
        4 * np.finfo(float).eps * np.linalg.norm(scale * np.sqrt(np.bincount(source)))
    )
    residual_tolerance = max(
        TOLERANCE * outgoing_counts[start] / np.linalg.norm(scale), rounding_error
    )

    def solve_chain(active_mask: np.ndarray, initial_guess: np.ndarray) -> np.ndarray:
        def matvec(vector: np.ndarray) -> np.ndarray:
            return vector - active_mask * np.bincount(
                rows, weights * vector[columns], len(states)
            )

        return _gmres(
            matvec,
            active_mask * conversions,
            active_mask * initial_guess,
            residual_tolerance,
        )

    base_solution = solve_chain(np.ones(len(states)), np.zeros(len(states)))
    removed = np.setdiff1d(source[steps["to_remove"].to_numpy()], start)
    removal_probs = (
        np.array(
            [
                solve_chain(np.arange(len(states)) != state, base_solution)[start]
                for state in removed
            ]
        )
        / scale[start]
    )
    base_probs = np.full(
        len(removed), np.clip(base_solution[start] / scale[start], 0, 1)
    )
    columns = [
        states.take(removed),
        base_probs.round(_DECIMALS),
        removal_probs.clip(0, base_probs).round(_DECIMALS),
    ]
    return pa.table(columns, ["state", "base_probability", "probability_without"])


def _gmres(
    matvec: Callable, rhs: np.ndarray, solution: np.ndarray, tolerance: float
) -> np.ndarray:
    """Refine ``solution`` until the residual norm is within ``tolerance``, growing the basis if convergence is slow."""
    basis_size = _INITIAL_BASIS_SIZE
    previous_norm = np.inf
    for _ in range(_MAX_RESTARTS):
        residual = rhs - matvec(solution)
        residual_norm = np.linalg.norm(residual)
        if residual_norm <= tolerance:
            return solution
        if 2 * residual_norm > previous_norm and basis_size < min(
            len(rhs), _MAX_BASIS_CELLS // len(rhs)
        ):
            basis_size *= 2
        basis = np.zeros((basis_size + 1, len(rhs)))
        hessenberg = np.zeros((basis_size + 1, basis_size))
        previous_norm = residual_norm
        basis[0] = residual / residual_norm
        for step in range(1, basis_size + 1):
            vector = matvec(basis[step - 1])
            # Orthogonalise twice to remove components of earlier basis vectors left by rounding error.
            for _ in range(2):
                projections = basis[:step] @ vector
                hessenberg[:step, step - 1] += projections
                vector -= projections @ basis[:step]
            hessenberg[step, step - 1] = vector_norm = np.linalg.norm(vector)
            if vector_norm < 1e-15:
                break
            basis[step] = vector / vector_norm
        coefficients = np.linalg.lstsq(
            hessenberg[: step + 1, :step], residual_norm * np.eye(1, step + 1)[0]
        )[0]
        solution = solution + coefficients @ basis[:step]
        # Fixed-point iterations propagate a change along a very long journey far more cheaply than a larger basis.
        for _ in range(_STEPS_PER_DIRECTION * (basis_size - _INITIAL_BASIS_SIZE)):
            solution += rhs - matvec(solution)
    raise ValueError("The chain has states from which no journey ends")
