"""Raise on non-convergence, since Spark ML estimators stop silently at their iteration limit."""

MAX_ITERATIONS = 2000


def require_converged(method: str, iterations: int) -> None:
    if iterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"{method} did not converge within {MAX_ITERATIONS} iterations"
        )
