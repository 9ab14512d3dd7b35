"""Iteration limit and convergence error for iterative model fitting."""

from collections.abc import Iterator

# Far more iterations than any model here needs. The limit only guards against infinite loops.
MOST_PASSES = 10_000


class ConvergenceError(ArithmeticError):
    """Raised when a model does not converge within ``MOST_PASSES`` iterations."""


def passes(model_name: str) -> Iterator[int]:
    """Yield iteration indices until the caller breaks on convergence; raise ``ConvergenceError`` at the limit."""
    yield from range(MOST_PASSES)
    raise ConvergenceError(f"{model_name} did not settle in {MOST_PASSES:,} passes")
