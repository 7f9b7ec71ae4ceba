"""Exceptions that prevent a job from starting or abort it mid-run."""


class MissingInputError(RuntimeError):
    """Raised when an input does not exist or is empty."""


class BudgetExceededError(RuntimeError):
    """Raised when a stage's estimated cost exceeds the configured budget."""


class RunAbortedError(RuntimeError):
    """Raised by a model client to abort the whole run rather than fail one call, e.g. when API credit runs out."""
