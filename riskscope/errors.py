"""Exceptions raised for expected job failures."""


class RiskscopeError(ValueError):
    """Base class for expected failures, so a scheduler can distinguish them from crashes."""


class SettingsError(RiskscopeError):
    """An argument or run setting is invalid."""


class ContractError(RiskscopeError):
    """The input violates a data contract; ``rule`` names the failed rule."""

    def __init__(self, rule: str, detail: str):
        super().__init__(f"{rule}: {detail}")
        self.rule = rule


class LockError(RiskscopeError):
    """The test period was requested before the model decision was locked."""


class ChecksumError(RiskscopeError):
    """A saved model failed its integrity check."""


class SizeError(RiskscopeError):
    """Data that must fit in a single process exceeds its size limit."""


class ConvergenceError(RiskscopeError):
    """Model fitting reached its iteration limit without converging."""
