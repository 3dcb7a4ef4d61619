"""Split rows by whether their key may be in a set: see :mod:`wattgap.operators.sieve`."""

from wattgap.operators.sieve import split_by_keys

__all__ = ["split_by_keys"]
