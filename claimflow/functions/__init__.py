"""Column expressions and fixed lookup tables shared by the operators."""

from claimflow.functions.parsing import (
    parse_yyyymmdd,
)

__all__ = [
    "parse_yyyymmdd",
]
