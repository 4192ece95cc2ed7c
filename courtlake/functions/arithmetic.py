"""Arithmetic expressions that return null instead of failing on invalid input."""


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that is null unless the denominator is positive."""
    return f"if(({denominator}) > 0, ({numerator}) / ({denominator}), NULL)"
