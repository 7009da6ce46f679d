"""SQL expressions for text search, chart labels and number formatting."""

from tillroll.functions.expressions import text


def contains_ignoring_case(column: str, substring: str) -> str:
    """Return a case-insensitive predicate that matches a literal substring of the column."""
    return f"contains(lower({column}), lower({text(substring)}))"


def join_codes(codes: str) -> str:
    """Join an array of product codes into a comma-separated string."""
    return f"array_join({codes}, ', ')"


def truncate_text(column: str, length: int = 25) -> str:
    """Truncate strings longer than ``length`` characters and append an ellipsis."""
    return f"if(length({column}) > {length:d}, concat(left({column}, {length:d}), '...'), {column})"


def format_number(column: str, decimals: int = 0) -> str:
    """Format a number with thousands separators, such as ``12,345``."""
    return f"format_number({column}, {decimals:d})"


def format_currency(column: str, symbol: str = "£") -> str:
    """Format an amount as currency, such as ``£12,345.60``."""
    return f"concat({text(symbol)}, {format_number(column, 2)})"


def format_percentage(column: str, decimals: int = 1) -> str:
    """Format a value that is already a percentage, such as ``12.3%``."""
    return f"concat({format_number(column, decimals)}, '%')"
