"""Column expressions: lenient casts, player name keys and baseball rates."""

from .names import letters_key, player_key
from .parsing import fails_cast, is_nan_text, lenient, parse_double, parse_int, strict, strip_ws

__all__ = [
    "fails_cast",
    "is_nan_text",
    "lenient",
    "letters_key",
    "parse_double",
    "parse_int",
    "player_key",
    "strict",
    "strip_ws",
]
