"""Split UTF-8 text into words. Delimiters and lowercasing are ASCII-only, so the bytes don't need decoding."""

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def split_on_whitespace(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def plain_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on non-alphanumeric ASCII characters, preserving non-ASCII characters."""
    return text.translate(_NORMALIZATION_TABLE).split()
