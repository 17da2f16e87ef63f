"""Word sequences: A-Z lower-cased, split at every ASCII character other than a letter or digit."""

from __future__ import annotations

import numpy as np

# One output byte for every input byte: letters folded, digits and non-ASCII bytes kept, the rest a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def fold(text: str | None) -> tuple[int, str]:
    """The number of words, and the words with one space before and after each.

    The result holds one character for each UTF-8 byte, so it can be searched
    by position and matched with other folded texts. Null has no words.
    """
    words = word_list(text)
    return len(words), f" {b' '.join(words).decode('latin-1')} " if words else ""


def word_list(text: str | None) -> list[bytes]:
    """The folded words in UTF-8. Null has none."""
    return (text or "").encode().translate(FOLD).split()


def word_offsets(text: str) -> tuple[np.ndarray, np.ndarray]:
    """First and end code point of every word in the original text."""
    raw = np.frombuffer(text.encode(), np.uint8)
    inside = np.frombuffer(text.encode().translate(FOLD), np.uint8) != 32
    edge = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    point = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return point[edge[::2]], point[edge[1::2]]
