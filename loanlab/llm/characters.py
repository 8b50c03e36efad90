"""Unicode property tables for vectorised character lookups."""

import unicodedata

import numpy as np

# All letters are in the first four Unicode planes.
_CODE_POINTS = 0x40000

SPACE = ord(" ")
NO_SCRIPT = "NONE"


def lookup_code_points(table: np.ndarray, text: str) -> np.ndarray:
    return table.take(np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip")


def letter_table() -> np.ndarray:
    """Build a lookup table that lowercases letters and combining marks and maps all other characters to a space."""
    characters = map(chr, range(_CODE_POINTS))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else SPACE
            for c in characters
        ],
        np.uint32,
    )


def script_table() -> tuple[list[str], np.ndarray]:
    """Return the script names and a lookup table from code point to script index. Non-letters map to index 0.

    A letter's script is the first word of its Unicode name, such as LATIN, CYRILLIC or CJK.
    """
    script_ids = {NO_SCRIPT: 0}
    names = (
        unicodedata.name(c, "OTHER") if c.isalpha() else NO_SCRIPT
        for c in map(chr, range(_CODE_POINTS))
    )
    table = np.array(
        [
            script_ids.setdefault(name.partition(" ")[0], len(script_ids))
            for name in names
        ],
        np.uint16,
    )
    return list(script_ids), table
