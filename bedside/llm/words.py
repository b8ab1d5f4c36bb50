"""Words of letters and digits, as the licence scan and the ranked search read them."""

from __future__ import annotations

# Bytes of ASCII letters (in lower case), digits and all other scripts stay; any other ASCII sign separates words.
_READ_AS = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)


def plain_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, with only A-Z lower-cased; none for a null."""
    return (text or "").encode().translate(_READ_AS).split()
