"""Column expressions for strict decoding during a Spark text scan.

Spark's text source returns each line's raw bytes and replaces invalid sequences only when a
function first interprets them as characters. These expressions inspect the bytes before that.
"""

from __future__ import annotations

import codecs
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    decode,
    encode,
    is_valid_utf8,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    translate,
    try_validate_utf8,
    when,
)

# Per-line evidence of whether a file is actually UTF-8. The maximum over its lines decides.
NO_SIGN, FOR_UTF8, AGAINST_UTF8 = range(3)

_ASCII_LIMIT = 128
# Check UTF-32 first, because the UTF-32 LE byte-order mark starts with the UTF-16 LE one.
_BOM_ENCODINGS = {
    codecs.BOM_UTF32_LE: "UTF-32",
    codecs.BOM_UTF32_BE: "UTF-32",
    codecs.BOM_UTF16_LE: "UTF-16",
    codecs.BOM_UTF16_BE: "UTF-16",
    codecs.BOM_UTF8: "UTF-8",
}


@dataclass(frozen=True)
class Encoding:
    """UTF-8 or an ASCII-compatible single-byte encoding, such as ISO-8859-1.

    In these encodings, line feeds, quotes and separators are each a fixed single byte. Files can
    therefore be split anywhere, and a corrupt character never affects the next field or record.

    Raises:
        LookupError: If the encoding is unknown to Python or is not of a supported kind.
    """

    name: str = "UTF-8"

    def __post_init__(self) -> None:
        if not self.is_utf8:
            characters = self._characters()
            if "" in characters or characters[:_ASCII_LIMIT] != [
                *map(chr, range(_ASCII_LIMIT))
            ]:
                raise LookupError(
                    f"{self.name} is neither UTF-8 nor a one-byte extension of ASCII"
                )

    @property
    def is_utf8(self) -> bool:
        """Whether the name is an alias of UTF-8."""
        return codecs.lookup(self.name).name in ("utf-8", "utf-8-sig")

    def is_valid(self, raw: Column) -> Column:
        """Return whether all bytes of a raw line are valid in this encoding."""
        if self.is_utf8:
            return is_valid_utf8(raw)
        characters = enumerate(self._characters())
        unmapped = "".join(
            rf"\x{byte:02x}" for byte, char in characters if char is None
        )
        return ~_decode_latin1(raw).rlike(f"[{unmapped}]") if unmapped else lit(True)

    def utf8_sign(self, raw: Column) -> Column:
        """Classify a line as evidence for or against a file declared as single-byte being UTF-8.

        Nearly all bytes are valid in a single-byte encoding, so validation can't detect the
        mismatch. However, real single-byte text is rarely also valid UTF-8 unless it is all ASCII.
        """
        if self.is_utf8:
            return lit(NO_SIGN)
        evidence = when(~is_valid_utf8(raw), AGAINST_UTF8)
        return evidence.when(octet_length(raw) > length(raw), FOR_UTF8).otherwise(
            NO_SIGN
        )

    def decoded(self, raw: Column) -> Column:
        """Decode a raw line. If it fails ``is_valid``, only its ASCII characters are reliable."""
        if self.is_utf8:
            return make_valid_utf8(raw)
        return _translate_chars(_decode_latin1(raw), self._moved())

    def reread_as_utf8(self, text: Column) -> Column:
        """Encode text in this single-byte encoding and decode it as UTF-8, or null if invalid."""
        latin1_text = _translate_chars(
            text, {char: byte for byte, char in self._moved().items()}
        )
        # Replace unencodable characters with 0xFF, which never occurs in valid UTF-8.
        raw = encode(regexp_replace(latin1_text, r"[^\x00-\xFF]", "\xff"), "ISO-8859-1")
        return try_validate_utf8(raw.cast("string"))

    def _moved(self) -> dict[str, str]:
        """Map ISO-8859-1 characters to this encoding's, for the bytes where the two differ."""
        characters = enumerate(self._characters())
        return {
            chr(byte): char
            for byte, char in characters
            if char not in (chr(byte), None)
        }

    def _characters(self) -> list[str | None]:
        """Decode each byte value on its own: None if unmapped, empty if it starts a sequence."""

        def decode_byte(byte: int) -> str | None:
            try:
                return codecs.getincrementaldecoder(self.name)().decode(bytes([byte]))
            except ValueError:
                return None

        return [*map(decode_byte, range(256))]


def detect_bom_encoding(prefix: bytes) -> str | None:
    """Return the encoding indicated by a leading byte-order mark, or None if there is none."""
    return next(
        (name for bom, name in _BOM_ENCODINGS.items() if prefix.startswith(bom)), None
    )


def _translate_chars(text: Column, mapping: dict[str, str]) -> Column:
    return (
        translate(text, "".join(mapping), "".join(mapping.values()))
        if mapping
        else text
    )


def _decode_latin1(raw: Column) -> Column:
    """Decode as Latin-1, mapping each byte to the code point of the same value."""
    return decode(raw.cast("binary"), "ISO-8859-1")
