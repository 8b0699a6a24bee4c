"""Normalize homoglyphs and leetspeak so that a lexicon needs only one spelling of each word."""

import re
import unicodedata

# Cyrillic, Greek and other homoglyphs of each Latin letter. Because "1" and "|" can mean either
# "i" or "l", both letters are normalized to "i".
HOMOGLYPHS = {
    "a": "АаΑαɑ",
    "b": "ВвΒβ",
    "c": "Сс",
    "d": "Ԁԁ",
    "e": "ЕеΕε",
    "g": "ɡ",
    "h": "НнҺһΗη",
    "i": "ІіӀӏΙιıLl",
    "j": "Јј",
    "k": "КкΚκ",
    "m": "МмΜμ",
    "n": "Νν",
    "o": "ОоΟο",
    "p": "РрΡρ",
    "q": "Ԛԛ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "ΥυՍս",
    "w": "Ԝԝ",
    "x": "ХхΧχ",
    "y": "Уу",
    "z": "Ζζ",
}
# The digits and symbols that replace each letter in leetspeak.
LEET_SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "69",
    "i": "1!|",
    "o": "0",
    "s": "5$",
    "t": "7",
    "z": "2",
}

_LEET_SYMBOLS = "@!|$"
_LEET_PATTERN = re.compile(f"[0-9{_LEET_SYMBOLS}][0-9{_LEET_SYMBOLS}]*")


class _LazyTranslationTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str | None:
        character = chr(code_point)
        category = unicodedata.category(character)
        if category == "Cf" or 0x0300 <= code_point <= 0x036F:
            self[code_point] = None
        elif category[0] in "LM" or _LEET_PATTERN.match(character):
            self[code_point] = character.lower()[0]
        else:
            self[code_point] = " "
        return self[code_point]


def _table(variants: dict[str, str]) -> dict[int, str]:
    return {ord(variant): letter for letter in variants for variant in variants[letter]}


_HOMOGLYPH_TABLE = _LazyTranslationTable(_table(HOMOGLYPHS))
_LEET_TABLE = _table(LEET_SUBSTITUTIONS)


def normalize_words(text: str) -> list[str]:
    """Split ``text`` into lowercase words, mapping homoglyphs and leetspeak to Latin letters.

    Invisible characters and uncomposed accents are removed; accented letters are kept because they
    distinguish words. Standalone numbers are dropped, and trailing symbols count as punctuation.
    """
    normalized = unicodedata.normalize("NFKC", text).translate(_HOMOGLYPH_TABLE)
    return _LEET_PATTERN.sub(_decode_leet, f" {normalized} ").split()


def _decode_leet(found: re.Match) -> str:
    leet_chars, text = found[0], found.string
    starts_word = text[found.start() - 1] == " "
    ends_word = text[found.end()] == " "
    if starts_word and ends_word:
        return ""
    if starts_word:
        leet_chars = leet_chars.lstrip("!|")
    if ends_word:
        leet_chars = leet_chars.rstrip(_LEET_SYMBOLS)
    return leet_chars.translate(_LEET_TABLE)
