"""Letter-shift (Caesar) cipher as a pure column expression.

Each alphabet is rotated by the row's shift with ``substring`` and the message is
rewritten with ``translate``, so the whole job stays inside the JVM: no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two alphabets of the cipher, in order: 26 Latin letters, and the 32 Russian
# letters without ё (ё and Ё are left unchanged).
LATIN_LOWER = "abcdefghijklmnopqrstuvwxyz"
LATIN_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
RUSSIAN_LOWER = "абвгдежзийклмнопрстуфхцчшщъыьэюя"
RUSSIAN_UPPER = "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ"

ALPHABETS = {"en": (LATIN_LOWER, LATIN_UPPER), "ru": (RUSSIAN_LOWER, RUSSIAN_UPPER)}


def _rotate(alphabet: str, shift: Column) -> Column:
    """The alphabet starting at position ``shift`` (0-based) and wrapping around."""
    a = F.lit(alphabet)
    return F.concat(F.substring(a, shift + 1, len(alphabet)), F.substring(a, 1, shift))


def caesar_shift(msg: Column, lang: Column, mode: Column, step: Column) -> Column:
    """Encrypt (shift forward) or decrypt (shift backward) ``msg`` by ``step`` letters.

    ``lang`` is trimmed and lower-cased and picks the alphabet; case is kept and every
    character outside the alphabet stays as it is. NULL when any input is NULL, the
    mode is neither ``encrypt`` nor ``decrypt`` or the language is unknown.
    """
    key = F.lower(F.trim(lang))
    direction = F.when(mode == "encrypt", F.lit(1)).when(mode == "decrypt", F.lit(-1))
    result = F.lit(None).cast("string")
    for code, (lower, upper) in ALPHABETS.items():
        shift = F.pmod(step.cast("bigint") * direction, F.lit(len(lower))).cast("int")
        source = F.lit(lower + upper)
        target = F.concat(_rotate(lower, shift), _rotate(upper, shift))
        result = F.when(key == code, _translate(msg, source, target)).otherwise(result)
    return F.when(direction.isNotNull() & step.isNotNull(), result)


def _translate(src: Column, matching: Column, replace: Column) -> Column:
    """``translate`` with column arguments (the Python wrapper accepts only literals)."""
    return F.call_function("translate", src, matching, replace)
