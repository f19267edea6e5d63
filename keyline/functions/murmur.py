"""32-bit MurmurHash2 of key bytes, as a Spark column expression.

This is the hash the log client uses to pick a partition for a keyed record
(seed 0x9747b28c, multiplier 0x5bd1e995, shift 24, little-endian 4-byte
blocks, tail bytes mixed in, final shifts 13 and 15).  Spark's own ``hash``
is a different function (Murmur3), so routing that must agree with the log
client cannot use it.

The expression works on 64-bit longs holding unsigned 32-bit values.  A 32-bit
by 32-bit product does not fit a signed long, so it is taken in two 16-bit
halves; that keeps every intermediate below 2**48 and ANSI overflow checks
never fire.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 0x9747B28C
M = 0x5BD1E995
MASK32 = 0xFFFFFFFF


def _and(x: Column, y) -> Column:
    return x.bitwiseAND(y if isinstance(y, Column) else F.lit(y))


def _xor(x: Column, y) -> Column:
    return x.bitwiseXOR(y if isinstance(y, Column) else F.lit(y))


def _mul32(x: Column, m: int = M) -> Column:
    """(x * m) mod 2**32 for an unsigned 32-bit x held in a long."""
    lo = _and(x, F.lit(0xFFFF)) * F.lit(m)
    hi = _and(F.shiftright(x, 16) * F.lit(m), F.lit(0xFFFF))
    return _and(lo + F.shiftleft(hi, 16), F.lit(MASK32))


def _xor_shift(x: Column, n: int) -> Column:
    return _xor(x, F.shiftright(x, n))


def _byte(hexstr: Column, i: Column) -> Column:
    """The i-th byte (0-based) of a hex-encoded binary, as a long 0..255."""
    return F.conv(F.substring(hexstr, i * 2 + 1, 2), 16, 10).cast("long")


def murmur2_unsigned(key: Column | str) -> Column:
    """MurmurHash2 of binary ``key`` as an unsigned value in a long; null stays null.

    Each mixing step is its own ``transform`` / ``aggregate`` lambda, so every
    intermediate value is computed once and referenced by name instead of
    being copied into the next step's expression tree.
    """
    b = F.col(key) if isinstance(key, str) else key
    hx = F.hex(b)
    n = F.length(b).cast("long")
    nblocks = F.floor(n / 4).cast("long")
    idx = F.filter(F.sequence(F.lit(0).cast("long"), nblocks - 1), lambda x: (x >= 0) & (x < nblocks))
    words = F.transform(
        idx,
        lambda i: _byte(hx, i * 4)
        + F.shiftleft(_byte(hx, i * 4 + 1), 8)
        + F.shiftleft(_byte(hx, i * 4 + 2), 16)
        + F.shiftleft(_byte(hx, i * 4 + 3), 24),
    )
    words = F.transform(words, lambda k: _mul32(k))
    words = F.transform(words, lambda k: _xor_shift(k, 24))
    words = F.transform(words, lambda k: _mul32(k))
    tail = nblocks * 4
    rem = n - tail
    zero = F.lit(0).cast("long")
    t2 = F.when(rem >= 3, F.shiftleft(_byte(hx, tail + 2), 16)).otherwise(zero)
    t1 = F.when(rem >= 2, F.shiftleft(_byte(hx, tail + 1), 8)).otherwise(zero)
    t0 = F.when(rem >= 1, _byte(hx, tail)).otherwise(zero)
    tail_bits = _xor(_xor(t2, t1), t0)
    # Bind the tail and the block-mixed state, then finish in named steps.
    state = F.aggregate(words, _xor(n, SEED), lambda h, k: _xor(_mul32(h), k))
    steps = F.array(F.struct(state.alias("h"), tail_bits.alias("t"), rem.alias("r")))
    steps = F.transform(steps, lambda s: F.when(s["r"] >= 1, _mul32(_xor(s["h"], s["t"]))).otherwise(s["h"]))
    steps = F.transform(steps, lambda h: _xor_shift(h, 13))
    steps = F.transform(steps, lambda h: _mul32(h))
    steps = F.transform(steps, lambda h: _xor_shift(h, 15))
    return F.when(b.isNull(), F.lit(None).cast("long")).otherwise(F.element_at(steps, 1))


def to_signed32(u: Column) -> Column:
    """Reinterpret an unsigned 32-bit value held in a long as a signed int."""
    return F.when(u >= F.lit(2**31), u - F.lit(2**32)).otherwise(u).cast("int")


def murmur2(key: Column | str) -> Column:
    """MurmurHash2 of binary ``key`` as a signed 32-bit integer."""
    return to_signed32(murmur2_unsigned(key))


def key_partition(key: Column | str, n: int) -> Column:
    """The log client's default partition of a keyed record: (murmur2 & 0x7fffffff) mod n."""
    return F.pmod(_and(murmur2_unsigned(key), F.lit(0x7FFFFFFF)), F.lit(n)).cast("int")
