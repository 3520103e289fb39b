"""Exact integer matrix products from fast float32 ones, in a residue number system.

Every component is replaced by its remainders modulo a few small primes.  The remainders are so
small that float32 adds their products without rounding; the remainders of a score, one per prime,
then determine the score itself (Chinese remainder theorem).
"""

from __future__ import annotations

import math

import numpy as np

# The largest primes with CHUNK * ((p - 1) / 2) ** 2 below 2**24, up to which float32 is exact.
CHUNK = 64
PRIMES = (1021, 1019, 1013, 1009, 997, 991)


def primes_for(left: np.ndarray, right: np.ndarray) -> tuple[int, ...]:
    """As many primes as tell all possible scores of two sets of rows apart."""
    def longest(rows: np.ndarray) -> float:
        return float(np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1).max(initial=0)))

    most = 2 * (longest(left) * longest(right) * (1 + 1e-9) + 1)
    for n in range(1, len(PRIMES) + 1):
        if math.prod(PRIMES[:n]) > most:
            return PRIMES[:n]
    raise ValueError(f"scores of up to {most / 2:.3g} are too large; the limit is {math.prod(PRIMES) // 2}")


def residues(rows: np.ndarray, prime: int) -> np.ndarray:
    """Remainders nearest to zero, as float32."""
    half = prime // 2
    return ((rows + half) % prime - half).astype(np.float32)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` for matrices of 64-bit integers, exactly."""
    score = np.zeros((len(left), len(right)), np.int64)
    known = 1
    for prime in primes_for(left, right):
        a, b = residues(left, prime), residues(right, prime)
        remainder = np.zeros(score.shape, np.int32)
        for at in range(0, left.shape[1], CHUNK):
            remainder += (a[:, at: at + CHUNK] @ b[:, at: at + CHUNK].T).astype(np.int32) % prime
        # The score so far is right modulo all earlier primes; add the multiple that makes it right for this one.
        score += known * ((remainder - score % prime) * pow(known, -1, prime) % prime)
        known *= prime
    return np.where(score > known // 2, score - known, score)
