"""Polynomial prefix hashes (Karp and Rabin, 1987) for hashing any span of a text in constant time."""

import numpy as np
import pyarrow as pa

from tabmine.llm.words import as_strings, sizes_to_offsets

# Two primes below 2**31, each with a base that is larger than every code point.
_PRIMES_AND_BASES = ((2_147_483_647, 742_938_285), (2_147_483_629, 1_226_874_159))
_POWER_BLOCK = 2**11


class PrefixHashes:
    """Modular prefix arrays over the concatenated code points of a batch of texts.

    Text ``i`` spans positions ``bounds[i]`` up to ``bounds[i + 1]``; null texts are treated as empty. All methods are
    vectorized over arrays of positions.
    """

    def __init__(self, texts: pa.Array):
        strings = as_strings(texts)
        self.bounds = sizes_to_offsets(
            np.fromiter(map(len, strings), np.int64, len(strings))
        )
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        self._arrays = [
            _PrefixArray(code_points, prime, base) for prime, base in _PRIMES_AND_BASES
        ]

    def span_hashes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return a 62-bit hash of each span that depends only on its code points."""
        high, low = (
            array.span_hashes(starts, starts + sizes) for array in self._arrays
        )
        return high << 31 | low

    def spans_equal(
        self, left: np.ndarray, right: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether the spans of the given sizes starting at ``left`` and ``right`` have equal hashes."""
        return self.span_hashes(left, sizes) == self.span_hashes(right, sizes)

    def common_extensions(
        self,
        left: np.ndarray,
        right: np.ndarray,
        limits: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Binary search for the longest common extension after (or before) each position pair, up to ``limits``."""
        match_lengths = np.zeros(len(limits), np.int64)
        for power in reversed(range(int(limits.max(initial=0)).bit_length())):
            trial_lengths = np.minimum(match_lengths + (1 << power), limits)
            shift = trial_lengths if backwards else 0
            match_lengths = np.where(
                self.spans_equal(left - shift, right - shift, trial_lengths),
                trial_lengths,
                match_lengths,
            )
        return match_lengths


class _PrefixArray:
    """Exclusive prefix sums of ``(code point + 1) * base ** position``, congruent modulo a prime.

    Each sum is stored as the total of all earlier blocks plus a partial sum within its own block. Blocks are short
    enough that the partial sum fits in 64 bits without modular reduction, which saves a division per code point.
    """

    def __init__(self, code_points: np.ndarray, prime: int, base: int):
        num_blocks = len(code_points) // _POWER_BLOCK + 1
        terms = np.zeros((num_blocks, _POWER_BLOCK), np.int64)
        terms.ravel()[: len(code_points)] = code_points + 1
        terms *= _modular_powers(base, _POWER_BLOCK, prime)
        self._prime = prime
        self._within = np.zeros((num_blocks, _POWER_BLOCK + 1), np.int64)
        np.cumsum(terms, axis=1, out=self._within[:, 1:])
        self._block_powers = _modular_powers(
            pow(base, _POWER_BLOCK, prime), num_blocks, prime
        )
        self._before = sizes_to_offsets(
            self._within[:, -1] % prime * self._block_powers % prime
        )
        self._inverses = _modular_powers(pow(base, -1, prime), _POWER_BLOCK, prime)
        self._block_inverses = _modular_powers(
            pow(base, -_POWER_BLOCK, prime), num_blocks, prime
        )

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        blocks, offsets = np.divmod(starts, _POWER_BLOCK)
        inverse_powers = (
            self._block_inverses[blocks] * self._inverses[offsets] % self._prime
        )
        return (
            (self._sums(ends) - self._sums(starts))
            % self._prime
            * inverse_powers
            % self._prime
        )

    def _sums(self, positions: np.ndarray) -> np.ndarray:
        blocks, offsets = np.divmod(positions, _POWER_BLOCK)
        return (
            self._before[blocks]
            + self._within[blocks, offsets] % self._prime * self._block_powers[blocks]
        )


def _modular_powers(base: int, count: int, prime: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.append(powers, powers * pow(base, len(powers), prime) % prime)
    return powers[:count]
