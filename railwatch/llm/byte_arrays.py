"""Small numpy routines over the bytes of texts, for use inside tasks."""

import numpy as np

# Odd, and 2 ** 64 over the golden ratio: the high bits of a product with it make a good hash.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly. Different values stay different."""
    values = values * MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def eight_byte_windows(data: bytes) -> np.ndarray:
    """The eight bytes from each position of ``data`` as one number, first byte lowest, with zeros past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,)).copy()


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``start``, ``start + 1``, ... for each start and length."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(
        starts - (ends - lengths), lengths
    )


def find_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the lengths of the maximal runs of true ``flags``."""
    padded = np.zeros(len(flags) + 2, bool)
    padded[1:-1] = flags
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[::2], edges[1::2] - edges[::2]


def hash_runs(data: bytes, flags: np.ndarray) -> np.ndarray:
    """Hash the bytes of each maximal run of true ``flags``, such as each word of a text, to 64 bits."""
    starts, lengths = find_runs(flags)
    if not len(starts):
        return np.empty(0, np.uint64)
    n_cells = (lengths + 7) >> 3
    cell = concat_ranges(np.zeros_like(starts), n_cells)
    spare_bits = np.maximum(8 * (cell + 1) - np.repeat(lengths, n_cells), 0) * 8
    cells = eight_byte_windows(data)[
        np.repeat(starts, n_cells) + 8 * cell
    ] << spare_bits.astype(np.uint64)
    hashed = mix64(mix64(cells) + cell.astype(np.uint64))
    return np.add.reduceat(hashed, np.cumsum(n_cells) - n_cells)
