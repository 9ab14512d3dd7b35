"""Shared zstandard dictionaries that let short records compress about as well as long ones."""

import zstandard

DICTIONARY_BYTES = 110 * 2**10
# Below these minimums the trainer cannot hold out samples to evaluate candidate dictionaries.
_FEWEST_SAMPLES, _FEWEST_BYTES = 16, 2**14


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """Train a dictionary of at most ``size`` bytes, falling back to the raw samples if there is too little data."""
    total_bytes = sum(map(len, samples))
    if len(samples) < _FEWEST_SAMPLES or total_bytes < _FEWEST_BYTES:
        # The leading zero byte prevents the content from being parsed as a trained dictionary's header.
        return (b"\0" + b"".join(samples))[:size]
    return zstandard.train_dictionary(
        min(size, total_bytes // 8), samples, k=200, d=6, level=3
    ).as_bytes()
