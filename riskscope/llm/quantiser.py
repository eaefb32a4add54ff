"""Binary codes for unit vectors using iterative quantisation (ITQ) and multi-index hashing.

ITQ (Gong and Lazebnik, 2011) centres the data, projects it onto its principal components, and
learns the rotation that minimises quantisation error against the vertices of a hypercube. Taking
signs then gives balanced bits. Codes longer than the vector dimension concatenate several randomly
initialised rotations.

Each substring of a code is the key of one hash table (Norouzi, Punjani and Fleet, 2012). Codes
whose Hamming distance is less than the number of tables always share a key, and other close codes
do so with high probability.
"""

from dataclasses import dataclass, replace

import numpy as np

from riskscope.llm.support.vectors import normalise_rows

_ITERATIONS = 20
_ROTATION_BITS = 128
_TRIAL_PAIRS = 8_192


@dataclass(frozen=True)
class Quantiser:
    """Encoder from unit vectors to ``tables`` hash keys of ``key_bits`` bits each.

    ``radius`` is the maximum Hamming distance expected between near duplicates.
    """

    mean: np.ndarray
    projection: np.ndarray
    key_bits: int
    tables: int
    radius: int

    def bits(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the binary code of each unit vector as a row of booleans."""
        return (unit_vectors - self.mean) @ self.projection[
            :, : self.tables * self.key_bits
        ] > 0

    def keys(self, bits: np.ndarray) -> np.ndarray:
        """Split each code into one integer key per hash table."""
        substrings = bits.reshape(len(bits), self.tables, self.key_bits)
        return substrings @ (np.uint64(1) << np.arange(self.key_bits, dtype=np.uint64))


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation by alternating binarisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2)).Q.astype(
        points.dtype
    )
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.copysign(1, points @ rotation))
        rotation = u @ vt
    return rotation


def fit_quantiser(
    sample: np.ndarray,
    key_bits: int,
    threshold: float,
    target_recall: float,
    seed: int = 0,
) -> Quantiser:
    """Fit a quantiser on unit vectors, with enough hash tables to reach ``target_recall``.

    Recall is estimated on synthetic pairs whose cosine similarity is exactly ``threshold``. If no
    table count reaches the target, the keys are shortened. The final fallback is zero-bit keys,
    which means comparing all pairs.
    """
    rng = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    max_tables = 2 * key_bits + 8
    centred = sample - mean
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_ROTATION_BITS:]
    points = (centred @ components).astype(np.float32)
    n_rotations = max(-(-max_tables * key_bits // components.shape[1]), 1)
    projection = np.hstack(
        [components @ learn_rotation(points, rng) for _ in range(n_rotations)]
    )

    quantiser = Quantiser(mean, projection, key_bits, max_tables, 0)
    originals, rotated = _make_trial_pairs(sample, threshold, rng)
    bit_diffs = quantiser.bits(originals) != quantiser.bits(rotated)
    for n_bits in range(key_bits, 0, -1):
        table_diffs = bit_diffs[:, : max_tables * n_bits].reshape(
            len(bit_diffs), max_tables, n_bits
        )
        recalls = np.logical_or.accumulate(~table_diffs.any(axis=2), axis=1).mean(
            axis=0
        )
        if recalls[-1] >= target_recall:
            n_tables = int(np.argmax(recalls >= target_recall)) + 1
            max_distance = int(table_diffs[:, :n_tables].sum(axis=(1, 2)).max())
            return replace(
                quantiser, key_bits=n_bits, tables=n_tables, radius=max_distance + 2
            )
    return replace(quantiser, key_bits=0, tables=1)


def _make_trial_pairs(sample: np.ndarray, cosine: float, rng: np.random.Generator):
    """Pair sampled vectors with rotated copies at the given cosine similarity.

    Each copy is rotated towards another sample vector, so that it follows the data's variation.
    """
    originals, targets = sample[rng.integers(len(sample), size=(2, _TRIAL_PAIRS))]
    if sample.shape[1] == 1:
        return originals, originals
    targets = targets + rng.normal(0, 1e-3, targets.shape)
    orthogonal = normalise_rows(
        targets - (targets * originals).sum(axis=1, keepdims=True) * originals
    )
    return originals, cosine * originals + np.sqrt(1 - cosine**2) * orthogonal
