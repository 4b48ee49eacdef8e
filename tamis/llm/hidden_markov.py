"""Vectorised hidden Markov model computations over batches of sequences.

The forward and backward recursions are scaled: state probabilities are normalised at every step to prevent underflow
on long sequences, and the product of the scaling factors is the likelihood (Rabiner, 1989). Sequences are passed as
one concatenated array together with their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tamis.llm.arrays import sizes_to_offsets, ranges

# Sequences are split into segments and processed in batches. This bounds the forward table without changing the counts.
_SEGMENT_LENGTH = 256
_SEGMENTS_PER_BATCH = 512
_PRIOR_COUNT = 0.01


def _normalise(counts: np.ndarray, axis: int) -> np.ndarray:
    return counts / counts.sum(axis=axis, keepdims=True)


def _compute_segment_boundary_values(
    transfer_matrices: np.ndarray, n_segments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward values just before each segment (zeros for a first segment) and the backward values at its end."""
    alpha = np.zeros(transfer_matrices.shape[:2])
    beta = np.ones(transfer_matrices.shape[:2])
    first_idx, last_idx = (
        sizes_to_offsets(n_segments)[:-1],
        sizes_to_offsets(n_segments)[1:] - 1,
    )
    for step in range(1, n_segments.max(initial=0)):
        first_idx, last_idx = (
            indices[last_idx - first_idx >= step] for indices in (first_idx, last_idx)
        )
        fwd_idx = first_idx + step
        bwd_idx = last_idx - step
        alpha[fwd_idx] = _normalise(
            np.einsum(
                "pf,pft->pt",
                alpha[fwd_idx - 1] + (step == 1),
                transfer_matrices[fwd_idx - 1],
            ),
            1,
        )
        beta[bwd_idx] = _normalise(
            np.einsum("pft,pt->pf", transfer_matrices[bwd_idx + 1], beta[bwd_idx + 1]),
            1,
        )
    return alpha, beta


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM parameters, indexed as ``initial[state]``, ``transition[from, to]`` and ``emission[symbol, state]``."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def first_guess(
        cls, symbol_counts: np.ndarray, n_states: int, seed: int
    ) -> HiddenMarkovModel:
        """Initialise a model with high self-transition probabilities and randomly perturbed symbol frequencies per state."""
        noise = np.random.default_rng(seed).lognormal(
            size=(len(symbol_counts), n_states)
        )
        return cls(
            np.full(n_states, 1 / n_states),
            0.98 * np.eye(n_states) + 0.02 / n_states,
            _normalise((symbol_counts[:, None] + _PRIOR_COUNT) * noise, 0),
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HiddenMarkovModel:
        """Run the M-step on summed ``expected_counts``. A small pseudocount prevents zero probabilities."""
        counts, n_states = counts + _PRIOR_COUNT, counts.shape[1]
        state_probs = _normalise(counts[: 1 + n_states], 1)
        return cls(
            state_probs[0], state_probs[1:], _normalise(counts[1 + n_states :], 0)
        )

    def no_counts(self) -> np.ndarray:
        """Return an all-zero array with the shape of ``expected_counts``."""
        return np.zeros_like(np.vstack([self.initial, self.transition, self.emission]))

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run the E-step and return the stacked initial, transition and emission counts, with one column per state.

        The result has one row of initial counts, one row per source state and one row per symbol.

        Each sequence is treated as a single chain. The recursions are first propagated across its segments with one
        transfer matrix per segment, then run within each segment from its boundary values.
        """
        offsets = sizes_to_offsets(lengths)
        n_segments = -(-lengths // _SEGMENT_LENGTH)
        n_states = len(self.initial)
        segment_positions = ranges(0, n_segments)
        starts = (
            np.repeat(offsets[:-1], n_segments) + _SEGMENT_LENGTH * segment_positions
        )
        sizes = np.diff(starts, append=offsets[-1])

        def iter_padded_batches(
            segment_ids: np.ndarray,
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            ids_by_size = segment_ids[np.argsort(sizes[segment_ids], kind="stable")]
            for batch_start in range(0, len(ids_by_size), _SEGMENTS_PER_BATCH):
                batch_ids = ids_by_size[batch_start : batch_start + _SEGMENTS_PER_BATCH]
                steps = np.arange(sizes[batch_ids[-1]])[:, None]
                batch = symbols.take(starts[batch_ids] + steps, mode="clip").astype(
                    np.intp
                )
                yield batch_ids, np.where(
                    steps < sizes[batch_ids], batch, len(self.emission)
                )

        transfer_matrices = np.ones((len(starts), n_states, n_states))
        for batch_ids, batch in iter_padded_batches(
            np.flatnonzero(np.repeat(n_segments > 1, n_segments))
        ):
            transfer_matrices[batch_ids] = self._transfers(
                batch, segment_positions[batch_ids] == 0
            )
        alpha, beta = _compute_segment_boundary_values(transfer_matrices, n_segments)
        counts = self.no_counts()
        for batch_ids, batch in iter_padded_batches(np.arange(len(starts))):
            counts += self._forward_backward(
                batch, alpha[batch_ids].T, beta[batch_ids].T
            )
        return counts

    def _emitted(self, batch: np.ndarray) -> np.ndarray:
        """Return emission probabilities for ``batch`` as ``[step, state, segment]``. Padding has probability 1."""
        emission = np.vstack([self.emission, np.ones(len(self.initial))]).astype(
            np.float32
        )
        return np.ascontiguousarray(emission.take(batch, axis=0).transpose(0, 2, 1))

    def _transfers(self, batch: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return transfer matrices as ``[segment, from, to]``, up to a scaling factor.

        Each entry is the joint probability of a segment and its final state, given the state preceding the segment.
        """
        transition_t = self.transition.T.astype(np.float32)
        n_states = len(self.initial)
        prior = np.where(
            is_first, self.initial[:, None, None], transition_t[:, :, None]
        ).astype(np.float32)
        for emission_probs in self._emitted(batch):
            alpha = (
                prior
                * (emission_probs / (prior[:, 0] * emission_probs).sum(axis=0))[:, None]
            )
            prior = (transition_t @ alpha.reshape(n_states, -1)).reshape(alpha.shape)
        return alpha.T

    def _forward_backward(
        self, batch: np.ndarray, boundary_alpha: np.ndarray, boundary_beta: np.ndarray
    ) -> np.ndarray:
        """Return the expected counts for a batch of segments, including the transitions into them.

        The boundary values come from ``_compute_segment_boundary_values``.
        """
        (n_symbols, n_states), transition = self.emission.shape, self.transition.astype(
            np.float32
        )
        emission_probs = self._emitted(batch)
        is_first = ~boundary_alpha.any(axis=0)

        state_probs = np.empty_like(emission_probs)
        prior = np.where(
            is_first, self.initial[:, None], transition.T @ boundary_alpha
        ).astype(np.float32)
        for step in range(len(batch)):
            emission_probs[step] /= (prior * emission_probs[step]).sum(axis=0)
            prior = transition.T @ np.multiply(
                prior, emission_probs[step], out=state_probs[step]
            )

        transition_sums = np.zeros((n_states, n_states))
        valid_mask = (batch < n_symbols).astype(np.float32)
        beta = (boundary_beta / (state_probs[-1] * boundary_beta).sum(axis=0)).astype(
            np.float32
        )
        for step in reversed(range(len(batch))):
            state_probs[step] *= beta
            message = emission_probs[step] * beta
            transition_sums += (
                (state_probs[step - 1] if step else boundary_alpha) * valid_mask[step]
            ) @ message.T
            beta = transition @ message

        emission_counts = [
            np.bincount(batch.ravel(), state_probs[:, state].ravel(), n_symbols + 1)[
                :-1
            ]
            for state in range(n_states)
        ]
        return np.vstack(
            [
                state_probs[0] @ is_first,
                transition_sums * self.transition,
                np.transpose(emission_counts),
            ]
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, summed over all state paths."""
        longest_first = np.argsort(-lengths, kind="stable")
        starts = sizes_to_offsets(lengths)[longest_first]
        n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        log_likelihoods = np.zeros(len(lengths))
        prior = self.initial[None, :]
        ones = np.ones(len(self.initial))
        for step, n in enumerate(n_active):
            alpha = prior[:n] * self.emission.take(symbols[starts[:n] + step], axis=0)
            scale = alpha @ ones
            log_likelihoods[:n] += np.log10(scale)
            prior = alpha @ self.transition / scale[:, None]
        return log_likelihoods[np.argsort(longest_first)]
