"""SentencePiece segmentation as a Viterbi search that can be computed chunk by chunk.

Each lattice node is a span where a vocabulary piece matches the text, weighted by the piece's
score. A transition between two pieces is valid if the model encodes their concatenation as exactly
those pieces. A sequence is the model's BPE encoding if and only if all its transitions are valid
(Berglund and van der Merwe, 2023), so the best path reproduces the model's token ids. Under a
unigram model many sequences are valid, including the optimal one, which is selected by score.

The state at a chunk boundary is the piece that covers the preceding character. A chunk's transfer
matrix holds the best score from each entry state to each exit state. The max-plus product of these
matrices is associative and gives the transfer matrix of the concatenated chunks.
"""

import itertools
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rowmill.llm.piece_model import PieceModel

Span = tuple[int, int]


class Chunk(NamedTuple):
    """A span of normalised text from ``start`` to ``stop``, with context on both sides."""

    text: str
    start: int
    stop: int


class PieceLattice:
    """Builds and searches segmentation lattices for a SentencePiece model."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._scores = model.scores()
        self._longest = max(map(len, self._scores))
        self._inner_pairs = {
            piece[n : n + 2] for piece in self._scores for n in range(len(piece) - 1)
        }

    def split(self, text: str, chunk_chars: int) -> list[Chunk]:
        """Normalise a text and split it into evenly sized chunks, ignoring word boundaries."""
        text = self.model.normalize(text)
        num_chunks = max(1, -(-len(text) // max(chunk_chars, 4 * self._longest)))
        chunks = []
        for start, stop in itertools.pairwise(
            len(text) * n // num_chunks for n in range(num_chunks + 1)
        ):
            offset = max(0, start - self._longest)
            chunks.append(
                Chunk(
                    text[offset : stop + self._longest], start - offset, stop - offset
                )
            )
        return chunks

    def transfer_matrix(self, chunk: Chunk) -> np.ndarray:
        """Return the best entry-to-exit state scores, excluding the score common to all paths."""
        entries = self._states(chunk.text, chunk.start)
        exits = self._states(chunk.text, chunk.stop)
        best_scores = self._sweep(chunk, entries)
        unreachable = np.full(len(entries), -np.inf)
        return np.column_stack(
            [best_scores[stop].get(start, unreachable) for start, stop in exits]
        )

    def backtrace(self, chunk: Chunk, entry_state: int, exit_state: int) -> list[int]:
        """Return the ids of pieces starting in the chunk on the best path between two states."""
        entry = self._states(chunk.text, chunk.start)[entry_state]
        best_scores = self._sweep(chunk, [entry])
        path = [self._states(chunk.text, chunk.stop)[exit_state]]
        while path[-1] != entry:
            middle, stop = path[-1]
            predecessors = (
                n
                for n in best_scores[middle]
                if self._may_follow(chunk.text, n, middle, stop)
            )
            path.append((max(predecessors, key=best_scores[middle].get), middle))
        span_ids = (
            self.model.encode_span(chunk.text[start:stop])
            for start, stop in path[-2::-1]
        )
        return list(itertools.chain.from_iterable(span_ids))

    def _sweep(
        self, chunk: Chunk, entries: list[Span]
    ) -> dict[int, dict[int, np.ndarray]]:
        """Return each node's best path score from every entry state, keyed by stop, then start."""
        best_scores = defaultdict(dict)
        transition_cache = {}
        for state, (start, stop) in enumerate(entries):
            best_scores[stop][start] = np.where(
                np.arange(len(entries)) == state, 0, -np.inf
            )
        for middle, stop, score in self._nodes(chunk):
            incoming_scores = []
            for start, scores in best_scores[middle].items():
                pair = chunk.text[start:middle], chunk.text[middle:stop]
                if pair not in transition_cache:
                    transition_cache[pair] = self._may_follow(
                        chunk.text, start, middle, stop
                    )
                if transition_cache[pair]:
                    incoming_scores.append(scores)
            if incoming_scores:
                best_scores[stop][middle] = np.maximum.reduce(incoming_scores) + score
        return best_scores

    def _nodes(self, chunk: Chunk) -> Iterator[tuple[int, int, float]]:
        """Yield (start, stop, score) for each match that starts in the chunk, in order.

        All paths are identical between the first and last forced cuts (positions no piece can
        span). That range, typically all but two words, becomes a single node that is delegated to
        the model's encoder.
        """
        text = chunk.text
        positions = range(chunk.start, chunk.stop)
        first_cut = next(
            (n for n in positions if self._is_forced_cut(text, n)), chunk.stop
        )
        last_cut = next(
            (n for n in reversed(positions) if self._is_forced_cut(text, n)), chunk.stop
        )
        yield from self._matches(text, range(chunk.start, first_cut))
        if first_cut < last_cut:
            yield first_cut, last_cut, 0.0
        yield from self._matches(text, range(last_cut, chunk.stop))

    def _matches(self, text: str, starts: range) -> Iterator[tuple[int, int, float]]:
        """Yield scored piece matches. Out-of-vocabulary characters match via byte fallback."""
        for start in starts:
            for stop in range(start + 1, min(start + self._longest, len(text)) + 1):
                if stop == start + 1 or text[start:stop] in self._scores:
                    yield start, stop, self._scores.get(text[start:stop], 0.0)

    def _states(self, text: str, boundary: int) -> list[Span]:
        starts = range(max(0, boundary - self._longest), boundary)
        spans = [
            match[:2] for match in self._matches(text, starts) if match[1] >= boundary
        ]
        return spans or [(0, 0)]

    def _may_follow(self, text: str, start: int, middle: int, stop: int) -> bool:
        if self._is_forced_cut(text, middle):
            return True
        encode = self.model.encode_span
        return encode(text[start:stop]) == encode(text[start:middle]) + encode(
            text[middle:stop]
        )

    def _is_forced_cut(self, text: str, position: int) -> bool:
        return (
            not position or text[position - 1 : position + 1] not in self._inner_pairs
        )


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices in the max-plus semiring (max replaces sum, sum replaces product)."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the best path's state at every chunk boundary, including both ends of the text.

    Adjacent matrices are multiplied in pairs and the half-length scan is solved recursively. The
    state between two paired chunks is then recovered from the pair's entry and exit states.
    """
    if len(matrices) == 1:
        return [0, int(matrices[0][0].argmax())]
    pairs = list(zip(matrices[::2], matrices[1::2], strict=False))
    outer_states = boundary_states(
        [*itertools.starmap(max_plus, pairs), *matrices[2 * len(pairs) :]]
    )
    states = outer_states[:1]
    for (left, right), entry_state, exit_state in zip(
        pairs, outer_states, outer_states[1:], strict=False
    ):
        states += [int((left[entry_state] + right[:, exit_state]).argmax()), exit_state]
    return states + outer_states[len(pairs) + 1 :]
