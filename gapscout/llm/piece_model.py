"""Load a SentencePiece vocabulary as lookup tables for the lattice encoder to join against."""

from __future__ import annotations

import heapq
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
NO_MERGE_RANK = 2**31 - 1

# Detects unsupported models: non-BPE models and those with a normalizer encode this text differently than we do.
PROBE_TEXT = "  Unbelievably, the ﬁrst 1984 tokenizers\tmisunderstood\nÅngström   "


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a BPE model with byte fallback. Defaults to the model in the ``TOKENIZER_DIR`` directory."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    surfaces, pieces, byte_ids = [], {}, {}
    for piece_id in range(len(processor)):
        piece = processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
        if processor.is_byte(piece_id):
            byte_ids[int(piece[1:-1], 16)] = piece_id
            surfaces.append(bytes.fromhex(piece[3:-1]))
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            surfaces.append(processor.decode([piece_id]).encode())
        else:
            pieces[piece] = (piece_id, processor.get_score(piece_id))
            surfaces.append(piece.encode())
    if len(byte_ids) == 256 and pieces.keys() >= set("".join(pieces)):
        model = PieceModel(
            pieces,
            [byte_ids[byte] for byte in range(256)],
            surfaces,
            processor.unk_id(),
        )
        if model.merge_directly(" " + PROBE_TEXT) == processor.encode(PROBE_TEXT):
            return model
    raise ValueError(
        f"{path} is no BPE model with byte fallback that leaves texts as they are"
    )


class PieceModel:
    """A vocabulary of pieces with their ids and scores. The space marker is stored as a plain space throughout."""

    def __init__(
        self,
        pieces: dict[str, tuple[int, float]],
        byte_ids: list[int],
        surfaces: list[bytes],
        unknown_id: int,
    ) -> None:
        self.pieces = pieces
        self.byte_ids = byte_ids
        self.surfaces = pa.array(surfaces)
        self.unknown_id = unknown_id
        self.longest = max(map(len, pieces))
        ranks = np.unique(
            [-score for _, score in pieces.values()], return_inverse=True
        )[1]
        self._ranks = dict(zip(pieces, ranks.tolist()))

        bigrams = np.array(
            [
                (ord(first), ord(second))
                for piece in pieces
                for first, second in pairwise(piece)
            ]
        )
        alphabet = np.unique(bigrams)
        self._classes = np.zeros(alphabet[-1] + 2, np.int32)
        self._classes[alphabet] = np.arange(len(alphabet)) + 1
        self._separable = np.ones((len(alphabet) + 1,) * 2, bool)
        self._separable[tuple(self._classes[bigrams].T)] = False

    def words(self, texts: list[str]) -> pa.ListArray:
        """Pre-tokenize texts: add a leading space and split at every character bigram that occurs in no piece."""
        texts = [" " + text if text else "" for text in texts]
        joined = "".join(texts).replace(SPACE_MARKER, " ")
        char_classes = self._classes.take(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32), mode="clip"
        )
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.ones(len(char_classes) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            char_classes[:-1] * len(self._separable) + char_classes[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        data = joined.encode() + b" "
        byte_offsets = (
            np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
            .take(boundaries)
            .astype(np.int32)
        )
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(data)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(boundaries, text_offsets).astype(np.int32), words
        )

    def table(self) -> pa.Table:
        """Return every ``piece`` that BPE merging can produce, with its ``id``, ``score`` and merge history.

        ``closes`` holds the rank at which each boundary (before each character and after the last)
        is merged. ``formed`` is the rank at which the piece is complete, and ``joint`` is the boundary
        of the final merge, or 0 for a single character.
        """
        rows = []
        for piece, (piece_id, score) in self.pieces.items():
            merge_ranks, last_boundary = self._closing_ranks(piece)
            if (final_rank := max(merge_ranks[1:-1], default=0)) < NO_MERGE_RANK:
                merge_history = {
                    "formed": final_rank,
                    "joint": last_boundary,
                    "closes": merge_ranks,
                }
                rows.append(
                    {"piece": piece, "id": piece_id, "score": score, **merge_history}
                )
        types = [
            pa.string(),
            pa.int32(),
            pa.float64(),
            pa.int32(),
            pa.int32(),
            pa.list_(pa.int32()),
        ]
        return pa.Table.from_pylist(rows, pa.schema(zip(rows[0], types)))

    def merge_directly(self, word: str) -> list[int]:
        """Encode a word of any length by applying BPE merges directly, without a lattice."""
        boundaries = [
            boundary
            for boundary, rank in enumerate(self._closing_ranks(word)[0])
            if rank == NO_MERGE_RANK
        ]
        ids = []
        for piece in (word[start:stop] for start, stop in pairwise(boundaries)):
            ids += (
                [self.pieces[piece][0]]
                if piece in self.pieces
                else [self.byte_ids[b] for b in piece.encode()]
            )
        return ids

    def _closing_ranks(self, word: str) -> tuple[list[int], int]:
        """Apply BPE merges, lowest rank and leftmost first, recording the running maximum rank at each merged boundary.

        Returns those ranks and the boundary of the final merge.
        """
        length = len(word)
        merge_ranks = [NO_MERGE_RANK] * (length + 1)
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 2))
        heap, max_rank, last_boundary = [], 0, 0

        def push_candidate(pos: int) -> None:
            if (
                0 < pos < length
                and (rank := self._ranks.get(word[prev_pos[pos] : next_pos[pos]]))
                is not None
            ):
                heapq.heappush(heap, (rank, prev_pos[pos], pos, next_pos[pos]))

        for pos in range(length):
            push_candidate(pos)
        while heap:
            rank, start, pos, stop = heapq.heappop(heap)
            if (
                merge_ranks[start]
                == merge_ranks[pos]
                == merge_ranks[stop]
                == NO_MERGE_RANK
            ):
                merge_ranks[pos] = max_rank = max(max_rank, rank)
                next_pos[start], prev_pos[stop], last_boundary = stop, start, pos
                push_candidate(start)
                push_candidate(stop)
        return merge_ranks, last_boundary
