"""Parse a SentencePiece ``.model`` file into plain data that can be broadcast."""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and settings of a SentencePiece model.

    ``ids`` maps each matchable piece to its id, with ``SPACE_MARK`` replaced by a plain space.
    ``scores`` and the decoded ``surfaces`` are indexed by id. ``byte_ids`` holds the id of each
    byte value, and is empty if the model has no byte fallback.
    """

    ids: dict[str, int]
    scores: np.ndarray
    surfaces: list[bytes]
    byte_ids: np.ndarray
    unknown: int
    is_bpe: bool
    adds_space: bool
    normaliser: SentencePieceProcessor | None


def read_model(model_file: str) -> PieceModel:
    """Load a model, raising ``ValueError`` if the lattice encoder cannot reproduce its encoding."""
    model_bytes = Path(model_file).read_bytes()
    model = ModelProto.FromString(model_bytes)
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    piece_types = ModelProto.SentencePiece
    ids, byte_ids, surfaces = {}, {}, []
    for piece_id, entry in enumerate(model.pieces):
        if entry.type == piece_types.NORMAL:
            ids[piece := entry.piece.replace(SPACE_MARK, " ")] = piece_id
            surfaces.append(piece.encode())
        elif entry.type == piece_types.BYTE:
            byte_ids[byte := int(entry.piece.strip("<>"), 16)] = piece_id
            surfaces.append(bytes([byte]))
        else:
            surfaces.append(
                trainer_spec.unk_surface.encode()
                if entry.type == piece_types.UNKNOWN
                else b""
            )

    is_bpe = trainer_spec.model_type == TrainerSpec.BPE
    requirements = {
        "the BPE type or the unigram type": is_bpe
        or trainer_spec.model_type == TrainerSpec.UNIGRAM,
        "spaces only at the start of pieces": not any(
            " " in piece.lstrip(" ") for piece in ids
        ),
        "a piece for the space and each character of its pieces": {" ", *"".join(ids)}
        <= set(ids),
        "no user-defined or unused pieces": not any(
            entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for entry in model.pieces
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"{model_file} needs {', '.join(unmet)}")

    has_normalization = (
        normalizer_spec.precompiled_charsmap or normalizer_spec.remove_extra_whitespaces
    )
    return PieceModel(
        ids=ids,
        scores=np.array([entry.score for entry in model.pieces]),
        surfaces=surfaces,
        byte_ids=np.array([byte_ids[byte] for byte in sorted(byte_ids)], np.int32),
        unknown=trainer_spec.unk_id,
        is_bpe=is_bpe,
        adds_space=normalizer_spec.add_dummy_prefix,
        normaliser=(
            SentencePieceProcessor(model_proto=model_bytes)
            if has_normalization
            else None
        ),
    )
