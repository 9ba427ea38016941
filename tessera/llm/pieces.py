"""The vocabulary of a SentencePiece BPE model, and the split of texts into independent words."""

from __future__ import annotations

import os
import re
from typing import NamedTuple

SPACE = "▁"  # stands for a space inside pieces
#: No piece holds a line break, and a space mark only leads a piece, so no merge crosses these words.
WORDS = re.compile(f"\n+|{SPACE}*[^{SPACE}\n]+|{SPACE}+")


class Vocabulary(NamedTuple):
    """``ranks``: merge order of each piece, lowest first; ``ids``: its token id.

    ``byte_ids`` are the tokens of the 256 bytes, which spell characters without a piece.
    ``surface``: the UTF-8 bytes that each token id stands for.
    """

    ranks: dict[str, int]
    ids: dict[str, int]
    byte_ids: list[int]
    surface: list[bytes]


def load_vocabulary(model: str | None = None) -> Vocabulary:
    """Read a SentencePiece model file on the driver; by default the BPE model in TOKENIZER_DIR.

    The model must be BPE with byte fallback, leave texts unnormalised and put one space before
    them; other models raise ``ValueError``.
    """
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    size = processor.vocab_size()
    pieces = [processor.id_to_piece(i) for i in range(size)]
    plain = [i for i in range(size) if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))]
    if "".join(processor.encode("A  ﬁ ", out_type=str)) != f"{SPACE}A{SPACE}{SPACE}ﬁ{SPACE}":
        raise ValueError("the model normalises texts, which this tokenizer does not")
    if any("\n" in pieces[i] or SPACE in pieces[i].lstrip(SPACE) for i in plain):
        raise ValueError("the model has pieces that cross words")
    byte_ids = [i for i in range(size) if processor.is_byte(i)]
    if len(byte_ids) != 256:
        raise ValueError("the model has no byte fallback")
    surface = [b""] * size
    for i in plain:
        surface[i] = pieces[i].replace(SPACE, " ").encode()
    for value, i in enumerate(byte_ids):
        surface[i] = bytes([value])
    order = sorted(plain, key=lambda i: -processor.get_score(i))
    return Vocabulary({pieces[i]: rank for rank, i in enumerate(order)}, {pieces[i]: i for i in plain}, byte_ids, surface)


def words_of(text: str) -> list[str]:
    """The words of a text as the model sees them: spaces marked, one space put before the text."""
    return WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else []
