"""Token counts of a unigram tokenizer, which picks the most probable pieces for each word.

The best way to write a word's first letters does not depend on the letters that follow.  So the
distinct words form a trie, and each of its nodes is scored once for all words below it.  Sorted
words visit the trie's nodes in order, which needs memory for one path only.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockledger.llm.batches import slices

SPACE = "▁"  # stands before each word in the vocabulary
MODEL_FILE = "piece_bpe_32k.model"
KNOWN_WORDS = 1_000_000


def piece_scores(model_file: str | None = None) -> dict[str, float]:
    """Log probability of each piece of a SentencePiece vocabulary file.

    The default file lies in the folder that TOKENIZER_DIR names.  Merge-based vocabularies hold
    ranks and no probabilities; there, the piece of rank r gets one in proportion to 1 / (r + 2.7).
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.vocab_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
    if min(scores.values()) > -100:
        return scores
    ranked = sorted(scores, key=lambda piece: (-scores[piece], piece))
    total = sum(1 / (rank + 2.7) for rank in range(len(ranked)))
    return {piece: -math.log((rank + 2.7) * total) for rank, piece in enumerate(ranked)}


def piece_endings(scores: Mapping[str, float]) -> dict[str, float | None]:
    """Every ending of a piece, with its score if it is a piece itself."""
    return {piece[i:]: scores.get(piece[i:]) for piece in scores for i in range(len(piece))}


def count_pieces(words: Iterable[str], scores: Mapping[str, float], endings: Mapping[str, float | None] | None = None) -> dict[str, int]:
    """Number of pieces in the most probable spelling of each distinct word, its space mark included.

    A character that is no piece counts as its UTF-8 bytes, each less probable than any piece.  Of
    equally probable spellings the one with the shorter last piece wins.  ``endings`` saves working out
    ``piece_endings(scores)`` again in each call.
    """
    endings, byte_score = endings or piece_endings(scores), min(scores.values()) - 10
    counts, last = {}, ""
    best, pieces = [0.0], [0]  # by number of characters read
    for word in sorted(set(words)):
        marked, shared = SPACE + word, 0
        for a, b in zip(marked, last):
            if a != b:
                break
            shared += 1
        del best[shared + 1:], pieces[shared + 1:]
        for end in range(shared + 1, len(marked) + 1):
            n_bytes = len(marked[end - 1].encode())
            top, n = best[end - 1] + n_bytes * byte_score, pieces[end - 1] + n_bytes
            for start in range(end - 1, -1, -1):
                ending = marked[start:end]
                if ending not in endings:  # then no longer one is a piece
                    break
                score = endings[ending]
                if score is not None and best[start] + score > top:
                    top, n = best[start] + score, pieces[start] + 1
            best.append(top)
            pieces.append(n)
        counts[word], last = pieces[len(marked)], marked
    return counts


def count_tokens(documents: DataFrame, model_file: str | None = None, known_words: int = KNOWN_WORDS) -> DataFrame:
    """doc_id and n_tokens of every row of ``documents`` (doc_id, text).

    Words end at each space; other white space belongs to its word.  Null and empty texts have no
    tokens, and repeated rows are counted each.  Every task keeps the counts of up to about
    ``known_words`` distinct words and starts afresh beyond that.
    """
    scores = documents.sparkSession.sparkContext.broadcast(piece_scores(model_file))  # as large as the vocabulary

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        endings = piece_endings(scores.value)
        for batch in slices(batches):
            texts = [text.as_py().split(" ") if text.is_valid and len(text.as_py()) else [] for text in batch["text"]]
            new = set().union(*texts).difference(known)
            if len(known) + len(new) > known_words:
                known, new = {}, set().union(*texts)
            known |= count_pieces(new, scores.value, endings)  # many documents' words at once share more prefixes
            totals = [sum(map(known.__getitem__, words)) for words in texts]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(totals, pa.int64())], ["doc_id", "n_tokens"])

    schema = T.StructType([T.StructField("doc_id", documents.schema["doc_id"].dataType), T.StructField("n_tokens", T.LongType())])
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)
