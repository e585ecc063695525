"""Token ids of merge-type SentencePiece vocabularies, and the texts they decode to.

Encoding starts from single characters. An agenda holds every pair of neighbours that the
vocabulary has as one piece; the best score is merged first, the leftmost of equals, and each
merge adds the pairs it creates. No piece reaches across some places of a text (from a word
into the space after it, say), so texts are cut there and each distinct part is merged once.
The library encodes every text as well, and a column says whether both agree.
"""

from __future__ import annotations

import os
import re
from heapq import heapify, heappop, heappush
from itertools import chain

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm.tables import add_columns

SPACE = "▁"  # stands for a space inside pieces
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
# Ways to cut a text, finest first. One is right if it cuts no piece of the vocabulary.
CUTS = (
    f"{SPACE}*(?:[{LATIN}]+|[^{LATIN}{SPACE}]+)|{SPACE}+",
    f"{SPACE}*[^{SPACE}]+|{SPACE}+",
    "(?s:.+)",
)
# Parts up to PART characters are remembered, KNOWN of them at a time in each Python worker.
PART, KNOWN = 40, 400_000
NEVER = float("inf")


class PieceEncoder(dict):
    """Maps parts of normalised texts to their ids; holds the parts met last."""

    def __init__(self, model: bytes):
        self.model = model
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(lib.get_piece_size())
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(lib.is_byte(i) for i in self.bytes) or any(lib.is_unused(i) for i in ids):
            raise ValueError("The vocabulary must hold a piece for every byte, and no unused pieces")
        plain = [i for i in ids if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))]
        self.ids = {lib.id_to_piece(i): i for i in plain}
        self.cost = {piece: -lib.get_score(i) for piece, i in self.ids.items()}
        cuts = map(re.compile, CUTS)
        self.cut = next(c for c in cuts if all(c.fullmatch(p) and len(c.findall(p)) == 1 for p in self.ids))

    def __reduce__(self):
        return PieceEncoder, (self.model,)

    def merge(self, part: str) -> list[str]:
        """Pieces of one part, by merging pairs in the order of their scores."""
        return self._merge_short(part) if len(part) <= PART else self._merge_long(part)

    def _merge_short(self, part: str) -> list[str]:
        """The agenda is a list with the cost of each pair; finding the least takes no time."""
        pieces, cost = list(part), self.cost.get
        agenda = [cost(a + b, NEVER) for a, b in zip(part, part[1:])]
        while agenda and (least := min(agenda)) < NEVER:
            i = agenda.index(least)
            pieces[i] += pieces.pop(i + 1)
            del agenda[i]
            if i:
                agenda[i - 1] = cost(pieces[i - 1] + pieces[i], NEVER)
            if i < len(agenda):
                agenda[i] = cost(pieces[i] + pieces[i + 1], NEVER)
        return pieces

    def _merge_long(self, part: str) -> list[str]:
        """The agenda is a heap, so that the time grows little faster than the part."""
        pieces, cost = list(part), self.cost
        pairs = ((i, a + b) for i, (a, b) in enumerate(zip(part, part[1:])))
        agenda = [(cost[pair], i, i + 1, pair) for i, pair in pairs if pair in cost]
        heapify(agenda)
        n = len(pieces)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        while agenda:
            _, i, j, pair = heappop(agenda)
            if not pieces[i] or not pieces[j] or len(pieces[i]) + len(pieces[j]) != len(pair):
                continue  # one of the two was merged with another neighbour since
            pieces[i], pieces[j] = pair, ""
            left, right = before[i], after[j]
            after[i] = right
            if right < n:
                before[right] = i
                if (new := pair + pieces[right]) in cost:
                    heappush(agenda, (cost[new], i, right, new))
            if left >= 0 and (new := pieces[left] + pair) in cost:
                heappush(agenda, (cost[new], left, i, new))
        return [p for p in pieces if p]

    def __missing__(self, part: str) -> list[int]:
        ids = []
        for piece in self.merge(part):
            known = self.ids.get(piece)
            ids += [self.bytes[b] for b in piece.encode()] if known is None else [known]
        if len(part) <= PART:
            if len(self) >= KNOWN:
                self.clear()
            self[part] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a text without marks for its start and end."""
        return list(chain.from_iterable(map(self.__getitem__, self.cut.findall(self.library.normalize(text)))))


def encode_texts(docs: DataFrame, model: str, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``tokens`` (ids with an end mark), ``decoded`` (their text) and ``agrees``.

    ``model`` is the path of a merge-type vocabulary with byte pieces. ``agrees`` is true where
    the library finds the same ids. A null text counts as an empty one, whose only id is the
    end mark. All rows stay, repeated ones too; columns that have the name of a new one go.
    """
    with open(model, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(PieceEncoder(file.read()))

    def compute(part: pa.RecordBatch) -> list:
        encoder = shared.value
        texts = [t or "" for t in part.column(text).to_pylist()]
        end = [encoder.library.eos_id()]
        ids = [encoder.encode(t) + end for t in texts]
        same = [a == b for a, b in zip(ids, encoder.library.encode(texts, add_eos=True, num_threads=1))]
        return [ids, encoder.library.decode(ids, num_threads=1), same]

    return add_columns(docs, compute, "tokens array<int>, decoded string, agrees boolean", drop, text)


def encoded_documents(spark: SparkSession, sf_dir: str, model: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text they decode to.

    The vocabulary defaults to one in ``TOKENIZER_DIR``.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, path, drop=("text",)).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "agrees",
    )
