"""Token ids of documents packed into training sequences of one length.

Texts longer than a sequence are first cut into full ones. What is left of them
and all other texts are packed best fit decreasing: from the longest piece to
the shortest, each goes to the open sequence that it fills best. A segment tree
over the free places finds that sequence.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.storage import stored

END_OF_TEXT = 1
# Pieces that one task packs; a task leaves about one sequence partly empty.
SHARD = 16_384
# Words whose ids a task remembers.
MEMORY = 1 << 19
# Pieces of text that are encoded at once, in characters.
BATCH_CHARS = 1 << 20

# Letters, and punctuation after them, which tokenizers take apart.
LETTERS = re.compile(r"([a-zß-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
# Parts words for Python, but not for tokenizers.
SEPARATORS = "\x1c\x1d\x1e\x1f"


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words, as little-endian 32-bit numbers.

    This equals encoding whole texts for byte-level tokenizers that drop white
    space, lower case, part letters from punctuation and mark the end of words.
    ``model`` is such a tokenizer as JSON.
    """

    def __init__(self, model: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self.tokenizer = Tokenizer.from_str(model)
        # Lower-case letters need neither cleaning nor parting, which take most of the time.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary, mark = self.plain.get_vocab(), self.tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, texts: Iterable[str]) -> None:
        new = list(set(texts).difference(self.known))
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update(zip(new, [array("I", e.ids).tobytes() for e in found]))

    def _learn_plain(self, words: Iterable[str]) -> None:
        new = list(set(words).difference(self.known))
        groups = [" ".join(new[i : i + 64]) for i in range(0, len(new), 64)]
        ids = array("I", [i for e in self.plain.encode_batch_fast(groups, add_special_tokens=False) for i in e.ids])
        ends = (4 * np.flatnonzero(self.ends_word[np.frombuffer(ids, np.uint32)]) + 4).tolist()
        raw = ids.tobytes()
        self.known.update({word: raw[a:b] for word, a, b in zip(new, [0, *ends], ends)})

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [[text] if any(s in text for s in SEPARATORS) else _lower(text).split() for text in texts]
        words = set().union(*split)
        if len(self.known) + len(words) > MEMORY:
            self.known = {"": b""}
        known, plain, joined, others = self.known, [], [], []
        for word in words.difference(known):
            if word.isascii() and word.isalpha() and word.islower():
                plain.append(word)
            elif match := LETTERS.fullmatch(word):
                joined.append((word, *match.groups()))
            else:
                others.append(word)
        self._learn_plain([*plain, *(stem for _, stem, _ in joined)])
        self._learn([*(tail for _, _, tail in joined), *others])
        for word, stem, tail in joined:
            known[word] = known[stem] + known[tail]
        return [b"".join(map(known.__getitem__, part)) for part in split]


def _lower(text: str) -> str:
    """Lower case of texts where it depends on no neighbouring letter and turns no word into a special token."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return text if "<|" in text else text.lower()


def tokenize(documents: DataFrame, tokenizer_file: str, window: int = 2048) -> DataFrame:
    """Token ids of every text, ended by id 1 and cut into pieces of ``window`` ids and a last, shorter one.

    ``documents`` has ``doc_id`` and ``text``; null texts count as empty. The
    tokenizer must drop white space and case (see ``WordEncoder``). Returns
    ``doc_id``, ``start`` (ids before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit numbers) and ``doc_tokens``. Repeated rows
    and missing ids are kept; other columns are ignored.
    """
    # The tokenizer goes with the tasks, as executors need not have the driver's folders.
    model = Path(tokenizer_file).read_text("utf-8")
    end = array("I", [END_OF_TEXT]).tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core
        encoder = WordEncoder(model)
        for batch in batches:
            texts = batch["text"].fillna("")
            group = texts.str.len().cumsum() // BATCH_CHARS
            for _, part in texts.groupby(group):
                rows = []
                for doc_id, ids in zip(batch["doc_id"][part.index], encoder.encode(list(part))):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, window):
                        length = min(window, total - start)
                        rows.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], total))
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {key}, start long, length long, ids binary, doc_tokens long"
    )


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of every piece, longest pieces first, each where least room is left."""
    leaves = 1 << window.bit_length()
    # How many open sequences every node of the tree has below it; leaf r: those with r free places.
    below = [0] * (2 * leaves)
    free: list[list[int]] = [[] for _ in range(window + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0

    def count(leaf: int, change: int) -> None:
        while leaf:
            below[leaf] += change
            leaf >>= 1

    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        node = leaves + length
        if not below[node]:
            # The nearest node to the right that has sequences, then its leftmost leaf.
            while node > 1 and (node & 1 or not below[node + 1]):
                node >>= 1
            if node > 1:
                node += 1
                while node < leaves:
                    node = 2 * node if below[2 * node] else 2 * node + 1
        if node > 1:
            room = node - leaves
            at = free[room].pop()
            count(node, -1)
        else:
            room, at = window, opened
            opened += 1
        sequence[piece], offset[piece] = at, window - room
        if room > length:
            free[room - length].append(at)
            count(leaves + room - length, 1)
    return sequence, offset


def pack(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``window``.

    Pieces of a sequence follow each other without gaps from offset 0, and hold
    at most ``window`` ids. All columns are kept but two of these names, which
    are replaced. Leave out large columns, such as the ids, and join them later
    if only the plan is needed: all but full pieces are shuffled. Equal rows are
    separate pieces.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset", "_piece", "_shard")]
    # Written, so that a piece keeps its number if a task runs again.
    numbered = stored(pieces.select(*columns, F.monotonically_increasing_id().alias("_piece")), "pieces")
    partial = numbered.where(F.col("length") < window)
    shards = partial.count() // SHARD + 1

    def fill(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("_piece", ignore_index=True)
        sequence, offset = best_fit(shard["length"].to_numpy(), window)
        # A sequence is named by one of its pieces.
        names = np.empty(sequence.max() + 1, np.int64)
        names[sequence] = shard["_piece"]
        return shard[columns].assign(sequence_id=names[sequence], offset=offset)

    schema = numbered.select(*columns, F.col("_piece").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    packed = partial.groupBy(F.pmod(F.xxhash64("_piece"), F.lit(shards)).alias("_shard")).applyInPandas(fill, schema)
    full = numbered.where(F.col("length") == window)
    return packed.unionByName(
        full.select(*columns, F.col("_piece").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    )
