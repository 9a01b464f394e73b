"""Token counts that follow edits without tokenizing the whole text again.

A document's text is cut into runs of pre-tokens, and a segment tree holds the
characters and tokens of each run and their sums. An edit descends the tree to
the runs it touches, encodes only those again and updates the sums above them.

The runs' sizes are stored with the text, so the next edits start from them and
the text is never encoded as a whole again.

Runs begin at a single space between two other characters. No pre-token of the
byte-pair vocabularies crosses such a place, so the runs' counts add up
exactly. Where an edit destroys such a place, the neighbouring run is encoded
along with it.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvpulse.llm.tables import ready

#: The split into pre-tokens that the byte-level vocabularies were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters in a run, about.
RUN = 1024
#: Longer white space, and longer words, are encoded in parts of so many characters; the tokenizer fails on millions.
LONGEST = 20_000
_CUT = re.compile(r"(?<=\S) (?=\S)")
_RUNS = "array<struct<chars int, tokens int>>"


@lru_cache(maxsize=4)
def encoder(content: bytes):
    """The tokenizer of a rank file's content: one token in base64 and its rank on each line."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line.strip())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def parts_at(text: str, at: int) -> bool:
    """Whether a run can begin at ``at``."""
    return 0 < at < len(text) - 1 and text[at] == " " and not text[at - 1].isspace() and not text[at + 1].isspace()


def runs(text: str) -> list[str]:
    """The text in runs of about ``RUN`` characters; longer where no cut is possible."""
    cuts = [0]
    while cut := _CUT.search(text, cuts[-1] + RUN):
        cuts.append(cut.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


def token_count(encode, run: str) -> int:
    """The number of tokens of a run."""
    if len(run) <= LONGEST:
        return len(encode(run))
    cuts = [0]
    for part in re.finditer(r"\s+|\S+", run):
        cuts += range(part.start() + LONGEST, part.end(), LONGEST)
    return sum(len(encode(run[a:b])) for a, b in zip(cuts, [*cuts[1:], len(run)], strict=True))


class TokenTree:
    """Sums of characters and tokens over a text's runs; node i stands above nodes 2i and 2i + 1.

    Known ``leaves`` are taken over if they are as long as the text; else it is encoded.
    """

    def __init__(self, text: str, count, leaves: list[tuple[int, int]] | None = None):
        self.text, self._count, self.encoded = text, count, 0
        known = leaves and sum(chars for chars, _ in leaves) == len(text)
        self._build(leaves if known else [(len(r), self._tokens(r)) for r in runs(text)])

    def _tokens(self, run: str) -> int:
        self.encoded += len(run)
        return self._count(run)

    def _build(self, leaves: list[tuple[int, int]]) -> None:
        self.size = 1 << max(0, len(leaves) - 1).bit_length()
        leaves = leaves + [(0, 0)] * (self.size - len(leaves))
        self.sums = [(0, 0)] * self.size + leaves
        for i in range(self.size - 1, 0, -1):
            self._add(i)

    def _add(self, i: int) -> None:
        (a, b), (c, d) = self.sums[2 * i], self.sums[2 * i + 1]
        self.sums[i] = (a + c, b + d)

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    @property
    def leaves(self) -> list[tuple[int, int]]:
        """Characters and tokens of each run."""
        return [x for x in self.sums[self.size :] if x[0]]

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and where it begins."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if at - start >= self.sums[node][0] and self.sums[node + 1][0]:
                start += self.sums[node][0]
                node += 1
        return node, start

    def edit(self, at: int, remove: int, insert: str) -> None:
        """Replace ``remove`` characters from ``at`` on; places outside the text are moved to its nearest end."""
        at = min(max(at, 0), len(self.text))
        remove = min(max(remove, 0), len(self.text) - at)
        first, start = self._find(at)
        last, end = self._find(at + remove)
        end += self.sums[last][0] + len(insert) - remove
        self.text = self.text[:at] + insert + self.text[at + remove :]
        while start and not parts_at(self.text, start):  # the place before the runs is gone
            first, before = self._find(start - 1)
            start = before
        while end < len(self.text) and not parts_at(self.text, end):  # the place after them is gone
            last += 1
            end += self.sums[last][0]
        new = [(len(r), self._tokens(r)) for r in runs(self.text[start:end])]
        if len(new) > last - first + 1:  # grown: arrange the same sums in a larger tree
            self._build([x for x in self.sums[self.size : first] if x[0]] + new + [x for x in self.sums[last + 1 :] if x[0]])
            return
        for i, leaf in enumerate(new + [(0, 0)] * (last - first + 1 - len(new))):
            self.sums[first + i] = leaf
        low, high = first // 2, last // 2
        while low:
            for i in range(low, high + 1):
                self._add(i)
            low, high = low // 2, high // 2


def _arrow_runs(trees: list[TokenTree]) -> pa.Array:
    leaves = [[{"chars": c, "tokens": t} for c, t in tree.leaves] for tree in trees]
    return pa.array(leaves, pa.list_(pa.struct([("chars", pa.int32()), ("tokens", pa.int32())])))


def with_token_runs(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """Add ``token_runs``, the characters and tokens of each run of the text, to be stored with it.

    The runs' tokens add up to the document's. ``ranks`` is the path of a tokenizer's
    rank file, which the driver reads and sends along. Missing and empty texts have no runs. White space
    or words of more than ``LONGEST`` characters are encoded in parts.
    """
    with open(ranks, "rb") as file:
        content = file.read()

    @F.arrow_udf(_RUNS)
    def count(texts: pa.Array) -> pa.Array:
        encode = encoder(content).encode_ordinary
        return _arrow_runs([TokenTree(value or "", lambda run: token_count(encode, run)) for value in texts.to_pylist()])

    return ready(docs).withColumn("token_runs", count(F.col(text).cast("string")))


def count_after_edits(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text", edits: str = "edits") -> DataFrame:
    """Apply edits to documents with ``token_runs`` and count their tokens, encoding only what the edits touch.

    ``edits`` is an array of ``at``, ``remove`` and ``insert``, applied in order, each to the
    text that the one before left.

    Returns ``doc_id``, the new ``text`` and ``token_runs``, from which the next edits can start,
    ``tokens_before``, ``tokens``, ``chars`` and ``encoded_chars`` (what the edits made it encode), one row per
    input row. A missing text counts as empty, and missing edits, or missing parts of them,
    change nothing. Edits beyond the text's end append. Missing runs, and runs of
    another text's length, are counted anew.
    """
    with open(ranks, "rb") as file:
        content = file.read()

    @F.arrow_udf(f"text string, token_runs {_RUNS}, tokens_before long, tokens long, chars long, encoded_chars long")
    def follow(texts: pa.Array, held: pa.Array, changes: pa.Array) -> pa.Array:
        encode = encoder(content).encode_ordinary
        trees, before = [], []
        for value, leaves, steps in zip(texts.to_pylist(), held.to_pylist(), changes.to_pylist(), strict=True):
            tree = TokenTree(value or "", lambda run: token_count(encode, run), [(x["chars"], x["tokens"]) for x in leaves or []])
            before.append(tree.tokens)
            for step in steps or []:
                if step and step["at"] is not None:
                    tree.edit(step["at"], step["remove"] or 0, step["insert"] or "")
            trees.append(tree)
        numbers = (before, [t.tokens for t in trees], [len(t.text) for t in trees], [t.encoded for t in trees])
        return pa.StructArray.from_arrays(
            [pa.array([t.text for t in trees], pa.string()), _arrow_runs(trees), *(pa.array(n, pa.int64()) for n in numbers)],
            ["text", "token_runs", "tokens_before", "tokens", "chars", "encoded_chars"],
        )

    edited = follow(F.col(text).cast("string"), F.col("token_runs"), F.col(edits))
    return ready(docs).select(F.col(doc_id).alias("doc_id"), edited.alias("c")).select("doc_id", "c.*")
