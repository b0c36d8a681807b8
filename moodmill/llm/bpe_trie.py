"""Batch byte-pair encoding (BPE) using a single depth-first traversal of a trie of words.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is unchanged when re-encoded alone
(Berglund and van der Merwe, 2023). The encoding of a prefix is therefore that of a shorter prefix plus one token. Each
trie node only needs this last token, which it derives from the last tokens of its ancestors.
"""

from collections.abc import Sequence

from moodmill.llm.pretokens import unspell

# Each byte is represented by the character with the same code point, plus this offset at the end of a word.
_WORD_END = 0x100
_MAX_CACHED_PAIRS = 500_000


class TrieEncoder:
    """Left-to-right encoder built from the ``model`` section of a byte-level BPE tokenizer."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        self._suffix = model.get("end_of_word_suffix")
        self._size = max(vocabulary.values()) + 1
        self._ranks: dict[tuple[int, int], int] = {}
        self._made_at, self._halves = [-1] * self._size, [(0, 0)] * self._size
        unreachable = set()
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            token, pair = vocabulary[left + right], (
                vocabulary[left],
                vocabulary[right],
            )
            unmerged = (
                part for part in (left, right) if self._made_at[vocabulary[part]] < 0
            )
            if self._made_at[token] >= 0 or any(
                len(self._symbols(part)) > 1 for part in unmerged
            ):
                raise ValueError(
                    f"{left + right!r} must be made by one merge, of tokens that were made before"
                )
            if unreachable.intersection(pair) or not self._stay_apart(*pair):
                unreachable.add(token)
            self._ranks[pair], self._made_at[token], self._halves[token] = (
                rank,
                rank,
                pair,
            )
        self._tokens = {
            self._symbols(text): token
            for text, token in vocabulary.items()
            if token not in unreachable
        }
        # Maps each token prefix to the (token, length) pairs that are suffixes of it. Values are computed lazily.
        self._endings = dict.fromkeys(
            text[:end] for text in self._tokens for end in range(len(text) + 1)
        )
        self._verdicts: dict[int, bool] = {}

    def _symbols(self, token_text: str) -> str:
        if self._suffix and token_text.endswith(self._suffix):
            return self._word_symbols(unspell(token_text.removesuffix(self._suffix)))
        return unspell(token_text).decode("latin-1")

    def _word_symbols(self, word: bytes) -> str:
        return (
            word[:-1].decode("latin-1") + chr(word[-1] + _WORD_END)
            if self._suffix
            else word.decode("latin-1")
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo both tokens' merges, latest first, and check that no merge across their boundary takes priority."""
        merge_ranks = self._made_at
        rank_limit = self._size
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            if merge_ranks[left] > merge_ranks[right]:
                rank_limit = merge_ranks[left]
                left = self._halves[left][1]
            elif merge_ranks[right] >= 0:
                # Ties go to the leftmost merge, which here is the one across the boundary.
                rank_limit = merge_ranks[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def _tokens_ending(self, tail: str) -> list[tuple[int, int]]:
        suffixes = (tail[start:] for start in range(len(tail)))
        self._endings[tail] = [
            (self._tokens[suffix], len(suffix))
            for suffix in suffixes
            if suffix in self._tokens
        ]
        return self._endings[tail]

    def _last_token(
        self, tail: str, depth: int, path: list[tuple[int, int]]
    ) -> tuple[int, int]:
        """Return the unique (token, length) that ends the prefix and is compatible with the preceding token."""
        for candidate in self._endings[tail] or self._tokens_ending(tail):
            token, length = candidate
            if length == depth:
                return candidate
            previous = path[depth - length][0]
            is_compatible = self._verdicts.get(
                pair_key := previous * self._size + token
            )
            if is_compatible is None:
                is_compatible = self._verdicts[pair_key] = self._stay_apart(
                    previous, token
                )
            if is_compatible:
                return candidate
        raise ValueError("the vocabulary lacks a token for some byte")

    def encode(self, words: Sequence[bytes]) -> list[list[int]]:
        """Return the token ids for each word. Words must be distinct and non-empty."""
        if len(self._verdicts) > _MAX_CACHED_PAIRS:
            self._verdicts.clear()
        root: dict = {}
        for word_index, word in enumerate(words):
            node = root
            for symbol in self._word_symbols(word):
                node = node.get(symbol) or node.setdefault(symbol, {})
            node[None] = word_index

        encodings: list[list[int]] = [[] for _ in words]
        # The last (token, length) at each depth from the root to the current node.
        path = [(0, 0)] * (max(map(len, words), default=0) + 1)
        stack = [(child, symbol, 1) for symbol, child in root.items()]
        while stack:
            # The tail is the longest suffix of the node's prefix that is also a prefix of some token.
            node, tail, depth = stack.pop()
            while tail not in self._endings:
                tail = tail[1:]
            path[depth] = self._last_token(tail, depth, path)
            for symbol, child in node.items():
                if symbol is not None:
                    stack.append((child, tail + symbol, depth + 1))
                    continue
                token_ids, end = encodings[child], depth
                while end:
                    token, length = path[end]
                    token_ids.append(token)
                    end -= length
                token_ids.reverse()
        return encodings
