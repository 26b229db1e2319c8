"""Byte-pair merges: which tokens may stand side by side.

A BPE encoder joins, again and again, the adjacent pair whose joined token
has the best rank (the leftmost of equals).  Its result for a text is the
only sequence of tokens in which every adjacent pair is stable: encoding the
two tokens' joined text gives the two tokens back.  `MergeRules.stable` tells
that from the merges that build the two tokens, without encoding anything.
"""

from __future__ import annotations

NEVER = float("inf")


class MergeRules:
    """Merges given by the ranks of joined tokens (a lower rank joins first).

    Tokens are strings; for byte-level vocabularies, one Latin-1 character a byte.
    """

    def __init__(self, ranks: dict[str, int]):
        self.ranks = ranks
        self._halves: dict[str, tuple[str, str]] = {}
        self.known: dict[tuple[str, str], bool] = {}  # what `stable` has found

    def merge(self, text: str, below: float = NEVER) -> list[str]:
        """Plain merging of a short text, with ranks under `below` only."""
        parts, ranks = list(text), self.ranks
        while len(parts) > 1:
            best, at = min((ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best >= below:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def halves(self, token: str) -> tuple[str, str]:
        """The two tokens whose merge makes `token`."""
        found = self._halves.get(token)
        if found is None:
            parts = self.merge(token, self.ranks[token])
            if len(parts) != 2:
                raise ValueError(f"no merge makes the token {token!r}")
            found = self._halves[token] = (parts[0], parts[1])
        return found

    def stable(self, left: str, right: str) -> bool:
        """Whether the encoder leaves `left` and `right` apart when they meet."""
        pair = (left, right)
        found = self.known.get(pair)
        if found is None:
            if len(self.known) >= 1_000_000:
                self.known.clear()
            found = self.known[pair] = self._apart(left, right)
        return found

    def _apart(self, a: str, b: str) -> bool:
        # Go back in time from the finished tokens.  a and b are the parts that touch the
        # border; each was used up by a later merge (a_used, b_used).  The border falls if
        # joining a and b would have come first.
        ranks, a_used, b_used = self.ranks, NEVER, NEVER
        while True:
            across = ranks.get(a + b, NEVER)
            if across < a_used and across <= b_used and across != NEVER:
                return False
            a_made = ranks[a] if len(a) > 1 else -1
            b_made = ranks[b] if len(b) > 1 else -1
            if a_made == b_made == -1:
                return True
            if a_made > b_made:
                a_used, a = a_made, self.halves(a)[1]
            else:
                b_used, b = b_made, self.halves(b)[0]
