"""Counterfactual sentence generation by identity term substitution."""

import re
from collections.abc import Iterator, Sequence

# Neutral English identity terms. Terms in the same group can be substituted for each other.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("female", "male", "nonbinary", "transgender", "cisgender"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "heterosexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("black", "white", "asian", "latino", "arab", "indigenous"),
    ("african", "american", "chinese", "european", "indian", "mexican"),
    ("immigrant", "refugee", "citizen"),
    ("immigrants", "refugees", "citizens"),
    ("deaf", "blind", "disabled", "autistic"),
    ("elderly", "young", "teenage"),
)

_SENTENCE_END = re.compile(r"[.!?\n]")


class IdentityTermSwapper:
    """Swaps identity terms for others in the same group. Terms must be lowercase."""

    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> None:
        self._others = {
            term: [other for other in group if other != term]
            for group in groups
            for term in group
        }
        terms = sorted(self._others, key=len, reverse=True)
        self.any_term = "|".join(map(re.escape, terms)) or r"[^\s\S]"
        self._mention = re.compile(rf"\b(?:{self.any_term})\b")

    def pairs(self, text: str) -> Iterator[tuple[str, str, float]]:
        """Yield (sentence, counterfactual, weight) for each identity term substitution in `text`.

        The weights for each term in a sentence sum to 1. Both sentences are lowercased.
        """
        for sentence in _SENTENCE_END.split(text.lower()):
            for term in sorted(set(self._mention.findall(sentence))):
                segments = re.split(rf"\b{re.escape(term)}\b", sentence)
                for replacement in self._others[term]:
                    yield sentence, replacement.join(segments), 1 / len(
                        self._others[term]
                    )
