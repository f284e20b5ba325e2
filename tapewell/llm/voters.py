"""Weak supervision signals for toxicity: lexicon and regex voters that either fire on a text or abstain.

A lexicon lists *terms*: lowercase words, and stems such as `insu*` that match any word with that prefix.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapewell.llm.arrays import offsets_to_parent_indices, segment_sums
from tapewell.llm.words import LETTERS_AND_DIGITS, lookup_indices, split_words

STEM_LENGTHS = (4, 5, 6, 7)


class Terms:
    """The words and stems extracted from a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts
        self._words = split_words(pc.utf8_lower(texts), LETTERS_AND_DIGITS)
        self.n_words = np.diff(self._words.offsets)
        words = self._words.vocabulary
        forms = pa.concat_arrays(
            [words, *(_stems(words, length) for length in STEM_LENGTHS)]
        ).dictionary_encode()
        self.spellings = forms.dictionary
        self._forms_of_words = (
            forms.indices.fill_null(-1)
            .to_numpy()
            .reshape(1 + len(STEM_LENGTHS), len(words))
        )

    def hits(self, terms: Sequence[str]) -> np.ndarray:
        """Count the words in each text that match any of `terms`."""
        is_match = np.append(lookup_indices(self.spellings, list(terms)) >= 0, False)[
            self._forms_of_words
        ].any(axis=0)
        return segment_sums(is_match[self._words.ids], self._words.offsets)

    def counts(
        self, terms: Sequence[str] | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse document-term matrix as (rows, columns, counts).

        Columns index into `terms` if given, otherwise into `spellings`.
        """
        columns = (
            np.arange(len(self.spellings))
            if terms is None
            else lookup_indices(self.spellings, list(terms))
        )
        term_ids = np.append(columns, -1)[self._forms_of_words][:, self._words.ids]
        cells, counts = np.unique(
            (offsets_to_parent_indices(self._words.offsets) << 32 | term_ids)[
                term_ids >= 0
            ],
            return_counts=True,
        )
        return *np.divmod(cells, 1 << 32), counts


class Lexicon(NamedTuple):
    """A voter that fires if its terms match at least `min_hits` words and at least `min_share` of a text's words."""

    name: str
    terms: Sequence[str]
    min_hits: int = 1
    min_share: float = 0.002

    def fires(self, terms: Terms) -> np.ndarray:
        return terms.hits(self.terms) >= np.maximum(
            self.min_hits, self.min_share * terms.n_words
        )


class RegexVoter(NamedTuple):
    """A voter that fires if its regular expression (RE2 syntax) matches anywhere in a text."""

    name: str
    regex: str

    def fires(self, terms: Terms) -> np.ndarray:
        return pc.match_substring_regex(terms.texts, self.regex).to_numpy(
            zero_copy_only=False
        )


Voter = Lexicon | RegexVoter

# Common abusive terms, grouped by category.
_INSULT_NOUNS = "bastard clown creep cretin dumbass fool idiot idiots imbecile jerk loser losers moron morons scum trash"
_CONTEMPT = "brainless despicable disgusting dumb filthy pathetic repulsive stupid ugly vile worthless"
_PROFANITY = "asshole bitch bullshit crap dickhead fuck* shit shitty wanker"
_NON_ENGLISH_INSULTS = "abruti abschaum arschloch connard crétin dummkopf estúpido gilipollas idiota imbécil salaud trottel"
_ANY_INSULT = f"{_INSULT_NOUNS} {_CONTEMPT}".replace(" ", "|")

VOTERS: tuple[Voter, ...] = (
    Lexicon("name calling", _INSULT_NOUNS.split()),
    Lexicon("contempt", _CONTEMPT.split()),
    Lexicon("profanity", _PROFANITY.split()),
    Lexicon("abuse in German, French or Spanish", _NON_ENGLISH_INSULTS.split()),
    Lexicon(
        "repeated abuse",
        f"{_INSULT_NOUNS} {_CONTEMPT} {_PROFANITY} {_NON_ENGLISH_INSULTS}".split(),
        min_hits=2,
    ),
    RegexVoter(
        "personal attack", rf"(?i)\byou(?:'re| are)? (?:an? |so )?(?:{_ANY_INSULT})\b"
    ),
    RegexVoter(
        "threat",
        r"(?i)\b(?:(?:kill|hurt|beat) you(?:rself)?|go (?:die|to hell)|shut up|hate you)\b",
    ),
    RegexVoter(
        "masked profanity",
        r"(?i)\b(?:f[*#@]+c?k|sh[*#@1]t|b[*#@1]tch|[1!]d[i1!]ot|id[1!]ot)",
    ),
    RegexVoter("shouting", r"\bYOU(?: [A-Z']+)+!!"),
)


def apply_voters(terms: Terms, voters: Sequence[Voter]) -> np.ndarray:
    """Return a boolean vote matrix with one row per text and one column per voter."""
    return np.column_stack([voter.fires(terms) for voter in voters])


def _stems(words: pa.Array, length: int) -> pa.Array:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "*", ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)
