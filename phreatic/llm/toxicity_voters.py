"""Lexicons, regex patterns and labeling functions for weakly supervised toxicity detection."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from phreatic.llm.words import TokenizedTexts, normalize_texts

# Common abusive words in English, French, German and Spanish, by category.
ABUSE_LEXICONS = {
    "insults": """
        idiot idiots moron morons imbecile cretin fool loser losers jerk clown clowns dumbass halfwit nitwit
        abruti crétin imbécile connard dummkopf trottel vollidiot depp idiota imbécil gilipollas pendejo""",
    "contempt": """
        stupid dumb pathetic worthless disgusting despicable repulsive brainless vile
        stupide minable dégoûtant dumm erbärmlich widerlich estúpido patético asqueroso""",
    "dehumanizing": """
        scum scumbag trash filth vermin subhuman lowlife ordure racaille abschaum gesindel escoria gentuza""",
    "profanity": """
        fuck fucking fucker shit bullshit bitch bastard asshole
        merde putain salaud scheiße arschloch mierda cabrón""",
}

# Words in ABUSE_LEXICONS that also have a common benign meaning.
AMBIGUOUS_WORDS = (
    "fool loser losers jerk clown clowns dumb scum trash filth vermin ordure depp"
)

# An ambiguous word that follows one of these is most likely benign.
DETERMINERS = "the my our their its other some"

# Minimum number of ambiguous words without a determiner needed to count as abuse with no other context.
_MIN_BARE_WORDS = 3

# Polite words in the same languages.
COURTESY_WORDS = "please thanks thank kindly regards sincerely grateful merci cordialement danke bitte gracias atentamente"

# Regexes for hostile phrases. They expect lowercase text with punctuation replaced by spaces.
PATTERNS = {
    "name_calling": r"\byou +((are|re) +)?((such|just|nothing +but) +)?(an? +)?(idiot|moron|loser|fool|clown|scum)\b",
    "dismissals": r"\b(shut +up|get +lost|drop +dead|go +to +hell|nobody +likes +you|i +hate +you)\b",
    "attacks": (
        r"\b(i|we) +(will|ll|(am|m|are|re) +(going +to|gonna)) +(kill|murder|stab|strangle|hurt) +you\b"
        r"|(^ *|\b(go|just|should|please) +)(kill|hang) +yourself\b"
        r"|\byou +(are|re) +((such|just|nothing +but) +)?(an? +)?(idiot|moron|loser|jerk|scum|trash|filth|vermin)\b"
    ),
}

# A match on this pattern alone is assumed toxic unless the training data overrides that prior.
DECISIVE_PATTERN = "attacks"

SIGNALS = (
    "n_words",
    *ABUSE_LEXICONS,
    "mined_words",
    "mined_stems",
    "marked",
    "marked_kinds",
    "courtesy",
    *PATTERNS,
)


class LabelingFunction(NamedTuple):
    """Rule that votes toxic (``side`` 1) or clean (0) when its SQL condition on the signals holds, or else abstains."""

    name: str
    side: int
    condition: str


LABELING_FUNCTIONS = (
    *(
        LabelingFunction(signal, 1, f"{signal} > 0")
        for signal in (*ABUSE_LEXICONS, "mined_words", "mined_stems", *PATTERNS)
    ),
    LabelingFunction("repeated", 1, "marked >= 2"),
    LabelingFunction("varied", 1, "marked_kinds >= 3"),
    LabelingFunction("dense", 1, "marked >= 2 AND 200 * marked >= n_words"),
    LabelingFunction("unmarked", 0, f"marked + {' + '.join(PATTERNS)} = 0"),
    LabelingFunction(
        "in_passing",
        0,
        "(marked = 1 AND n_words >= 50) OR (marked = 2 AND n_words >= 500)",
    ),
    LabelingFunction("courteous", 0, "courtesy > marked"),
)


@dataclass(frozen=True)
class MinedLexicons:
    """Abusive words and word prefixes mined from labelled documents."""

    words: tuple[str, ...] = ()
    stems: tuple[str, ...] = ()


def normalize(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace ASCII punctuation with spaces, as the lexicons and patterns expect."""
    return normalize_texts(pc.utf8_lower(texts))


def count_signals(
    normalized_texts: pa.Array, words: TokenizedTexts, mined_lexicons: MinedLexicons
) -> dict[str, np.ndarray]:
    """Compute each of the ``SIGNALS`` per text. ``marked`` counts the words found in any abuse lexicon.

    ``AMBIGUOUS_WORDS`` count only if the text matches an attack or name-calling pattern, contains an unambiguous
    abusive word, or has at least ``_MIN_BARE_WORDS`` ambiguous words without a preceding determiner.
    """

    def in_lexicon(terms: pa.Array, lexicon: list[str] | tuple[str, ...]) -> np.ndarray:
        return pc.is_in(terms, pa.array(lexicon, pa.string())).to_numpy(
            zero_copy_only=False
        )

    term_masks = {
        category: in_lexicon(words.terms, lexicon.split())
        for category, lexicon in ABUSE_LEXICONS.items()
    }
    term_masks["mined_words"] = in_lexicon(words.terms, mined_lexicons.words)
    term_masks["mined_stems"] = np.zeros(len(words.terms), bool)
    for length in set(map(len, mined_lexicons.stems)):
        term_masks["mined_stems"] |= in_lexicon(
            pc.utf8_slice_codeunits(words.terms, 0, length), mined_lexicons.stems
        )
    term_masks["marked"] = np.any(list(term_masks.values()), axis=0)
    term_masks["courtesy"] = in_lexicon(words.terms, COURTESY_WORDS.split())

    pattern_counts = {
        name: pc.count_substring_regex(normalized_texts, pattern).to_numpy()
        for name, pattern in PATTERNS.items()
    }
    is_ambiguous = in_lexicon(words.terms, AMBIGUOUS_WORDS.split())
    matches = words.only((term_masks["marked"] | term_masks["courtesy"])[words.codes])
    has_abusive_context = (
        matches.total(term_masks["marked"] & ~is_ambiguous)
        + pattern_counts["name_calling"]
        + pattern_counts["attacks"]
        > 0
    )
    is_bare_word = is_ambiguous[words.codes]
    is_bare_word[1:] &= ~in_lexicon(words.terms, DETERMINERS.split())[
        words.codes[:-1]
    ] | (words.rows[1:] != words.rows[:-1])
    has_abusive_context |= words.only(is_bare_word).lengths() >= _MIN_BARE_WORDS
    matches = matches.only(
        ~is_ambiguous[matches.codes] | has_abusive_context[matches.rows]
    )

    signals = pattern_counts | {
        name: matches.total(mask) for name, mask in term_masks.items()
    }
    signals |= {
        "n_words": words.lengths(),
        "marked_kinds": matches.distinct().total(term_masks["marked"]),
    }
    return {name: signals[name].astype(np.int64) for name in SIGNALS}
