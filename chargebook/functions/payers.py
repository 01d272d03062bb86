"""Map payer names to canonical names so that an insurer's many spellings are grouped together.

Only names that match a rule are mapped. Rules are plain data, so a team can extend them using the
report of unrecognised names and pass the extended list to any job that normalises payers.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lower, regexp_replace, trim

from chargebook.errors import JobError
from chargebook.functions.expressions import first_match, map_lookup
from chargebook.functions.text import empty_as_null, whole_word
from chargebook.functions.vocabulary import literal_pattern, contains_any_term


@dataclass(frozen=True)
class PayerRule:
    """A canonical payer name and lowercase match patterns, any of which identifies the payer.

    ``phrases`` match anywhere, with or without their spaces; ``words`` match only as whole words;
    ``whole_text`` is a regular expression for the entire name. Rules with ``first`` set take
    precedence over all others.
    """

    name: str
    phrases: Sequence[str] = ()
    words: Sequence[str] = ()
    whole_text: str | None = None
    first: bool = False

    def matches(self, folded: Column) -> Column:
        """Check whether a lowercased, whitespace-collapsed name matches this rule."""
        phrases, words = (
            [term.lower() for term in terms] for terms in (self.phrases, self.words)
        )
        has_term = contains_any_term(folded, phrases, words)
        return (
            has_term | folded.rlike(rf"\A(?:{self.whole_text})\z")
            if self.whole_text
            else has_term
        )


# Insurers and programmes with the name variants that hospitals use. The first matching rule wins,
# so an insurer's Medicare plan maps to that insurer.
PAYER_RULES = (
    PayerRule("All Payers", whole_text="all ?payers?"),
    PayerRule("Self Pay", whole_text="uninsured|self[- ]*pay"),
    PayerRule(
        "CareFirst BlueCross BlueShield",
        phrases=("care first", "cfbcbs", "blue choice", "blue preferred"),
    ),
    PayerRule("Aetna", words=("aetna",)),
    PayerRule(
        "UnitedHealthcare", phrases=("united health", "optum"), words=("uhc", "umr")
    ),
    PayerRule("Cigna", words=("cigna",)),
    PayerRule("Humana", words=("humana",)),
    PayerRule("Kaiser Permanente", phrases=("kaiser",)),
    PayerRule(
        "Johns Hopkins Health Plans",
        phrases=("johns hopkins", "priority partners"),
        words=("jhhc", "ehp"),
    ),
    PayerRule("Medicare", words=("medicare",)),
    PayerRule(
        "Medicaid", phrases=("medicaid", "maryland physicians care"), words=("mco",)
    ),
    PayerRule("TRICARE", phrases=("tricare", "champus")),
    PayerRule("Veterans Affairs", phrases=("veterans",), words=("va",)),
    PayerRule(
        "Workers Compensation",
        phrases=("worker comp", "workers comp", "worker' comp", "worker's comp"),
    ),
)

# Generic company terms that do not identify a specific payer.
NOISE_WORDS = (
    *("inc", "llc", "corp", "company", "of maryland", "md"),
    *("health plan", "health plans", "healthplan", "healthplans"),
)


@dataclass(frozen=True)
class PayerVocabulary:
    """The rules and noise words used to normalise payer names."""

    rules: Sequence[PayerRule] = PAYER_RULES
    noise_words: Sequence[str] = NOISE_WORDS

    def grown(
        self, rules: Sequence[PayerRule] = (), noise_words: Sequence[str] = ()
    ) -> Self:
        """Return a copy of this vocabulary with the given rules and noise words appended."""
        return type(self)((*self.rules, *rules), (*self.noise_words, *noise_words))


DEFAULT_PAYER_VOCABULARY = PayerVocabulary()


def vocabulary_from_json(text: str) -> PayerVocabulary:
    """Return the default vocabulary extended with ``{"rules": [...], "noise_words": [...]}``.

    Each rule has the form ``{"name": "Acme", "words": ["acme"]}``. A top-level JSON array is
    treated as a list of rules.
    """
    try:
        config = json.loads(text)
        config = {"rules": config} if isinstance(config, list) else dict(config)
        rules = [PayerRule(**entry) for entry in config.pop("rules", ())]
        vocabulary = DEFAULT_PAYER_VOCABULARY.grown(rules, **config)
    except (TypeError, ValueError) as error:
        raise JobError(f"The payer rules cannot be read: {error}") from error
    term_lists = [
        *config.values(),
        *(terms for rule in rules for terms in (rule.phrases, rule.words)),
    ]
    if any(isinstance(entries, str) for entries in term_lists):
        raise JobError(
            "The phrases, words and noise words of payer rules must be lists."
        )
    return vocabulary


def match_payer(
    normalised_name: Column, rules: Sequence[PayerRule] = PAYER_RULES
) -> Column:
    """Return the canonical name from the first matching rule, or null if none matches.

    A canonical name maps to itself unless a rule marked ``first`` overrides it.
    ``normalised_name`` must be lowercased with whitespace collapsed. Every rule references it, so
    pass a precomputed column rather than an expression.
    """
    candidates = []
    for is_priority in (True, False):
        if rule_group := [rule for rule in rules if rule.first == is_priority]:
            candidates.append(
                map_lookup(
                    {rule.name.lower(): rule.name for rule in rule_group[::-1]},
                    normalised_name,
                )
            )
            candidates.append(
                first_match(
                    (rule.matches(normalised_name), rule.name) for rule in rule_group
                )
            )
    return coalesce(*candidates)


def payer_key(
    canonical_name: Column | str, noise_words: Sequence[str] = NOISE_WORDS
) -> Column:
    """Build a lowercase join key without punctuation or noise words; return null if empty."""
    longest_first = sorted(noise_words, key=len, reverse=True)
    noise_pattern = "(?iu)" + whole_word("|".join(map(literal_pattern, longest_first)))
    cleaned_name = regexp_replace(canonical_name, noise_pattern, " ")
    return empty_as_null(
        lower(trim(regexp_replace(cleaned_name, "[^A-Za-z0-9]+", " ")))
    )
