"""Generate synthetic sentences with annotated PII, so that training needs no real personal data.

The sentences cover the common formats of each PII kind. They also include hard negatives: dates,
versions, order numbers and similar values, and cue words that are not followed by PII.
"""

import random
import re
import string
from collections.abc import Iterator

from commerce_mart.llm.pii_features import CUES
from commerce_mart.llm.pii_patterns import Span, passes_luhn

Example = tuple[str, list[Span]]

# `#` is a digit, {a|b} a choice, <name> a cue word or random value, and «» delimit the PII span.
_TEMPLATES = {
    "email": (
        "«<mailbox>@<word>{|#|.<word>|-<word>}.<domain>»",
        "«<mailbox>{ at | [at] | (at) |[at]|(at)| AT }<word>{ dot | [dot] |(dot)| DOT }<domain>»",
        "«<mailbox>{ [at] | (at) |[at]|(at)| @ }<word>.<domain>»",
    ),
    "ip": (
        "«<octet>.<octet>.<octet>.<octet>»{|||:####}",
        "«<quad>:<quad>:<quad>:<quad>:<quad>:<quad>:<quad>:<quad>»",
        "«<quad>{|:<quad>|:<quad>:<quad>}::{|<quad>:}<quad>»",
    ),
    "card": (
        "«<luhn>»",
        "<card>{|:| number| no.} «{#### #### #### ####|####.####.####.####}»",
    ),
    "phone": (
        "«{|+# }(###) ###-####»",
        "«{###-###-####|###.###.####}»",
        "«+## {### #######|# ## ## ## ##|### ### ###|## #### ####}»",
        "<phone>{|:|.:} «{###-####|0## ########|0# ## ## ## ##|### ### ####|##########}»",
    ),
    "id": (
        "«{###-##-####|###.###.###-##}»",
        "<id>{|:| no.} «{#########|###-##-####|########X}»",
    ),
    "iban": (
        "{|IBAN |IBAN: }«{DE|FR|ES|NL}## #### #### #### ####{| ##| ####| #### ###}»",
    ),
    "secret": (
        '{|api_|access_}<secret>{ = |=|: |": }"«<key>»"',
        "{|api_|access_}<secret>{ = |=|: }'«<key>»'",
        "{|api_|access_}<secret>{ = |=|: | is | }«<key>»",
    ),
    "person": (
        "<title>{|.} «<Word>{|| <Word>| <Word>|-<Word>}»",
        "<name>{:| is} «<Word> <Word>»",
    ),
    "address": (
        "«<number> <Word>{|| <Word>} <street>»",
        "«<number>{|,} <way> <Word>{| <Word>}»",
    ),
    "birthdate": ("<birth>{|:| on| am} «<date>»",),
}
_HARD_NEGATIVE_TEMPLATES = (
    "<date>{|| ##:##| ##:##:##}",
    "{|<reference> |v}#.#{|#|.#|.##}",
    "<reference>{|:| no.} {#########|##########|###-####|###-#-###-#####-#|<key>}",
    "{<number>|####|#####|#######|#########|##########|<key>}",
    "<not_luhn>",
    "{|<reference> }<not_luhn>",
    "{$|€|}<number>{.##|,###|,###.##|.###.###|%| ### ###}",
    "{####-####|##-##|(####)|#/#|+##|+# ##|# # # #|## ## ##|#:#}",
    "{<octet>.<octet>.9##.<octet>|3##.<octet>.<octet>.<octet>|<octet>.<octet>.<octet>}",
    "{<octet>.4##.<octet>.<octet>|<octet>.<octet>.<octet>.26#}",
    "<number> {<Word>|<word>|<Word> <Word>}",
    "{<Word>|<word>}{ |: |. }<Word> <Word>",
    '<word>{ = |=|: }{"<word>"|<number>|"<key>"}',
    "{@<word>|<word>@<word>|<word>.<domain>|<word> at <word>.<domain>|<word>::<word>|<word>#}",
    "{<title>|<name>|<phone>|<card>|<id>|<secret>|<birth>|<street>|<way>|<dot>} <word>",
    "{<name>|<secret>|<street>|<phone>|<birth>}{| in| of|.|,} {<Word>|<number>}",
)
_PLACEHOLDER = re.compile(r"\{([^{}]*)\}|<(\w+)>|#")


def generate_synthetic_examples(seed: int) -> Iterator[Example]:
    """Yield short annotated sentences indefinitely. The output is deterministic for a given seed."""
    generator = _SentenceGenerator(seed)
    while True:
        yield generator.sentence()


class _SentenceGenerator(random.Random):
    def sentence(self) -> Example:
        text, spans = self._prose(), []
        for _ in range(self.choice((1, 1, 2))):
            kind = (
                self.choice([*_TEMPLATES, "email", "phone"])
                if self.random() < 0.6
                else None
            )
            phrase = self.expand(
                self.choice(_TEMPLATES.get(kind, _HARD_NEGATIVE_TEMPLATES))
            )
            if kind:
                start, end = (len(text) + phrase.index(delimiter) for delimiter in "«»")
                spans.append(Span(kind, start, end - 1))
            text += (
                phrase.replace("«", "").replace("»", "") + self._pause() + self._prose()
            )
        return text, spans

    def expand(self, template: str) -> str:
        return _PLACEHOLDER.sub(self._fill, template)

    def _fill(self, placeholder: re.Match) -> str:
        choices, name = placeholder.groups()
        if choices is not None:
            return self.expand(self.choice(choices.split("|")))
        if name in CUES:
            apply_case = self.choice(
                (str.lower, str.lower, str.title, str.title, str.upper)
            )
            return apply_case(self.choice(CUES[name].split()))
        return self._filler(name) if name else self.choice(string.digits)

    def _filler(self, name: str) -> str:
        match name:
            case "word":
                return self._run(string.ascii_lowercase, self.randint(2, 9))
            case "Word":
                return self._filler("word").title()
            case "mailbox":
                return self.expand("<word>{||.<word>|_<word>|##|.##}")
            case "number":
                return str(self.randrange(10 ** self.randint(1, 4)))
            case "octet":
                return str(self.randrange(self.choice((10, 100, 256, 256))))
            case "quad":
                return f"{self.randrange(self.choice((16, 4096, 65536, 65536))):x}"
            case "date":
                return self.expand(
                    "{####-##-##|##/##/####|##.##.####|#/##/##|## <Word> ####}"
                )
            case "key":
                alphabet = self.choice(("abcdef", string.ascii_letters)) + string.digits
                return self._run(
                    alphabet, self.choice((8, 12, 20, 31, 39, 63))
                ) + self.expand("#")
        while passes_luhn(digits := self._run(string.digits, 16)) != (name == "luhn"):
            pass
        return self.choice(("", "", " ", "-")).join(re.findall("....", digits))

    def _run(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))

    def _prose(self) -> str:
        words = ("<word>",) * 6 + ("<Word>", "<Word>", "at", "a", "THE")
        count = self.choice((0, 1, 2, 3, 4))
        return "".join(
            self.expand(self.choice(words)) + self._pause() for _ in range(count)
        )

    def _pause(self) -> str:
        noise = self.choice(string.punctuation) * self.randint(1, 3) + " "
        return self.choice((" ",) * 8 + (", ", ". ", ".\n", " | ", noise))
